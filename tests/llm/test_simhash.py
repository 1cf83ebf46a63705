import random

import xxhash

from sortfloor.llm.components import connected_components
from sortfloor.llm.simhash import Tree, close_links, fingerprint, near_duplicates


def groups_of(pairs, nodes):
    parent = {n: n for n in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "One two THREE four  five\nsix one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % (1 << 64) == bits
    assert fingerprint("Two words") % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(" \n") == 0


def test_tree_finds_all_within_the_radius():
    source = random.Random(2)
    prints = [source.getrandbits(12) for _ in range(300)]
    tree = Tree()
    for i, p in enumerate(prints):
        tree.add(p, i)
    for p in prints[:50]:
        assert sorted(tree.within(p, 2)) == [i for i, q in enumerate(prints) if (p ^ q).bit_count() <= 2]


def test_links_connect_what_all_pairs_connect(spark):
    source = random.Random(3)
    centres = [source.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in source.sample(range(64), source.randint(0, 3))) for c in centres for _ in range(25)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, owner long")
    pairs = [(i, j) for i, p in enumerate(prints) for j in range(i) if ((p ^ prints[j]) & (1 << 64) - 1).bit_count() <= 3]
    expected = groups_of(pairs, range(len(prints)))
    # A small shard size splits every group over several trees.
    for shard in (20_000, 4):
        links = [tuple(r) for r in close_links(rows, shard=shard).collect()]
        assert groups_of(links, range(len(prints))) == expected


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(1, 61)} | {200: 100}


def test_copies_share_the_smallest_id(spark):
    rows = [(5, "a b c d"), (3, "A b c  d"), (9, "something else altogether"), (4, None), (8, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {5: 3, 3: 3, 9: 9, 4: 4, 8: 4}
