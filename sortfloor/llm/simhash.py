"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most `MAX_BITS` bits agree in at least one
of `MAX_BITS + 1` blocks of bits.  Fingerprints are therefore dealt out by the
value of each block, and every bucket keeps its own BK-tree: children hang
under their integer Hamming distance to the parent, and a search follows only
the edges within the radius.  A bucket with more than `SHARD` fingerprints is
split into several shard trees, and all of its fingerprints visit each of them.

Copies collapse to one fingerprint before any of this, and a tree reports only
links that join two groups it had not joined yet, so the number of links stays
below the number of fingerprints, whatever the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.llm.components import connected_components
from sortfloor.llm.text import documents, text_function
from sortfloor.session import checkpoint_dir

SHINGLE = 3
MAX_BITS = 3
SHARD = 20_000
BITS = 64

hash64 = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    A-Z are lower-cased.  A text with fewer words than a shingle counts as one
    shingle, and a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(hash64, map(b" ".join, parts)), np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of up to 255 bits fit into bytes, which numpy adds fastest.
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


class Tree:
    """A BK-tree of fingerprints under Hamming distance.

    A node is [fingerprint, owner, children by distance].
    """

    def __init__(self) -> None:
        self.root: list | None = None

    def within(self, print_: int, radius: int) -> Iterator[int]:
        """Owners of the fingerprints at most `radius` bits away."""
        waiting = [self.root] if self.root else []
        while waiting:
            value, owner, children = waiting.pop()
            distance = (value ^ print_).bit_count()
            if distance <= radius:
                yield owner
            if children:
                for edge in range(max(distance - radius, 0), distance + radius + 1):
                    if edge in children:
                        waiting.append(children[edge])

    def add(self, print_: int, owner: int) -> None:
        new = [print_, owner, {}]
        if self.root is None:
            self.root = new
            return
        node = self.root
        while (distance := (node[0] ^ print_).bit_count()) in node[2]:
            node = node[2][distance]
        node[2][distance] = new


def joined(rows: Iterator[tuple[int, int, bool]], radius: int) -> Iterator[tuple[int, int]]:
    """Links (owner, owner) that connect everything within `radius` in one shard.

    `rows` are (unsigned fingerprint, owner, whether it belongs to this
    shard's tree); those that belong come first.
    """
    tree, parent = Tree(), {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for print_, owner, own in rows:
        for other in tree.within(print_, radius):
            if (a := top(owner)) != (b := top(other)):
                parent[max(a, b)] = min(a, b)
                yield owner, other
        if own:
            tree.add(print_, owner)


def block_keys(print_: F.Column, max_bits: int) -> F.Column:
    """The values of the fingerprint's `max_bits + 1` blocks, each with its number."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = [F.shiftrightunsigned(print_, low).bitwiseAND((1 << (high - low)) - 1) if high - low < BITS else print_
              for low, high in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), b) for i, b in enumerate(blocks)])


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, shard: int = SHARD) -> DataFrame:
    """Links (`a`, `b`) that connect all fingerprints at most `max_bits` apart.

    `prints` has distinct values `fingerprint` and their distinct `owner`s.
    """
    keyed = prints.select("fingerprint", "owner", F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("bucket"))
    large = keyed.groupBy("bucket").count().where(F.col("count") > shard)
    shards = F.coalesce(F.ceil(F.col("count") / shard), F.lit(1)).cast("int")
    visits = keyed.join(large, "bucket", "left").withColumn("shards", shards).select(
        "bucket", "fingerprint", "owner", "shards", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    visits = visits.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "shards") == F.col("shard"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in visited)))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            found = list(joined(((r[2] & (1 << BITS) - 1, r[3], r[4]) for r in group), max_bits))
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    visited = ["bucket", "shard", "fingerprint", "owner", "own"]
    dealt = visits.select(visited).repartition("bucket", "shard").sortWithinPartitions("bucket", "shard", F.desc("own"), "owner")
    return dealt.mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's `fingerprint` (a long) and `component_id`.

    `component_id` is the smallest doc_id that links of at most `max_bits`
    differing bits reach.  Null texts count as empty; all texts without words
    share fingerprint 0 and so one component.
    """
    checkpoint_dir(docs.sparkSession)
    take = text_function(lambda text: (fingerprint(text, shingle),), "fingerprint long")
    prints = docs.select("doc_id", take("text").alias("f")).select("doc_id", "f.fingerprint").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("owner"))
    groups = connected_components(close_links(classes.where("owner is not null"), max_bits))
    classes = classes.join(groups, classes.owner == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Of rows with the same doc_id the one with the smallest text stays (by
    Unicode order, null first).  Rows without a doc_id cannot be
    told apart and all stay.
    """
    kept = near_duplicates(docs.select("doc_id", "text")).where("doc_id = component_id").select("doc_id")
    whole = F.struct(F.col("text").isNotNull(), "text", F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    first = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(whole)["row"].alias("row")).select("row.*")
    return first.select(docs.columns).union(docs.where("doc_id is null"))
