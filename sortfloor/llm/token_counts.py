"""Token counts of texts under a unigram piece vocabulary.

The distinct pre-tokens of many texts go into a trie.  Dynamic programming
scores every shared prefix once, and the token counts at the terminal nodes
add up to the counts of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.llm.pieces import Pieces, default_model, pretokens, slices, tries
from sortfloor.llm.text import documents


def count_tokens(texts: list[str], pieces: Pieces) -> list[int]:
    """The number of tokens of each text."""
    split = [pretokens(text) for text in texts]
    counts: dict[str, int] = {}
    for trie in tries(set().union(*split), pieces):
        counts.update(zip(trie.words, trie.ends(trie.tokens).tolist()))
    return [sum(map(counts.__getitem__, words)) for words in split]


def token_counter(spark: SparkSession, model: str) -> Callable[[Column], Column]:
    """A column function that counts the tokens of a text with a model file's pieces."""
    pieces = spark.sparkContext.broadcast(Pieces.load(model))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.Series([n for part in slices(texts) for n in count_tokens(part, pieces.value)], dtype="int64")

    return lambda text: F.pandas_udf(count, "long").asNondeterministic()(text)


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The number of tokens of every document; null and empty texts have none."""
    count = token_counter(spark, model or default_model())
    return documents(spark, folder).select("doc_id", count("text").alias("n_tokens"))
