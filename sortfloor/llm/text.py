"""What the corpus operators share: reading documents, folds, labelled
samples and Python functions over text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(key: Column, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its key as text; 0 for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def text_function(row: Callable[[str], tuple], schema: str) -> Callable[[Column], Column]:
    """A column function that applies `row` to each text and returns a struct.

    A null text counts as empty.  The function is marked as non-deterministic
    so that Spark never runs it a second time for a filter on its result.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([row(text or "") for text in texts], columns=names)

    return lambda column: F.pandas_udf(apply, schema).asNondeterministic()(column)


def texts_function(rows: Callable[[list[str]], list[tuple]], schema: str, characters: int = 2_000_000) -> Callable[[Column], Column]:
    """A column function like that of `text_function`, for work on many texts at once.

    `rows` gets whole texts that together have up to about `characters`
    characters (a longer text comes alone) and returns one row for each.
    """
    names = [field.split()[0] for field in schema.split(";")]

    def chunks(texts: pd.Series) -> Iterator[list[str]]:
        waiting, size = [], 0
        for text in texts:
            text = text or ""
            if waiting and size + len(text) > characters:
                yield waiting
                waiting, size = [], 0
            waiting.append(text)
            size += len(text)
        if waiting:
            yield waiting

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([row for chunk in chunks(texts) for row in rows(chunk)], columns=names)

    return lambda column: F.pandas_udf(apply, schema.replace(";", ",")).asNondeterministic()(column)


def excerpt(text: str, key: str, characters: int) -> Column:
    """A text, or `characters` of it from a place on that a hash of its key gives."""
    size = F.length(text)
    start = F.when(size > characters, 1 + F.pmod(F.xxhash64(F.lit("start"), key), size - characters)).otherwise(1)
    return F.substring(text, start, F.lit(characters))


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label, chosen by a hash of their key.

    Rows without a label are left out.  The expected size is bounded by
    `per_label` times the number of labels, whatever the table's size.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    parts = 1 << 30
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[label], min(parts, parts * per_label // r["count"]))])
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(parts)) < share[F.col(label)])
