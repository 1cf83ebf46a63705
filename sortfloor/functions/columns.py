"""Column expressions shared by the die jobs.

All are built from Spark SQL functions so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A decimal number with an optional sign, fraction and exponent.
_NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Letter of each measurement category in a test mode.
CATEGORY_LETTERS = {"PRODUCTIVE": "P", "ENGINEERING": "E", "ANALYSIS": "X"}


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_code(producttype: str | Column = "producttype") -> Column:
    """The 11-character product code; shorter text is kept whole."""
    return F.substring(_c(producttype), 1, 11)


def category_letter(category: str | Column = "meascategory") -> Column:
    c = _c(category)
    expr = None
    for name, letter in CATEGORY_LETTERS.items():
        expr = (F.when(c == name, F.lit(letter)) if expr is None else expr.when(c == name, F.lit(letter)))
    return expr.otherwise(c)


def test_mode(step: str | Column = "measstep", substep: str | Column = "submeasstep",
              category: str | Column = "meascategory") -> Column:
    """Insertion + sub-step + category letter, such as ``S1AP``; an unknown
    category text is appended unchanged."""
    return F.concat(_c(step), _c(substep), category_letter(category))


def insertion_of_mode(mode: str | Column = "test_mode") -> Column:
    return F.substring(_c(mode), 1, 2)


def parse_time(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz; anything else is null."""
    t = _c(text)
    return F.when(t.rlike(_TIME_SHAPE), t.try_cast("timestamp_ntz"))


def parse_measure(text: str | Column) -> Column:
    """Decimal text as double; empty, ``NaN``, ``#OVF`` and other text give null."""
    t = _c(text)
    return F.when(t.rlike(_NUMBER_SHAPE), t.try_cast("double"))


def measure_or_zero(text: str | Column) -> Column:
    """Finite decimal text as double, everything else 0 (model input)."""
    v = parse_measure(text)
    return F.when(v.isNotNull() & (F.abs(v) != F.lit(float("inf"))), v).otherwise(F.lit(0.0))


def round5(c: str | Column) -> Column:
    """Round to 5 decimals, half to even, with -0.0 folded into 0.0."""
    return F.rint(_c(c) * F.lit(1e5)) / F.lit(1e5) + F.lit(0.0)


def model_key(product: str | Column, revision: str | Column) -> Column:
    """``{product}_{revision without dots}``, the stem of a model's artefact names."""
    return F.concat(_c(product), F.lit("_"), F.regexp_replace(_c(revision), r"\.", ""))
