"""Words and lines of texts, as the operators of this package count them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters between words, beside the space.
GAPS = "\t\n\x0b\x0c\r"
#: A word, for Python's ``re``.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text``, in order; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), GAPS, " " * len(GAPS))
    return F.array_remove(F.split(spaced, " "), "")  # a one-character delimiter needs no regex


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where lambdas inside read it."""
    return F.transform(F.array(value), use)[0]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
