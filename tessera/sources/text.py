"""Line-oriented text input and tab-separated text output.

``read_lines`` reads one row per line (column ``value``). ``write_delimited``
writes one line per row, fields joined by a separator with no header or
quoting; a missing value is written as the text ``null`` so the columns never
shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TEXT = "null"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``, column ``value``."""
    return spark.read.text(path)


def delimited_line(df: DataFrame, columns, sep: str = "\t", null_text: str = NULL_TEXT):
    """The text line of each row: ``columns`` joined by ``sep``, nulls as ``null_text``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in columns]
    return F.concat_ws(sep, *parts).alias("value")


def write_delimited(
    df: DataFrame, path: str, columns, sep: str = "\t", null_text: str = NULL_TEXT, mode: str = "errorifexists"
) -> None:
    """Write ``columns`` of ``df`` as separator-joined text lines under ``path``."""
    df.select(delimited_line(df, columns, sep, null_text)).write.mode(mode).text(path)
