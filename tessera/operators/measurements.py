"""Temperature readings: strict parsing of tab-separated lines and monthly averages.

A reading line is ``year<TAB>month<TAB>temperature<TAB>quality[<TAB>extra...]``.
Year, month and temperature are integers, quality a decimal number or ``NaN``;
later fields are ignored. Every line is validated as a whole: each parsed
field carries the check of the entire line, so any use of any field fails the
query on a malformed line (fewer than four fields, blanks, other text,
overflow).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import checked, fields, is_double_text, is_integer_text

# Default minimum quality of a reading that counts towards an average.
DEFAULT_MIN_QUALITY = 0.25
# First and last year of the usual climate normal.
BASE_YEARS = (1961, 1990)


def parse_readings(lines: DataFrame, text_col: str = "value", keep=("line_no",)) -> DataFrame:
    """Typed (year, month, temperature, quality) per line; malformed lines fail the query."""
    parts = fields(F.col(text_col), "\t")
    typed = [
        F.get(parts, 0).try_cast("int"),
        F.get(parts, 1).try_cast("int"),
        F.get(parts, 2).try_cast("int"),
        F.get(parts, 3).try_cast("double"),
    ]
    valid = (
        (F.size(parts) >= 4)
        & is_integer_text(F.get(parts, 0))
        & is_integer_text(F.get(parts, 1))
        & is_integer_text(F.get(parts, 2))
        & is_double_text(F.get(parts, 3))
    )
    for value in typed:
        valid = valid & value.isNotNull()
    keep = [c for c in keep if c in lines.columns]
    label = F.col(keep[0]).cast("string") if keep else F.col(text_col)
    message = F.concat(F.lit("malformed reading line: "), label)
    staged = lines.select(
        *keep,
        *[v.alias(f"_f{i}") for i, v in enumerate(typed)],
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        message.alias("_msg"),
    )
    names = ("year", "month", "temperature", "quality")
    return staged.select(
        *keep, *[checked(F.col(f"_f{i}"), F.col("_valid"), F.col("_msg")).alias(n) for i, n in enumerate(names)]
    )


def monthly_average(readings: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """Mean temperature per (year, month) of readings with quality >= ``min_quality``.

    NaN quality never counts (Spark orders NaN above every number, so the
    comparison alone would let it through).
    """
    good = readings.where((F.col("quality") >= F.lit(float(min_quality))) & ~F.isnan("quality"))
    return good.groupBy("year", "month").agg(F.avg(F.col("temperature").cast("long")).alias("average"))


def temperature_anomalies(
    readings: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY, base_years: tuple[int, int] = BASE_YEARS
) -> DataFrame:
    """Monthly averages with the ``normal`` of their calendar month and the ``anomaly``, their difference.

    The normal is the mean of the calendar month's averages over ``base_years``
    (both included), each year weighing the same. Without any such average both
    columns are null.
    """
    averages = monthly_average(readings, min_quality)
    # One row per year and month is left, so a calendar month is a small window.
    in_base = F.when(F.col("year").between(*base_years), F.col("average"))
    normal = F.avg(in_base).over(Window.partitionBy("month"))
    return averages.withColumn("normal", normal).withColumn("anomaly", F.col("average") - F.col("normal"))
