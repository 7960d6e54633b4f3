"""CSV files with a header, written and read back losslessly with declared types.

Writing keeps leading and trailing blanks (Spark trims them by default when
writing), quotes fields that need it and escapes a quote by doubling it. An
empty string is written as ``""`` and a null as an empty field, so the two stay
distinct. Timestamps keep their microseconds, and fields may hold line breaks.
Reading takes an explicit schema and fails on a row that does not
parse instead of turning it into nulls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialise

_COMMON = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n"}

# Files with line breaks inside fields cannot be split when reading, so writing bounds their rows.
ROWS_PER_FILE = 1_000_000

# Text standing for null when writing: an unquoted empty field.
_NULL_WRITTEN = ""
# When reading, Spark turns any field equal to ``nullValue`` into null, a quoted
# empty string included when ``nullValue`` is empty. A value no field can hold
# keeps ``""`` an empty string while an unquoted empty field still reads as null.
_NULL_READ = "\u0000"

_PIECES = pa.schema([("split", pa.int64()), ("n", pa.int64()), ("piece", pa.bool_()), ("record", pa.string())])
# A record whose line breaks and commas inside fields are quoted, with every other quote doubled.
_WELL_QUOTED = r'^(?:[^"\n]++|(?<![^,])"(?:[^"]++|"")*+"(?![^,]))*+\z'


def write_csv(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header under ``path`` (one folder per partition value)."""
    writer = df.write.mode(mode).options(
        **_COMMON,
        nullValue=_NULL_WRITTEN,
        emptyValue='""',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _read_options(empty_is_null: bool) -> dict[str, str]:
    return {
        **_COMMON,
        "nullValue": "" if empty_is_null else _NULL_READ,
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        "multiLine": "true",
    }


def read_csv(spark: SparkSession, path: str, schema, empty_is_null: bool = False) -> DataFrame:
    """Read CSV with a header under ``path`` using the declared ``schema``; bad rows fail the read.

    With ``empty_is_null`` a quoted empty field is null too, not an empty string.
    One task reads a whole file; :func:`read_numbered_csv` splits large ones.
    """
    return spark.read.schema(schema).options(**_read_options(empty_is_null)).csv(path)


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the text lines of each split to records, a record ending at a line break outside quotes.

    ``n`` counts the records that start in the split from 0. What belongs to a
    record started in an earlier split comes first and has ``n`` = -1; a
    ``piece`` is a record, or part of one, that crosses the end of a split.
    """
    split, inside, n, held = None, False, 0, []

    def flush(piece: bool):
        columns = [[split], [n], [piece], ["\n".join(held)]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)

    for batch in batches:
        splits = batch.column("split").to_numpy()
        bounds = np.flatnonzero(np.diff(splits, prepend=-1, append=-1)) if len(splits) else []
        for first, end in zip(bounds[:-1], bounds[1:]):
            part = batch.slice(first, end - first)
            if splits[first] != split:
                if held:
                    yield flush(piece=True)
                split, inside, held = splits[first], part.column("inside")[0].as_py(), []
                n = -1 if inside else 0
            lines = part.column("value")
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + inside
            ends = np.flatnonzero(quotes % 2 == 0) + 1
            inside = bool(quotes[-1] % 2)
            if held or n < 0:
                # The record left open by the lines before.
                stop = ends[0] if len(ends) else len(lines)
                held += lines.slice(0, stop).to_pylist()
                if not len(ends):
                    continue
                yield flush(piece=n < 0)
                held, n, ends = [], n + 1, ends[1:]
            else:
                stop = 0
            if len(ends):
                records = pc.binary_join(pa.ListArray.from_arrays(pa.array([stop, *ends], pa.int32()), lines), "\n")
                records = records.filter(pc.not_equal(records, ""))
                count = len(records)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(count, split), pa.int64()),
                        pa.array(np.arange(n, n + count), pa.int64()),
                        pa.array(np.zeros(count, bool)),
                        records,
                    ],
                    schema=_PIECES,
                )
                n, stop = n + count, ends[-1]
            held = lines.slice(stop).to_pylist()
    if held:
        yield flush(piece=True)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record_no, record): the text of every CSV record under ``path``, without headers, numbered from 0.

    Numbers follow the order of file names and of records in a file. A large
    file is read by many tasks, also when fields hold line breaks: a first pass
    counts the quotes of every split, which tells whether the next one starts
    inside a quoted field. Only records that cross the end of a split are
    moved. Fields with a quote in them must be quoted, as :func:`write_csv`
    does; a record of several lines that breaks this rule fails the read. Empty
    lines between records are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = materialise(lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")), "csv-splits")
    # One row per split of the input, about a million for 100 TB.
    order = Window.orderBy("file", "start")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file",
        "start",
        F.row_number().over(order).cast("long").alias("split"),
        F.dense_rank().over(Window.orderBy("file")).cast("long").alias("headers"),
        (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"),
    )
    splits = materialise(splits, "csv-splits")

    placed = lines.withColumn("at", F.monotonically_increasing_id()).join(splits.drop("headers"), ["file", "start"])
    # The join may have moved the lines; their ids bring them back in order.
    placed = placed.select("split", "inside", "value", "at").sortWithinPartitions("at").drop("at")
    pieces = materialise(placed.mapInArrow(_assemble, "split bigint, n bigint, piece boolean, record string"), "csv-records")

    started = pieces.where("n >= 0").groupBy("split").agg(F.count("*").alias("records"))
    earlier = F.coalesce(F.sum("records").over(Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The first record of every file is its header, which takes no number.
    heads = F.row_number().over(Window.partitionBy("headers").orderBy("split")) == 1
    offsets = splits.join(started, "split", "left").select("split", "headers", earlier.alias("before"), heads.alias("heads"))
    numbered = pieces.join(offsets, "split").withColumn("place", F.col("before") + F.col("n"))
    header = F.col("heads") & (F.col("n") == 0)

    whole = numbered.where(~F.col("piece") & ~header)
    crossing = numbered.where("piece").groupBy("place").agg(
        F.array_sort(F.collect_list(F.struct("split", "record"))).alias("parts"),
        F.min("headers").alias("headers"),
        F.max(header).alias("header"),
    )
    crossing = crossing.where(~F.col("header")).withColumn("record", F.array_join("parts.record", "\n"))
    columns = [(F.col("place") - F.col("headers")).alias("record_no"), "record"]
    records = whole.select(*columns).unionByName(crossing.select(*columns))
    broken = F.contains("record", F.lit("\n")) & ~F.col("record").rlike(_WELL_QUOTED)
    message = F.concat(F.lit("MALFORMED quotes in the CSV record "), F.substring("record", 1, 200))
    return records.withColumn("record", F.when(broken, F.raise_error(message)).otherwise(F.col("record")))


def read_numbered_csv(spark: SparkSession, path: str, schema: str, id_col: str = "line_id") -> DataFrame:
    """Records of the CSV files under ``path``, numbered from 0 in the order of file names and of records in a file.

    Empty fields are null, quoted or not. A record counts once, however many
    text lines it spans. Large files are read by many tasks, see :func:`csv_records`.
    """
    parsed = F.from_csv("record", schema, _read_options(empty_is_null=True))
    return csv_records(spark, path).select(F.col("record_no").alias(id_col), parsed.alias("row")).select(id_col, "row.*")
