"""CSV files read by several tasks, with line breaks inside fields.

The field values are made up for the test.
"""

import csv
import random

import pytest
from pyspark.sql import functions as F

from tessera.sources.csv import csv_records, read_numbered_csv

SCHEMA = "code string, text string, n int"
FIELDS = ["", "MUG", "two\nlines", '7" FRAME, RED', '\n\n"\n', ",", " ", "é\n" * 40, '"', "x" * 300]


@pytest.fixture(params=[40, 333, 10_000_000])
def split_bytes(request, spark):
    conf = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": 1}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, str(value))
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(path, rows, header=("code", "text", "n")):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_records_are_the_same_for_any_split(spark, scratch, split_bytes):
    rng = random.Random(5)
    rows = [(rng.choice(FIELDS), rng.choice(FIELDS), i) for i in range(150)]
    _write(scratch + "/a.csv", rows[:60])
    _write(scratch + "/b.csv", [], header=("code", "a title\nof two lines that is longer than a split of the file", "n"))
    _write(scratch + "/c.csv", rows[60:], header=("code", "a title\nof two lines that is longer than a split of the file", "n"))
    if split_bytes < 1000:
        assert spark.read.text(scratch).select(F.spark_partition_id()).distinct().count() > 10
    found = sorted(map(tuple, read_numbered_csv(spark, scratch, SCHEMA, "id").collect()))
    assert found == [(i, code or None, text or None, n) for i, (code, text, n) in enumerate(rows)]


def test_lines_keep_their_order_when_the_join_moves_them(spark, scratch, split_bytes):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _write(scratch + "/a.csv", [("two\nlines", "x", i) for i in range(200)])
        assert [r.n for r in read_numbered_csv(spark, scratch, SCHEMA).orderBy("line_id").collect()] == list(range(200))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_files_and_lines_hold_no_record(spark, scratch):
    open(scratch + "/a.csv", "w").close()
    assert read_numbered_csv(spark, scratch, SCHEMA).count() == 0
    with open(scratch + "/b.csv", "w") as f:
        f.write("\ncode,text,n\n\n\na,b,1\n\nc,d,2")
    assert sorted(map(tuple, read_numbered_csv(spark, scratch, SCHEMA).collect())) == [(0, "a", "b", 1), (1, "c", "d", 2)]


def test_a_stray_quote_fails_instead_of_swallowing_records(spark, scratch):
    with open(scratch + "/a.csv", "w") as f:
        f.write('code,text,n\na,7" FRAME,1\nb,MUG,2\nc,8" FRAME,3\n')
    with pytest.raises(Exception, match="MALFORMED"):
        csv_records(spark, scratch).collect()
