"""Erased customers and returned goods in the stored sales. The sales below are made up for the test."""

import datetime as dt
import glob
from decimal import Decimal as D

import pytest

from tessera.plans.retail import corrections, etl, jobs
from tessera.session import RunFolder

RAW = "line_no bigint, invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, price decimal(12,3), customer_id double, country string"


def day(n):
    return dt.datetime(2022, 1, n, 9, 30)


ROWS = [
    (10, "1", "A", "Mug", 5, day(3), D("2"), 1.0, "France"),
    (11, "1", "B", "Cup", 2, day(3), D("9"), 1.0, "France"),  # the highest price of B, set by customer 1
    (12, "2", "B", "Old cup", 4, day(4), D("1"), 2.0, "France"),
    (13, "2", "A", "Mug", 1, None, D("2"), 2.0, "France"),
    (14, "3", "C", "Tin", 1, day(5), D("3"), 1.0, "France"),
    (15, "4", "D", "Bag", 7, None, D("3"), 1.0, "France"),
    (20, "C5", "B", "Old cup", -3, day(6), D("1"), 2.0, "France"),
    (21, "C6", "B", "Old cup", -3, day(7), D("1"), 2.0, "France"),
    (22, "C7", "A", "Mug", -2, day(7), D("2"), 1.0, "France"),
    (23, "C8", "A", "Mug", -2, day(7), D("2"), 3.0, "France"),  # never bought it
]


@pytest.fixture()
def stored(spark):
    raw = spark.createDataFrame(ROWS, RAW)
    run = RunFolder(spark, "corrections-test")
    numbered = run.write(etl.number_lines(raw).lines, "numbered")
    return jobs.stored_sales(spark, run, numbered), numbered, etl.clean_sales(raw), run


def contents(tables):
    return {name: sorted(map(tuple, table.read().collect()), key=repr) for name, table in tables.items()}


def test_erasing_a_customer_leaves_the_others_as_they_were(spark, stored):
    tables, numbered, clean, run = stored
    before = contents(tables)
    corrections.erase_customer(tables, clean, 99)
    assert contents(tables) == before
    corrections.erase_customer(tables, clean, 1)
    after = contents(tables)
    assert after["customer_invoice"] == [r for r in before["customer_invoice"] if r[0] == 2]
    assert after["daily_revenue"] == [(dt.date(2022, 1, 4), D("36.000"))]
    assert after["product_revenue"] == [("A", D("2.000"), "Mug"), ("B", D("36.000"), "Cup")]
    assert after["product_sale_counts"] == [("A", 1, "Mug"), ("B", 4, "Cup")]
    folder = tables["customer_invoice"].path.removeprefix("file:")
    files = glob.glob(f"{folder}/**/rows/**/*.parquet", recursive=True)
    assert files and all(r.customer_id == 2 for r in spark.read.parquet(*files).collect())
    assert all(len(table.committed_versions()) == 1 for table in tables.values())
    corrections.erase_customer(tables, clean, 1)
    assert contents(tables) == after


def test_a_stopped_correction_is_completed_by_the_next(stored, monkeypatch):
    tables, numbered, clean, run = stored

    def stop(keys):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(tables["customer_invoice"], "delete", stop)
        corrections.erase_customer(tables, clean, 1)
    assert len(contents(tables)["customer_invoice"]) == 4
    corrections.erase_customer(tables, clean, 1)
    assert contents(tables)["product_revenue"] == [("A", D("2.000"), "Mug"), ("B", D("36.000"), "Cup")]
    assert len(contents(tables)["customer_invoice"]) == 1


def test_returns_are_taken_off_once(stored):
    tables, numbered, clean, run = stored
    for _ in range(2):
        corrections.apply_returns(tables, numbered)
        after = contents(tables)
        assert {(r[3], r[-2], r[-1]) for r in after["customer_invoice"]} == {
            (0, 3, D("6.000")), (1, 2, D("18.000")), (2, 0, D("0.000")), (4, 1, D("3.000"))
        }
        assert after["daily_revenue"] == [(dt.date(2022, 1, 3), D("24.000")), (dt.date(2022, 1, 4), D("0.000")), (dt.date(2022, 1, 5), D("3.000"))]
        assert after["product_sale_counts"] == [("A", 4, "Mug"), ("B", 2, "Cup"), ("C", 1, "Tin"), ("D", 7, "Bag")]
    corrections.erase_customer(tables, clean, 1)
    assert contents(tables)["product_sale_counts"] == [("A", 1, "Mug"), ("B", 0, "Cup")]
