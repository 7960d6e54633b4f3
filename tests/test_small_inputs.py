"""Jobs on sales tables without lines and with three lines, and further reports on a few lines.

The sales lines and examples below are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from tessera.operators import linalg, profile
from tessera.plans.retail import export, history, jobs, reports
from tessera.plans.retail import sql as retail_sql
from tessera.sources.keyed import KeyedTable
from tessera.streaming import jobs as streaming

RAW_SCHEMA = (
    "line_no bigint, invoice string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, price decimal(12,3), customer_id double, country string"
)
DAY = dt.datetime(2022, 3, 1, 9, 30)
THREE = [
    (4, "1", "A", "MUG", 2, DAY, D("1.5"), 13000.0, "France"),
    (6, "1", "B", None, 1, None, D("2.25"), 13000.0, "France"),
    (9, "2", "A", "MUG", 3, DAY + dt.timedelta(40), D("1.25"), 7.0, "Spain"),
]
JOBS = [
    (jobs.distinct_counts, None),
    (jobs.describe_table, None),
    (jobs.retail_keyed_load, retail_sql.RETAIL_KEYED_LOAD_SQL),
    (jobs.retail_star_export, retail_sql.RETAIL_STAR_EXPORT_SQL),
    (jobs.purchase_history_wide, retail_sql.PURCHASE_HISTORY_WIDE_SQL),
    (jobs.customer_spend_wide, retail_sql.CUSTOMER_SPEND_WIDE_SQL),
    (jobs.revenue_by_day_rollup, retail_sql.REVENUE_BY_DAY_ROLLUP_SQL),
    (jobs.top_customers_star, retail_sql.TOP_CUSTOMERS_STAR_SQL),
    (jobs.match_cancellations, retail_sql.MATCH_CANCELLATIONS_SQL),
    (jobs.repeat_purchase_rate, retail_sql.REPEAT_PURCHASE_RATE_SQL),
    (jobs.frequently_bought_together, retail_sql.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    (jobs.recommend_products, retail_sql.RECOMMEND_PRODUCTS_SQL),
    (streaming.streaming_customer_invoice_upsert, retail_sql.STORED_WIDE_SQL),
]


@pytest.fixture(scope="module", params=[0, 3], ids=["no lines", "three lines"])
def small(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sales")
    frame = spark.createDataFrame(THREE[: request.param], RAW_SCHEMA).toPandas()
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(spark.createDataFrame([], RAW_SCHEMA).schema)
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), folder / "retail_lines.parquet")
    return str(folder), request.param


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_small_sales_tables(spark, small, job, sql):
    folder, lines = small
    rows = job(spark, folder).collect()
    if sql:
        assert_same_rows(rows, duck(folder).execute(sql).fetchall())
    elif job is jobs.distinct_counts:
        kept = [lines * pct // 100 for pct in (20, 40, 60, 80, 100)]
        assert [r.ids for r in sorted(rows)] == kept
    else:
        assert len(rows) == 20
        assert {r["count"] for r in rows if r.pct == 20} == {0}


def test_cancellation_takes_latest_sale_up_to_its_moment(spark):
    def line(no, invoice, day, customer=1.0, quantity=1):
        at = None if day is None else DAY + dt.timedelta(day)
        return (no, invoice, "A", "MUG", quantity, at, D("1"), customer, "France")

    rows = [
        line(1, "10", 0), line(2, "11", 5), line(3, "12", 5), line(4, "13", 9),
        line(5, "C1", 5, quantity=-1), line(6, "C2", 7, quantity=-1), line(7, "C3", -1, quantity=-1),
        line(8, "C4", None), line(9, "C5", 7, customer=None), line(10, "C6", 20),
    ]
    found = history.match_cancellations(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert {r.line_no: r.sale_line_no for r in found} == {5: 3, 6: 3, 7: None, 8: None, 9: None, 10: 4}


def test_pairs_on_the_same_invoice(spark):
    bought = [("1", "A"), ("1", "B"), ("1", "A"), ("2", "A"), ("2", "B"), ("3", "A"), ("4", "C"), ("1", "C")]
    clean = spark.createDataFrame(bought, "invoice string, stock_code string")
    found = reports.frequently_bought_together(clean, min_share=0.5).collect()
    assert sorted(map(tuple, found)) == [("A", "B", 2, 2 / 3, 4 / 3), ("B", "A", 2, 1.0, 4 / 3)]


def test_recommendations_with_ties_and_without_pairs(spark):
    # Made-up purchases: every invoice is (customer, products).
    invoices = [(1, "ABé"), (2, "ABé"), (3, "ACz"), (4, "A"), (5, "z"), (6, "B"), (7, "AB"), (8, "Q")]
    lines = [(str(n), code, float(customer)) for n, (customer, codes) in enumerate(invoices) for code in codes * 2]
    clean = spark.createDataFrame(lines, "invoice string, stock_code string, customer_id double")
    found = {}
    for r in reports.recommend_products(clean, min_share=0.1, top=2).orderBy("customer_id", "rank").collect():
        found.setdefault(r.customer_id, []).append((r["rank"], r.product_code, r.score, r.because_of))
    assert found == {
        1: [(1, "C", 1 / 5, "A"), (2, "z", 1 / 5, "A")],
        2: [(1, "C", 1 / 5, "A"), (2, "z", 1 / 5, "A")],
        3: [(1, "B", 3 / 5, "A"), (2, "é", 2 / 5, "A")],
        4: [(1, "B", 3 / 5, "A"), (2, "é", 2 / 5, "A")],
        5: [(1, "A", 1 / 2, "z"), (2, "C", 1 / 2, "z")],
        6: [(1, "A", 3 / 4, "B"), (2, "é", 2 / 4, "B")],
        7: [(1, "é", 2 / 4, "B"), (2, "C", 1 / 5, "A")],
    }
    assert reports.recommend_products(clean, min_share=1).count() == 0


def shuffled_rows(plan) -> list[int]:
    """Rows that each exchange of an executed plan wrote."""
    name = plan.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return shuffled_rows(plan.executedPlan())
    if "QueryStage" in name:
        return shuffled_rows(plan.plan())
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if name == "Exchange" else []
    return own + [n for i in range(plan.children().size()) for n in shuffled_rows(plan.children().apply(i))]


def test_recommendations_shuffle_purchases_not_candidates(spark):
    products, customers, each = 60, 400, 10
    customer, item = f"id div {each}", f"id % {each}"
    lines = spark.range(customers * each).selectExpr(
        f"string({customer}) AS invoice", f"string(({customer} * 7 + {item}) % {products}) AS stock_code", f"double({customer}) AS customer_id"
    )
    found = reports.recommend_products(lines)
    assert len(found.collect()) == customers * 10
    rows = shuffled_rows(found._jdf.queryExecution().executedPlan())
    assert rows and max(rows) <= customers * each


def test_exported_records_are_numbered_over_files_and_line_breaks(spark, scratch):
    first = 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n'
    (Path(scratch) / "part-1.csv").write_text(first + '1,A,"MUG\n""BIG"", RED",2,2022-03-01 09:30:00.25,1.5,7.0,""\n1,A,NA,1,,,,\n')
    (Path(scratch) / "part-2.csv").write_text(first + "2,B,  ,-1,2022-03-02 00:00:00,0.125,,France\n")
    at = dt.datetime(2022, 3, 1, 9, 30, 0, 250000)
    assert sorted(map(tuple, export.import_sales(spark, scratch).collect())) == [
        (0, "1", "A", 'MUG\n"BIG", RED', 2, at, D("1.5"), 7.0, None),
        (1, "1", "A", "NA", 1, None, None, None, None),
        (2, "2", "B", "  ", -1, dt.datetime(2022, 3, 2), D("0.125"), None, "France"),
    ]
    (Path(scratch) / "part-3.csv").write_text(first + "3,B,MUG,many,,,,\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        export.import_sales(spark, scratch).collect()


def test_quartiles_need_no_whole_column_in_one_task(spark):
    values = np.random.default_rng(1).normal(0, 5, 3000).round(1)
    rows = spark.createDataFrame([(i % 2, float(v)) for i, v in enumerate(values)], "pct int, x double")
    found = {r.pct: (r.q25, r.q50, r.q75) for r in profile.describe(rows, ["x"]).collect()}
    for part in (0, 1):
        np.testing.assert_allclose(found[part], np.quantile(values[part::2], [0.25, 0.5, 0.75]), rtol=1e-9, atol=1e-12)


def test_returning_to_a_country_opens_a_new_period(spark):
    days = [("France", 0), ("France", 1), ("Spain", 1.1), ("Spain", 8), ("France", 9)]
    rows = [(n, "1", "A", "MUG", 1, DAY + dt.timedelta(d), D("1"), 1.0, c) for n, (c, d) in enumerate(days)]
    found = history.customer_country_history(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("valid_from").collect()
    starts = [DAY, DAY + dt.timedelta(1.1), DAY + dt.timedelta(9)]
    assert [tuple(r) for r in found] == [
        (1, "France", starts[0], starts[1]), (1, "Spain", starts[1], starts[2]), (1, "France", starts[2], None)
    ]


def test_regression_diagnostics_match_textbook_formulas(spark):
    random = np.random.default_rng(3)
    x = np.column_stack([np.ones(60), random.normal(0, 1, 60), random.normal(5, 100, 60)])
    y = x @ [1.0, 2.0, 0.1] + random.normal(0, 1, 60)
    obs = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    found = np.array([r[1:] for r in linalg.regression_diagnostics(obs).orderBy("feature_index").collect()])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    rss = ((y - x @ beta) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / 57)
    r_squared = np.full(3, 1 - rss / ((y - y.mean()) ** 2).sum())
    np.testing.assert_allclose(found, np.column_stack([beta, errors, beta / errors, r_squared]), rtol=1e-8)
    with pytest.raises(ValueError, match="too few"):
        linalg.regression_diagnostics(obs.limit(3)).collect()


def test_one_customer_is_in_few_files_of_the_stored_table(spark, sf0001, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = KeyedTable(spark, f"{scratch}/wide", ["customer_id", "invoice_id"], cluster_by=["customer_id", "invoice_id"])
        table.replace(jobs.wide(spark, sf0001), keys_unique=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = table.read().select("customer_id", F.input_file_name().alias("file"))
    other = files.where("customer_id != 13000").first().customer_id
    assert files.where(F.col("customer_id") == other).select("file").distinct().count() < files.select("file").distinct().count()
