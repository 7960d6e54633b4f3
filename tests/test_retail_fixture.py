"""Retail ETL and queries on a small hand-made sales table with every kind of odd line.

The sales lines below are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from tessera.plans.retail import etl, export, jobs, queries
from tessera.operators import profile

RAW_SCHEMA = (
    "line_no bigint, invoice string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, price decimal(12,3), customer_id double, country string"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


ROWS = [
    (0, "100", "A1", "MUG", 2, ts("2011-11-07 09:00:00"), D("1.50"), 1.0, "France"),
    (1, "100", "B2", '7" FRAME, RED', 1, ts("2011-11-08 00:00:00"), D("4.00"), 1.0, "France"),
    (2, "101", "A1", "MUG", 5, ts("2011-11-08 10:00:00"), D("9.00"), None, "Spain"),
    (3, "C102", "A1", "MUG", -1, ts("2011-11-08 11:00:00"), D("1.50"), 2.0, "Spain"),
    (4, "103", "A1", "LARGE MUG", 3, ts("2011-11-08 12:00:00"), D("2.00"), 2.0, "Spain"),
    (5, "104", "C3", None, 4, ts("2012-11-08 00:00:00"), D("0.25"), 1.0, "Italy"),
    (6, "105", "B2", "FRAME", 1, ts("2012-11-08 08:00:00"), D("0"), 2.0, "Spain"),
    (7, "106", "A1", "MUG", 1, ts("2012-11-08 09:00:00"), D("1.50"), 1.0, "France"),
]


@pytest.fixture(scope="module")
def raw(spark):
    # Line numbers with gaps, and spread over several partitions, must not change the ids.
    return spark.createDataFrame(ROWS, RAW_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def numbered(raw):
    return etl.number_lines(raw, buckets=3)


@pytest.fixture(scope="module")
def star(numbered):
    return etl.star_tables(numbered.clean())


def test_clean_line_ids(numbered):
    assert sorted(r.id for r in numbered.clean().collect()) == [0, 1, 4, 5, 7]
    assert numbered.n_raw == 8 and numbered.n_clean == 5


def test_ids_ignore_gaps_in_line_numbers(spark):
    rows = [(n * 7 + 3, f"{n}") for n in range(50)]
    df = spark.createDataFrame(rows, "line_no bigint, invoice string").repartition(5)
    from tessera.operators.ordering import assign_positions

    out, totals = assign_positions(df, "line_no", {"id": None}, buckets=4)
    got = sorted((r.line_no, r.id) for r in out.collect())
    assert got == [(n * 7 + 3, n) for n in range(50)]
    assert totals.as_dict() == {"id": 50}


def test_prefix_at_40_percent(numbered):
    kept = numbered.kept_by_pct().where("pct = 40").collect()
    assert sorted(r.id for r in kept) == [0, 1]
    assert numbered.kept_by_pct().where("pct = 100").count() == 5


def test_distinct_counts(numbered):
    rows = {r.pct: r for r in export.distinct_counts(numbered).collect()}
    r = rows[100]
    assert (r.invoices, r.customers, r.products, r.ids) == (4, 2, 3, 5)
    assert (rows[40].invoices, rows[40].ids) == (1, 2)


def test_distinct_counts_approx_equal_exact_when_small(numbered):
    exact = {r.pct: tuple(r) for r in export.distinct_counts(numbered).collect()}
    approx = {r.pct: tuple(r) for r in export.distinct_counts_approx(numbered).collect()}
    assert approx == exact


def test_describe_quantity(numbered):
    rows = export.describe_table(numbered).where("pct = 100 and column = 'quantity'").collect()
    r = rows[0]
    assert (r["count"], r["mean"], r["min"], r["q25"], r["q50"], r["q75"], r["max"]) == (5, 2.2, 1.0, 1.0, 2.0, 3.0, 4.0)
    assert r["std"] == pytest.approx(1.3038404810405297)


def test_product_dim_keeps_highest_price(star):
    got = sorted(tuple(r) for r in star.product.collect())
    assert got == [("A1", "LARGE MUG", D("2.000")), ("B2", '7" FRAME, RED', D("4.000")), ("C3", None, D("0.250"))]


def test_customer_dim_first_country_and_stand_ins(star):
    got = {r.id: r for r in star.customer.collect()}
    assert {k: v.country for k, v in got.items()} == {1: "France", 2: "Spain"}
    one = got[1]
    assert one.email == "1@gmail.com"
    assert 1111111111 <= int(one.phone_number) < 9999999999
    assert 11111 <= int(one.postcode) < 99999
    assert one.has_loyalty_card == (int(one.house_number) % 2 == 1)


def test_wide_totals_use_highest_price(star):
    wide = etl.wide_table(star)
    got = [(r.invoice_id, r.invoice_total) for r in wide.orderBy("invoice_id").collect()]
    assert got == [(0, D("4.000")), (1, D("4.000")), (4, D("6.000")), (5, D("1.000")), (7, D("2.000"))]


def test_rollups(star):
    wide = etl.wide_table(star)
    daily = {r.invoice_date.isoformat(): r.daily_revenue for r in etl.daily_revenue(wide).collect()}
    assert daily == {"2011-11-07": D("4.000"), "2011-11-08": D("10.000"), "2012-11-08": D("3.000")}
    revenue = {r.product_code: r.product_total_revenue for r in etl.product_revenue(wide).collect()}
    assert revenue == {"A1": D("12.000"), "B2": D("4.000")}
    units = {r.product_code: r.product_total_quantity_sold for r in etl.product_sale_counts(wide).collect()}
    assert units == {"A1": 6, "B2": 1}


def test_star_product_queries_keep_null_descriptions(star):
    units = [(r.code, r.total_quantity_sold) for r in queries.units_by_product_star(star.invoice, star.product).collect()]
    assert units == [("A1", 6), ("C3", 4), ("B2", 1)]
    revenue = [(r.code, r.total_revenue) for r in queries.revenue_by_product_star(star.invoice, star.product).collect()]
    assert revenue == [("A1", D("12.000")), ("B2", D("4.000")), ("C3", D("1.000"))]


def test_customer_questions(star):
    s = star
    email = queries.invoice_email_star(s.invoice, s.customer, invoice_id=4).collect()
    assert [r.email for r in email] == ["2@gmail.com"]
    assert queries.invoice_email_star(s.invoice, s.customer, invoice_id=2).count() == 0
    last = queries.last_purchase_star(s.invoice, s.customer, customer_id=1).collect()
    assert [r.invoice_date for r in last] == [ts("2012-11-08 09:00:00")]
    assert queries.last_purchase_star(s.invoice, s.customer, customer_id=99).count() == 0
    between = queries.purchases_between_star(
        s.invoice, s.customer, s.product, 1, ts("2011-11-08 00:00:00"), ts("2012-11-08 00:00:00")
    ).collect()
    assert [r.invoice_id for r in between] == [5, 1]
    history = queries.purchase_history_star(s.invoice, s.customer, s.product, 1).collect()
    assert [r.invoice_id for r in history] == [7, 5, 1, 0]


def test_spend_questions(star):
    s = star
    top = [(r.email, r.total_expenditure) for r in queries.top_customers_star(s.invoice, s.customer, s.product).collect()]
    assert top == [("1@gmail.com", D("11.000")), ("2@gmail.com", D("6.000"))]
    avg = [(r.id, r.average_order_expenditure) for r in queries.average_spend_star(s.invoice, s.customer, s.product).collect()]
    assert avg == [(2, 6.0), (1, 2.75)]
    wide = etl.wide_table(s)
    both = sorted(tuple(r) for r in queries.spend_and_orders_wide(wide).collect())
    assert both == [(1, D("11.000"), 4), (2, D("6.000"), 1)]


def test_postcode_questions(star):
    s = star
    postcode = [r.postcode for r in s.customer.where("id = 2").collect()][0]
    assert [r.invoice_id for r in queries.invoices_by_postcode_star(s.invoice, s.customer, postcode).collect()] == [4]
    wide = etl.wide_table(s)
    assert [r.invoice_id for r in queries.invoices_by_postcode_wide(wide, postcode).collect()] == [4]
    assert queries.invoices_by_postcode_star(s.invoice, s.customer, "00000").count() == 0


def test_undated_line_sorts_first_in_star_history(spark):
    rows = ROWS + [(8, "107", "A1", "MUG", 1, None, D("1.00"), 1.0, "France")]
    numbered = etl.number_lines(spark.createDataFrame(rows, RAW_SCHEMA))
    s = etl.star_tables(numbered.clean())
    history = queries.purchase_history_star(s.invoice, s.customer, s.product, 1).collect()
    assert [r.invoice_id for r in history] == [8, 7, 5, 1, 0]
    assert [r.invoice_date for r in queries.last_purchase_star(s.invoice, s.customer, 1).collect()] == [None]
    wide = etl.stored_wide(etl.wide_table(s))
    assert [r.invoice_date for r in queries.last_purchase_wide(wide, 1).collect()] == [ts("2012-11-08 09:00:00")]
    by_day = queries.revenue_by_day_star(s.invoice, s.product).collect()
    assert by_day[0].date is None and by_day[0].total_revenue == D("2.000")


def test_profile_cut_boundaries(spark):
    df = spark.createDataFrame([(i, f"v{i % 3}") for i in range(10)], "r long, v string")
    from pyspark.sql import functions as F

    got = {r.pct: r.vals for r in profile.distinct_counts(df, "r", {"vals": F.col("v")}, {}, {50: 5, 10: 1}).collect()}
    assert got == {50: 3, 10: 1}


def test_star_export_reads_back_with_declared_types(spark, numbered, scratch):
    paths = export.export_star(numbered, scratch + "/star", percentages=(40, 100))
    back = export.read_star_export(spark, paths, 100)
    star = etl.star_tables(numbered.kept(100))
    for name in ("invoice", "product", "customer"):
        assert sorted(back[name].collect()) == sorted(getattr(star, name).drop("n_lines").collect())
    counts = {r.pct: r.ids for r in spark.read.option("header", True).csv(paths.distinct_counts).collect()}
    assert counts == {"40": "2", "100": "5"}


def test_product_price_ties_go_to_the_smallest_line(spark):
    rows = [
        (9, "1", "X", "LATER", 1, ts("2022-01-01 00:00:00"), D("5.000"), 1.0, "A"),
        (3, "1", "X", "EARLIER", 1, ts("2022-01-01 00:00:00"), D("5.000"), 1.0, "A"),
        (5, "1", "X", "CHEAPER", 1, ts("2022-01-01 00:00:00"), D("4.999"), 1.0, "A"),
        (2, "1", "Y", None, 1, ts("2022-01-01 00:00:00"), D("123456789.999"), 1.0, "A"),
        (8, "1", "Y", "LOWER", 1, ts("2022-01-01 00:00:00"), D("0.001"), 1.0, "A"),
    ]
    got = sorted(tuple(r) for r in etl.product_dim(spark.createDataFrame(rows, RAW_SCHEMA)).collect())
    assert got == [("X", "EARLIER", D("5.000")), ("Y", None, D("123456789.999"))]


def test_product_dim_is_hash_aggregated(spark, raw):
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    plan = plan_of(etl.product_winners(etl.clean_sales(raw)))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_descriptions_are_found_without_moving_the_lines(spark, sf0001):
    plan = jobs.product_dim(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("buckets", [1, 2, 50])
def test_ids_for_any_bucket_count_and_tiny_inputs(spark, buckets):
    from tessera.operators.ordering import assign_positions

    for rows in ([(5, "a")], [(1, "a"), (2, "b"), (3, "c")], []):
        df = spark.createDataFrame(rows, "line_no bigint, invoice string")
        out, totals = assign_positions(df, "line_no", {"id": None}, buckets=buckets)
        assert sorted((r.line_no, r.id) for r in out.collect()) == [(r[0], i) for i, r in enumerate(sorted(rows))]
        assert totals["id"] == len(rows)
