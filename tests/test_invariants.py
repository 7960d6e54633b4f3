"""Invariants on the full test tables: partition counts change nothing, star and wide forms agree,
reloading keyed tables changes nothing."""

import pytest

from oracle import assert_same_rows
from tessera.plans import batch
from tessera.plans.retail import etl, export, queries
from tessera.plans.retail import jobs as retail
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


@pytest.fixture()
def partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize(
    "job",
    [retail.assign_line_id, retail.prefix_sample, retail.customer_spend_wide, retail.top_customers_star, retail.describe_table],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partition_count(spark, sf001, partitions, job):
    results = []
    for n in (1, 3, 16):
        partitions(n)
        results.append(job(spark, sf001).collect())
    for other in results[1:]:
        assert_same_rows(other, results[0])


def test_map_reduce_least_squares_same_for_any_partition_count(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    fits = [sorted(tuple(r) for r in batch.run_map_reduce_least_squares(obs, n).collect()) for n in (1, 2, 16)]
    for other in fits[1:]:
        for (i, a), (j, b) in zip(fits[0], other):
            assert i == j and b == pytest.approx(a, rel=1e-9)


def test_star_and_wide_answers_agree(spark, sf001):
    s = retail.star(spark, sf001)
    wide = etl.stored_wide(etl.wide_table(s))
    star_history = [r for r in queries.purchase_history_star(s.invoice, s.customer, s.product).collect() if r.invoice_date is not None]
    wide_history = queries.purchase_history_wide(wide).collect()
    assert [tuple(r) for r in star_history] == [tuple(r) for r in wide_history]
    spend = {r.customer_id: r.customer_total_expenditure for r in queries.spend_and_orders_wide(etl.wide_table(s)).collect()}
    top = queries.top_customers_star(s.invoice, s.customer, s.product).collect()
    for r in top:
        assert spend[int(r.email.split("@")[0])] == r.total_expenditure
    by_day_star = {r.date: r.total_revenue for r in queries.revenue_by_day_star(s.invoice, s.product).collect() if r.date}
    by_day_rollup = {r.invoice_date: r.daily_revenue for r in retail.revenue_by_day_rollup(spark, sf001).collect()}
    assert by_day_star == by_day_rollup


def test_keyed_reload_changes_nothing(spark, sf001):
    numbered = export.checkpointed(retail.numbered_sales(spark, sf001))
    run = new_run_dir(spark, "reload_test")
    paths = export.export_wide(numbered, run + "/export", percentages=(100,))
    tables = export.keyed_tables(spark, run + "/tables")
    export.load_keyed(tables, export.read_wide_export(spark, paths, 100))
    first = {name: sorted(t.read().collect()) for name, t in tables.items()}
    export.load_keyed(tables, export.read_wide_export(spark, paths, 100))
    again = {name: sorted(t.read().collect()) for name, t in tables.items()}
    assert first == again
    assert len(tables["customer_invoice"].committed_versions()) == 2
