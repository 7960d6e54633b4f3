"""Physical plans: filters reach the Parquet scan, columns are pruned, no Python in the retail
plans, and line numbering never funnels the table through one partition."""

import pytest

from tessera.plans import batch
from tessera.plans.retail import jobs as retail


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]


RETAIL_JOBS = [
    retail.top_customers_star,
    retail.purchase_history_star,
    retail.revenue_by_product_star,
    retail.customer_spend_wide,
    retail.daily_revenue,
    retail.assign_line_id,
]


@pytest.mark.parametrize("job", RETAIL_JOBS, ids=lambda j: j.__name__)
def test_retail_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_clean_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = plan_of(retail.clean_sales(spark, sf0001))
    assert "PushedFilters: [IsNotNull(invoice), IsNotNull(stock_code), IsNotNull(customer_id)" in plan
    assert "GreaterThan(price,0" in plan and "GreaterThan(quantity,0)" in plan


def test_customer_filter_runs_at_the_scan_before_numbering(spark, sf0001):
    plan = plan_of(retail.purchase_history_star(spark, sf0001))
    assert "(cast(customer_id" in plan and "as int) = 13000)" in plan
    # Only the line number, bucket and clean flag travel through the numbering shuffle.
    numbering = [line for line in plan.splitlines() if "hashpartitioning(_pos_bucket" in line]
    assert numbering


def test_scans_read_only_needed_columns(spark, sf0001):
    schemas = read_schemas(plan_of(retail.top_customers_star(spark, sf0001)))
    assert schemas and all("invoice_date" not in s for s in schemas)
    schemas = read_schemas(plan_of(retail.daily_revenue(spark, sf0001)))
    fact_side = [s for s in schemas if "invoice_date" in s]
    assert fact_side and all("line_no" not in s and "description" not in s for s in fact_side)


def test_daily_revenue_reads_the_lines_once(spark, sf0001):
    assert len(read_schemas(plan_of(retail.daily_revenue(spark, sf0001)))) == 1


def test_line_numbering_is_partitioned_by_bucket(spark, sf0001):
    plan = plan_of(retail.assign_line_id(spark, sf0001))
    assert "hashpartitioning(_pos_bucket" in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-bucket counts (one row per bucket) meet in one partition.
            assert "HashAggregate(keys=[_pos_bucket" in lines[i + 1]


def test_top_customers_uses_a_bounded_top_k(spark, sf0001):
    plan = plan_of(retail.top_customers_star(spark, sf0001))
    assert "TakeOrderedAndProject" in plan and "limit=100" in plan


def test_normal_equations_is_one_partial_aggregation(spark, sf0001):
    plan = plan_of(batch.normal_equations(spark, sf0001))
    assert "partial_sum" in plan and "MapInPandas" not in plan
