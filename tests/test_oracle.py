"""Every job with a reference SQL statement returns the rows DuckDB computes from the same tables."""

import pytest

from oracle import assert_same_rows, duck
from tessera.plans import batch, batch_sql
from tessera.plans.retail import jobs as retail
from tessera.plans.retail import sql as retail_sql
from tessera.streaming import jobs as streaming

# (job, reference SQL, whether the job promises an order)
CASES = [
    (retail.clean_sales, retail_sql.CLEAN_SALES_SQL, False),
    (retail.assign_line_id, retail_sql.ASSIGN_LINE_ID_SQL, False),
    (retail.prefix_sample, retail_sql.PREFIX_SAMPLE_SQL, False),
    (retail.product_dim, retail_sql.PRODUCT_DIM_SQL, False),
    (retail.customer_dim, retail_sql.CUSTOMER_DIM_SQL, False),
    (retail.daily_revenue, retail_sql.DAILY_REVENUE_SQL, False),
    (retail.product_revenue, retail_sql.PRODUCT_REVENUE_SQL, False),
    (retail.product_sale_counts, retail_sql.PRODUCT_SALE_COUNTS_SQL, False),
    (retail.invoice_email_star, retail_sql.INVOICE_EMAIL_STAR_SQL, False),
    (retail.last_purchase_star, retail_sql.LAST_PURCHASE_STAR_SQL, False),
    (retail.purchases_between_star, retail_sql.PURCHASES_BETWEEN_STAR_SQL, True),
    (retail.purchase_history_star, retail_sql.PURCHASE_HISTORY_STAR_SQL, True),
    (retail.top_customers_star, retail_sql.TOP_CUSTOMERS_STAR_SQL, True),
    (retail.average_spend_star, retail_sql.AVERAGE_SPEND_STAR_SQL, True),
    (retail.revenue_by_day_star, retail_sql.REVENUE_BY_DAY_STAR_SQL, True),
    (retail.units_by_product_star, retail_sql.UNITS_BY_PRODUCT_STAR_SQL, True),
    (retail.revenue_by_product_star, retail_sql.REVENUE_BY_PRODUCT_STAR_SQL, True),
    (retail.invoices_by_postcode_star, retail_sql.INVOICES_BY_POSTCODE_STAR_SQL, False),
    (retail.invoice_email_wide, retail_sql.INVOICE_EMAIL_WIDE_SQL, False),
    (retail.last_purchase_wide, retail_sql.LAST_PURCHASE_WIDE_SQL, False),
    (retail.purchases_between_wide, retail_sql.PURCHASES_BETWEEN_WIDE_SQL, True),
    (retail.purchase_history_wide, retail_sql.PURCHASE_HISTORY_WIDE_SQL, True),
    (retail.customer_spend_wide, retail_sql.CUSTOMER_SPEND_WIDE_SQL, False),
    (retail.spend_and_orders_wide, retail_sql.SPEND_AND_ORDERS_WIDE_SQL, False),
    (retail.revenue_by_day_rollup, retail_sql.REVENUE_BY_DAY_ROLLUP_SQL, False),
    (retail.units_by_product_rollup, retail_sql.UNITS_BY_PRODUCT_ROLLUP_SQL, False),
    (retail.revenue_by_product_rollup, retail_sql.REVENUE_BY_PRODUCT_ROLLUP_SQL, False),
    (retail.invoices_by_postcode_wide, retail_sql.INVOICES_BY_POSTCODE_WIDE_SQL, False),
    (retail.distinct_counts, retail_sql.DISTINCT_COUNTS_SQL, False),
    (retail.describe_table, retail_sql.DESCRIBE_TABLE_SQL, False),
    (retail.sales_csv_round_trip, retail_sql.CLEAN_SALES_SQL, False),
    (retail.retail_star_export, retail_sql.RETAIL_STAR_EXPORT_SQL, False),
    (retail.retail_wide_export, retail_sql.RETAIL_WIDE_EXPORT_SQL, False),
    (retail.retail_keyed_load, retail_sql.RETAIL_KEYED_LOAD_SQL, False),
    (retail.customer_rfm, retail_sql.CUSTOMER_RFM_SQL, False),
    (retail.monthly_revenue_by_country, retail_sql.MONTHLY_REVENUE_BY_COUNTRY_SQL, False),
    (retail.cancellations_by_product, retail_sql.CANCELLATIONS_BY_PRODUCT_SQL, False),
    (retail.repeat_purchase_rate, retail_sql.REPEAT_PURCHASE_RATE_SQL, False),
    (retail.customer_country_history, retail_sql.CUSTOMER_COUNTRY_HISTORY_SQL, False),
    (retail.match_cancellations, retail_sql.MATCH_CANCELLATIONS_SQL, False),
    (retail.frequently_bought_together, retail_sql.FREQUENTLY_BOUGHT_TOGETHER_SQL, False),
    (retail.recommend_products, retail_sql.RECOMMEND_PRODUCTS_SQL, False),
    (retail.demand_forecast, retail_sql.DEMAND_FORECAST_SQL, False),
    (retail.erase_customer, retail_sql.ERASE_CUSTOMER_SQL, False),
    (retail.apply_returns, retail_sql.APPLY_RETURNS_SQL, False),
    (batch.temperature_anomalies, batch_sql.TEMPERATURE_ANOMALIES_SQL, False),
    (batch.parse_reading_lines, batch_sql.PARSE_READING_LINES_SQL, False),
    (batch.monthly_average_temperature, batch_sql.MONTHLY_AVERAGE_TEMPERATURE_SQL, False),
    (batch.books_with_authors, batch_sql.BOOKS_WITH_AUTHORS_SQL, False),
    (batch.parse_matrix_lines, batch_sql.PARSE_MATRIX_LINES_SQL, False),
    (batch.sparsify_matrix, batch_sql.SPARSIFY_MATRIX_SQL, False),
    (batch.matrix_vector_product, batch_sql.MATRIX_VECTOR_PRODUCT_SQL, False),
    (batch.sparse_matrix_vector_product, batch_sql.SPARSE_MATRIX_VECTOR_PRODUCT_SQL, False),
    (batch.normal_equations, batch_sql.NORMAL_EQUATIONS_SQL, False),
    (streaming.streaming_monthly_average, batch_sql.MONTHLY_AVERAGE_TEMPERATURE_SQL, False),
    (streaming.streaming_clean_sales, retail_sql.CLEAN_SALES_SQL, False),
    (streaming.streaming_daily_revenue, retail_sql.DAILY_REVENUE_SQL, False),
    (streaming.streaming_product_totals, retail_sql.PRODUCT_TOTALS_SQL, False),
    (streaming.streaming_customer_invoice_upsert, retail_sql.STORED_WIDE_SQL, False),
    (streaming.streaming_books_with_authors, batch_sql.BOOKS_WITH_AUTHORS_SQL, False),
    (streaming.streaming_matrix_vector_product, batch_sql.MATRIX_VECTOR_PRODUCT_SQL, False),
]


def _ids(case):
    return case[0].__name__


@pytest.mark.parametrize("case", CASES, ids=_ids)
def test_matches_reference_sql(spark, sf001, case):
    job, sql, ordered = case
    actual = job(spark, sf001).collect()
    expected = duck(sf001).execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered=ordered)


ODD_CASES = [c for c in CASES if c[0].__module__ != "tessera.streaming.jobs"]


@pytest.mark.parametrize("case", ODD_CASES, ids=_ids)
def test_matches_reference_sql_on_odd_tables(spark, odd, case):
    job, sql, ordered = case
    actual = job(spark, odd).collect()
    expected = duck(odd).execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered=ordered)
