"""Retail jobs over a data folder holding ``retail_lines.parquet``.

Each function takes ``(spark, folder)`` and returns the job's result as a
DataFrame. Line ids (positions in the raw file) cost two small extra scans, so
they are computed only for results that show them; other results read the
clean lines directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.retail import corrections, etl, export, history, planning, queries, reports
from tessera.session import RunFolder, new_run_dir
from tessera.sources.keyed import KeyedTable
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.jdbc import append_star_tables
from tessera.sources.tables import read_table

RAW_TABLE = "retail_lines"


def raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales lines of ``folder``."""
    return read_table(spark, folder, RAW_TABLE)


def numbered_sales(spark: SparkSession, folder: str) -> etl.NumberedSales:
    """Raw lines with their file position and clean rank."""
    return etl.number_lines(raw_sales(spark, folder))


def _clean_lines(spark: SparkSession, folder: str, with_ids: bool) -> DataFrame:
    """Clean lines, with line ids only when ``with_ids`` (numbering costs extra passes)."""
    if with_ids:
        return etl.number_lines(raw_sales(spark, folder), carry=False).clean()
    return etl.clean_sales(raw_sales(spark, folder)).withColumn("id", F.lit(None).cast("long"))


def star(spark: SparkSession, folder: str, with_ids: bool = True, described: bool = True) -> etl.Star:
    """Star tables over all clean lines (the 100 percent cut).

    The dimensions need no line ids, so they read the clean lines directly;
    only the fact table goes through the numbering. Unless ``described`` the
    product table holds prices only, which spares the search for descriptions.
    """
    clean = etl.clean_sales(raw_sales(spark, folder))
    facts = _clean_lines(spark, folder, with_ids)
    product = etl.product_dim(clean) if described else etl.product_prices(clean)
    return etl.Star(etl.invoice_fact(facts), etl.customer_dim(clean, line_counts=True), product)


def wide(spark: SparkSession, folder: str) -> DataFrame:
    """The stored form of the wide table over all clean lines (undated lines cannot be keyed)."""
    return etl.stored_wide(etl.wide_table(star(spark, folder)))


def _stored(name: str, rows: DataFrame) -> DataFrame:
    """``rows`` stored as the keyed table ``name`` in a folder of this run, and read from there."""
    table = export.keyed_tables(rows.sparkSession, new_run_dir(rows.sparkSession, name))[name]
    table.replace(rows, keys_unique=True)
    return table.read()


def stored_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table, read from a keyed table whose files are ordered by customer and date."""
    return _stored("customer_invoice", wide(spark, folder))


# ---------------------------------------------------------------- ETL steps


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines usable by the star tables, unchanged."""
    return etl.clean_sales(raw_sales(spark, folder))


def assign_line_id(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, id): every raw line's 0-based position in the raw file."""
    return numbered_sales(spark, folder).lines.select("line_no", "id")


def prefix_sample(spark: SparkSession, folder: str) -> DataFrame:
    """(pct, line_no, id) for the clean lines kept by each percentage cut."""
    return numbered_sales(spark, folder).kept_by_pct().select("pct", "line_no", "id")


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock code: the highest clean price and that line's description."""
    return etl.product_dim(etl.clean_sales(raw_sales(spark, folder)))


def customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first country and stand-in contact attributes."""
    return etl.customer_dim(etl.clean_sales(raw_sales(spark, folder)))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar day over all clean lines at each product's highest price."""
    return etl.daily_revenue_from_lines(clean_sales(spark, folder))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product with a non-null chosen description."""
    s = star(spark, folder, with_ids=False)
    totals = etl.product_totals_from_star(s.invoice, s.product)
    return totals.select("product_code", "product_total_revenue", "product_description")


def product_sale_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per product with a non-null chosen description."""
    s = star(spark, folder, with_ids=False)
    totals = etl.product_totals_from_star(s.invoice, s.product)
    return totals.select("product_code", "product_total_quantity_sold", "product_description")


# ---------------------------------------------------------------- star questions


def invoice_email_star(spark: SparkSession, folder: str) -> DataFrame:
    """Email of the customer of the default invoice line, from the star tables."""
    s = star(spark, folder, described=False)
    return queries.invoice_email_star(s.invoice, s.customer)


def last_purchase_star(spark: SparkSession, folder: str) -> DataFrame:
    """Latest purchase time of the default customer, undated lines first."""
    s = star(spark, folder, with_ids=False, described=False)
    return queries.last_purchase_star(s.invoice, s.customer)


def purchases_between_star(spark: SparkSession, folder: str) -> DataFrame:
    """The default customer's purchases in the default window, newest first."""
    s = star(spark, folder)
    return queries.purchases_between_star(s.invoice, s.customer, s.product)


def purchase_history_star(spark: SparkSession, folder: str) -> DataFrame:
    """All purchases of the default customer, newest first."""
    s = star(spark, folder)
    return queries.purchase_history_star(s.invoice, s.customer, s.product)


def top_customers_star(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the highest spend, with their emails."""
    s = star(spark, folder, with_ids=False, described=False)
    return queries.top_customers_star(s.invoice, s.customer, s.product)


def average_spend_star(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per line of every customer, highest first."""
    s = star(spark, folder, with_ids=False, described=False)
    return queries.average_spend_star(s.invoice, s.customer, s.product)


def revenue_by_day_star(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per date, newest first, undated lines as one group."""
    s = star(spark, folder, with_ids=False, described=False)
    return queries.revenue_by_day_star(s.invoice, s.product)


def units_by_product_star(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per product, most first."""
    s = star(spark, folder, with_ids=False)
    return queries.units_by_product_star(s.invoice, s.product)


def revenue_by_product_star(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product, most first."""
    s = star(spark, folder, with_ids=False)
    return queries.revenue_by_product_star(s.invoice, s.product)


def invoices_by_postcode_star(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids bought by customers in the default customer's postcode."""
    s = star(spark, folder, described=False)
    return queries.invoices_by_postcode_star(s.invoice, s.customer)


# ---------------------------------------------------------------- wide questions


def invoice_email_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Email of the customer of the default invoice line, from the wide table."""
    return queries.invoice_email_wide(stored_wide(spark, folder))


def last_purchase_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Latest purchase time of the default customer, from the wide table."""
    return queries.last_purchase_wide(stored_wide(spark, folder))


def purchases_between_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The default customer's purchases in the default window, from the wide table."""
    return queries.purchases_between_wide(stored_wide(spark, folder))


def purchase_history_wide(spark: SparkSession, folder: str) -> DataFrame:
    """All purchases of the default customer, from the wide table."""
    return queries.purchase_history_wide(stored_wide(spark, folder))


def customer_spend_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend of every customer, from the wide table."""
    return queries.customer_spend_wide(stored_wide(spark, folder))


def spend_and_orders_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend and line count of every customer, from the wide table."""
    return queries.spend_and_orders_wide(stored_wide(spark, folder))


def revenue_by_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The daily revenue rollup."""
    return queries.revenue_by_day_rollup(_stored("daily_revenue", daily_revenue(spark, folder)))


def units_by_product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The units-sold rollup."""
    return queries.units_by_product_rollup(_stored("product_sale_counts", product_sale_counts(spark, folder)))


def revenue_by_product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The product revenue rollup."""
    return queries.revenue_by_product_rollup(_stored("product_revenue", product_revenue(spark, folder)))


def invoices_by_postcode_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids bought by customers in the default postcode, from the wide table."""
    return queries.invoices_by_postcode_wide(stored_wide(spark, folder))


# ---------------------------------------------------------------- profiles, files and loads


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct invoices, customers, products and ids per cut."""
    return export.distinct_counts(numbered_sales(spark, folder))


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct invoices, customers, products and ids per cut."""
    return export.distinct_counts_approx(numbered_sales(spark, folder))


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric sales columns per cut, exact quartiles."""
    return export.describe_table(numbered_sales(spark, folder))


def describe_table_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics per cut with approximate quartiles."""
    return export.describe_table(numbered_sales(spark, folder), approx=True)


def sales_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean lines as CSV with a header and read them back with the declared schema."""
    path = new_run_dir(spark, "sales_csv_round_trip") + "/sales"
    write_csv(clean_sales(spark, folder), path)
    return read_csv(spark, path, export.SALES_SCHEMA)


def retail_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star tables of every percentage as CSV; return the invoice tables read back."""
    numbered = export.checkpointed(numbered_sales(spark, folder))
    paths = export.export_star(numbered, new_run_dir(spark, "retail_star_export"))
    return export.read_star_invoice(spark, paths.invoice)


def retail_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the wide table and rollups of every percentage as CSV; return the wide tables read back."""
    numbered = export.checkpointed(numbered_sales(spark, folder))
    paths = export.export_wide(numbered, new_run_dir(spark, "retail_wide_export"))
    wide_rows = read_csv(spark, paths.customer_invoice, export.WIDE_SCHEMA + ", pct int")
    return wide_rows.select("pct", *etl.WIDE_COLUMNS)


def retail_keyed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the 20 and then the 100 percent wide exports into keyed tables; return product revenue."""
    run = new_run_dir(spark, "retail_keyed_load")
    numbered = export.checkpointed(numbered_sales(spark, folder))
    paths = export.export_wide(numbered, run + "/export", percentages=(20, 100))
    tables = export.keyed_tables(spark, run + "/tables")
    for pct in (20, 100):
        export.load_keyed(tables, export.read_wide_export(spark, paths, pct))
    return tables["product_revenue"].read()


def stored_sales(spark: SparkSession, run: RunFolder, numbered: DataFrame) -> dict[str, KeyedTable]:
    """The customer-invoice table and its rollups over all clean lines, stored as keyed tables of this run."""
    lines = numbered.where(F.col("clean_rank").isNotNull())
    star = etl.star_tables(lines)
    star = etl.Star(star.invoice, run.write(star.customer, "customer"), run.write(star.product, "product"))
    totals = run.write(etl.product_totals_from_star(star.invoice, star.product), "totals")
    frames = {
        "customer_invoice": etl.stored_wide(etl.wide_table(star)),
        "daily_revenue": etl.daily_revenue_from_star(star.invoice, star.product),
        "product_revenue": totals.select("product_code", "product_total_revenue", "product_description"),
        "product_sale_counts": totals.select("product_code", "product_total_quantity_sold", "product_description"),
    }
    tables = export.keyed_tables(spark, f"{run.path}/tables")
    export.load_keyed(tables, frames)
    for name in ("customer", "product", "totals"):
        run.remove(name)
    return tables


def erase_customer(spark: SparkSession, folder: str, customer_id: int = 13000) -> DataFrame:
    """Store the sales, erase one customer from them and return the stored product revenue."""
    run = RunFolder(spark, "erase_customer")
    tables = stored_sales(spark, run, run.write(numbered_sales(spark, folder).lines, "numbered"))
    run.remove("numbered")
    corrections.erase_customer(tables, clean_sales(spark, folder), customer_id)
    return tables["product_revenue"].read()


def apply_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales, take returned goods off them and return the stored sales."""
    run = RunFolder(spark, "apply_returns")
    numbered = run.write(numbered_sales(spark, folder).lines, "numbered")
    tables = stored_sales(spark, run, numbered)
    corrections.apply_returns(tables, numbered)
    columns = ["invoice_id", "customer_id", "invoice_date", "product_code", "product_quantity", "invoice_total"]
    return tables["customer_invoice"].read().select(columns)


# ---------------------------------------------------------------- further reports


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: last dated purchase, distinct invoices, lines and spend."""
    s = star(spark, folder, with_ids=False, described=False)
    return reports.customer_rfm(s.invoice, s.product, clean_sales(spark, folder))


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per month and customer country."""
    s = star(spark, folder, with_ids=False, described=False)
    return reports.monthly_revenue_by_country(s.invoice, s.customer, s.product)


def cancellations_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock code of the raw lines: lines, cancellations and their share."""
    return reports.cancellations_by_product(raw_sales(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers who came back in a later month, per month of first purchase."""
    return history.repeat_purchase_rate(clean_sales(spark, folder))


def customer_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated periods of each customer's country."""
    return history.customer_country_history(clean_sales(spark, folder))


def match_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Every cancelled line with the customer's latest earlier sale of the product."""
    return history.match_cancellations(raw_sales(spark, folder))


def frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products found together on at least one in a thousand invoices, in both orders."""
    return reports.frequently_bought_together(clean_sales(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products that each customer's purchases point to most strongly."""
    return reports.recommend_products(clean_sales(spark, folder))


def customer_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Customers divided into groups of similar buying behaviour."""
    return planning.customer_segments(clean_sales(spark, folder), segments)


def demand_forecast(spark: SparkSession, folder: str, first_day: dt.date = dt.date(2023, 12, 4), weeks: int = 4) -> DataFrame:
    """Units of every product expected to be sold in each of the coming weeks."""
    return planning.demand_forecast(clean_sales(spark, folder), first_day, weeks)


def retail_jdbc_load(spark: SparkSession, folder: str, url: str, properties: dict | None = None) -> DataFrame:
    """Append the 20 percent star tables to the database at ``url``; return its invoice table.

    The tables go through the CSV export and are read back with their declared
    types, then product, customer and invoice are each appended in one
    transaction of 1,000-row batches; a failure raises and rolls that table
    back. Appending is not an upsert: loading twice doubles the rows.
    """
    numbered = export.checkpointed(numbered_sales(spark, folder))
    paths = export.export_star(numbered, new_run_dir(spark, "retail_jdbc_load"), percentages=(20,))
    append_star_tables(export.read_star_export(spark, paths, 20), url, properties)
    return spark.read.jdbc(url, "invoice", properties=dict(properties or {}))
