"""Retail exports and loads: star and wide CSV files per percentage, keyed tables.

* ``export_star`` writes the invoice, product and customer tables of every
  percentage cut as CSV (one folder per table, one sub-folder per ``pct``) and
  reports the distinct counts and summary statistics of each cut.
* ``export_wide`` writes the denormalised customer-invoice table and its three
  rollups per percentage.
* ``load_keyed`` upserts a wide export and its rollups into keyed tables.

The numbered sales lines feed several writes, so they are written once to the
shared checkpoint folder instead of being recomputed by every write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.plans.retail import etl
from tessera.session import materialise
from tessera.sources.csv import read_csv, read_numbered_csv, write_csv
from tessera.sources.keyed import KeyedTable

# Declared column types of the exported tables (the ``pct`` folder level comes back as a column).
INVOICE_SCHEMA = "id bigint, invoice_date timestamp_ntz, customer_id int, product_code string, quantity int"
PRODUCT_SCHEMA = "code string, description string, unit_price decimal(12,3)"
CUSTOMER_SCHEMA = (
    "id int, email string, phone_number string, country string, postcode string, "
    "house_number string, has_loyalty_card boolean"
)
WIDE_SCHEMA = (
    "customer_id int, invoice_date timestamp_ntz, product_code string, invoice_id bigint, "
    "customer_email string, customer_phone_number string, customer_country string, "
    "customer_postcode string, customer_house_number string, customer_has_loyalty_card boolean, "
    "product_description string, product_unit_price decimal(12,3), product_quantity int, "
    "invoice_total decimal(23,3)"
)
DAILY_REVENUE_SCHEMA = "invoice_date date, daily_revenue decimal(33,3)"
PRODUCT_REVENUE_SCHEMA = "product_code string, product_total_revenue decimal(33,3), product_description string"
PRODUCT_SALE_COUNTS_SCHEMA = "product_code string, product_total_quantity_sold bigint, product_description string"
SALES_SCHEMA = (
    "line_no bigint, invoice string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, price decimal(12,3), customer_id double, country string"
)

# Columns of the shop's own export, in order.
SHOP_EXPORT_SCHEMA = SALES_SCHEMA.removeprefix("line_no bigint, ")

# Numeric columns profiled per cut.
PROFILED_COLUMNS = ["id", "quantity", "price", "customer_id"]

# Keys of the keyed tables.
WIDE_KEY = ["customer_id", "invoice_date", "product_code", "invoice_id"]
DAILY_KEY = ["invoice_date"]
PRODUCT_KEY = ["product_code"]


def checkpointed(numbered: etl.NumberedSales) -> etl.NumberedSales:
    """The same numbered lines, written once to the shared checkpoint folder and read back."""
    return etl.NumberedSales(materialise(numbered.lines, "numbered_sales"), numbered.totals)


def _stored_dimensions(star: etl.Star) -> etl.Star:
    """The star with its dimension tables written once, since several outputs join them."""
    return etl.Star(star.invoice, materialise(star.customer, "customer_dim"), materialise(star.product, "product_dim"))


def _cuts(numbered: etl.NumberedSales, percentages) -> dict[int, int]:
    return {p: numbered.cut(p) for p in percentages}


def distinct_counts(numbered: etl.NumberedSales, percentages=etl.PERCENTAGES) -> DataFrame:
    """Exact distinct invoices, customers, products and line ids of every cut."""
    keys = {"invoices": F.col("invoice"), "customers": F.col("customer_id"), "products": F.col("stock_code")}
    return profile.distinct_counts(numbered.clean(), "clean_rank", keys, {"ids": F.col("id")}, _cuts(numbered, percentages))


def distinct_counts_approx(numbered: etl.NumberedSales, percentages=etl.PERCENTAGES) -> DataFrame:
    """Approximate distinct invoices, customers, products and line ids of every cut."""
    keys = {
        "invoices": F.col("invoice"),
        "customers": F.col("customer_id").cast("long"),
        "products": F.col("stock_code"),
        "ids": F.col("id"),
    }
    return profile.approx_distinct_counts(numbered.clean(), "clean_rank", keys, _cuts(numbered, percentages))


def describe_table(numbered: etl.NumberedSales, percentages=etl.PERCENTAGES, approx: bool = False) -> DataFrame:
    """Summary statistics of the numeric sales columns of every cut."""
    return profile.describe_cuts(numbered.clean(), "clean_rank", PROFILED_COLUMNS, _cuts(numbered, percentages), approx)


@dataclass(frozen=True)
class StarExport:
    invoice: str
    product: str
    customer: str
    distinct_counts: str
    describe: str


def export_star(numbered: etl.NumberedSales, out: str, percentages=etl.PERCENTAGES) -> StarExport:
    """Write the star tables and the cut reports of every percentage as CSV under ``out``."""
    kept = numbered.kept_by_pct(percentages)
    star = _stored_dimensions(etl.star_tables(kept, by=["pct"]))
    paths = StarExport(*(f"{out}/{name}" for name in ("invoice", "product", "customer", "distinct_counts", "describe")))
    write_csv(star.invoice, paths.invoice, partition_by=["pct"])
    write_csv(star.product, paths.product, partition_by=["pct"])
    write_csv(star.customer.drop("n_lines"), paths.customer, partition_by=["pct"])
    write_csv(distinct_counts(numbered, percentages), paths.distinct_counts)
    write_csv(describe_table(numbered, percentages), paths.describe)
    return paths


def _read_pct(spark: SparkSession, path: str, schema: str, pct: int) -> DataFrame:
    """One percentage of an exported table; a percentage without rows has no folder and reads as empty."""
    return read_csv(spark, path, schema + ", pct int").where(F.col("pct") == pct).drop("pct")


def read_star_export(spark: SparkSession, paths: StarExport, pct: int) -> dict[str, DataFrame]:
    """The invoice, product and customer tables of one percentage, read with their declared types."""
    return {
        "invoice": _read_pct(spark, paths.invoice, INVOICE_SCHEMA, pct),
        "product": _read_pct(spark, paths.product, PRODUCT_SCHEMA, pct),
        "customer": _read_pct(spark, paths.customer, CUSTOMER_SCHEMA, pct),
    }


def read_star_invoice(spark: SparkSession, path: str) -> DataFrame:
    """The exported invoice tables, with their ``pct``."""
    df = read_csv(spark, path, INVOICE_SCHEMA + ", pct int")
    return df.select("pct", "id", "invoice_date", "customer_id", "product_code", "quantity")


@dataclass(frozen=True)
class WideExport:
    customer_invoice: str
    daily_revenue: str
    product_revenue: str
    product_sale_counts: str


def export_wide(numbered: etl.NumberedSales, out: str, percentages=etl.PERCENTAGES) -> WideExport:
    """Write the customer-invoice table and its rollups of every percentage as CSV under ``out``."""
    kept = numbered.kept_by_pct(percentages)
    by = ["pct"]
    star = _stored_dimensions(etl.star_tables(kept, by=by))
    wide = etl.wide_table(star, by=by)
    totals = etl.product_totals_from_star(star.invoice, star.product, by)
    paths = WideExport(*(f"{out}/{n}" for n in ("customer_invoice", "daily_revenue", "product_revenue", "product_sale_counts")))
    write_csv(wide, paths.customer_invoice, partition_by=by)
    write_csv(etl.daily_revenue_from_star(star.invoice, star.product, by), paths.daily_revenue, partition_by=by)
    write_csv(totals.select(*by, "product_code", "product_total_revenue", "product_description"), paths.product_revenue, partition_by=by)
    write_csv(
        totals.select(*by, "product_code", "product_total_quantity_sold", "product_description"),
        paths.product_sale_counts,
        partition_by=by,
    )
    return paths


def read_wide_export(spark: SparkSession, paths: WideExport, pct: int) -> dict[str, DataFrame]:
    """The four exported tables of one percentage, read with their declared types."""
    return {
        "customer_invoice": _read_pct(spark, paths.customer_invoice, WIDE_SCHEMA, pct),
        "daily_revenue": _read_pct(spark, paths.daily_revenue, DAILY_REVENUE_SCHEMA, pct),
        "product_revenue": _read_pct(spark, paths.product_revenue, PRODUCT_REVENUE_SCHEMA, pct),
        "product_sale_counts": _read_pct(spark, paths.product_sale_counts, PRODUCT_SALE_COUNTS_SCHEMA, pct),
    }


def keyed_tables(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """The keyed customer-invoice table and rollups under ``root``."""
    return {
        "customer_invoice": KeyedTable(spark, f"{root}/customer_invoice", WIDE_KEY, cluster_by=WIDE_KEY),
        "daily_revenue": KeyedTable(spark, f"{root}/daily_revenue", DAILY_KEY),
        "product_revenue": KeyedTable(spark, f"{root}/product_revenue", PRODUCT_KEY),
        "product_sale_counts": KeyedTable(spark, f"{root}/product_sale_counts", PRODUCT_KEY),
    }


def load_keyed(tables: dict[str, KeyedTable], frames: dict[str, DataFrame]) -> None:
    """Upsert each frame into the keyed table of the same name."""
    for name, frame in frames.items():
        tables[name].upsert(frame)


def import_sales(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the shop's CSV export under ``path``, clean or not, with its position as ``line_id``."""
    return read_numbered_csv(spark, path, SHOP_EXPORT_SCHEMA)
