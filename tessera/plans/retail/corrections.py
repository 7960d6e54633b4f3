"""Corrections of stored sales: erased customers and returned goods.

Both change the keyed customer-invoice table and bring its rollups in line. The
rollup rows concerned are worked out anew from the sales that remain, not
reduced by a difference, and the customer-invoice table is changed last. A
correction that stopped half way, or that is made again, therefore ends in the
same tables.

Undated sales count in the product rollups but cannot be stored in the keyed
table, so they are read from the sales lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.retail import etl, history
from tessera.session import RunFolder
from tessera.sources.keyed import KeyedTable


def _day() -> Column:
    return F.to_date("invoice_date").alias("invoice_date")


def _store(table: KeyedTable, rows: DataFrame, concerned: DataFrame) -> None:
    """Store ``rows`` and delete the ``concerned`` keys that have none any more."""
    table.upsert(rows)
    gone = concerned.join(rows.select(table.key), table.key, "left_anti")
    table.delete(gone)


def _refresh_rollups(
    tables: dict[str, KeyedTable], run: RunFolder, sold: DataFrame, undated: DataFrame, days: DataFrame, codes: DataFrame
) -> None:
    """Work out the rollup rows of ``days`` and ``codes`` from the stored sales and the undated ones that remain."""
    daily = sold.join(days, F.to_date(sold["invoice_date"]) == days["invoice_date"], "left_semi")
    daily = daily.groupBy(_day()).agg(F.sum("invoice_total").cast("decimal(33,3)").alias("daily_revenue"))
    _store(tables["daily_revenue"], run.write(daily, "daily"), days)

    # Prices stay as stored, also those that came from a sale that is gone.
    stored = tables["customer_invoice"].read().join(codes, "product_code", "left_semi")
    prices = stored.groupBy("product_code").agg(F.max("product_unit_price").alias("price"))
    revenue, counts = tables["product_revenue"].read(), tables["product_sale_counts"].read()
    known = revenue.join(counts.drop("product_description"), "product_code").join(codes, "product_code", "left_semi")
    ratio = F.expr("try_divide(product_total_revenue, product_total_quantity_sold)").cast("decimal(12,3)")
    known = known.join(prices, "product_code", "left").select("product_code", "product_description", F.coalesce("price", ratio).alias("price"))

    units = sold.select("product_code", "product_quantity").unionByName(
        undated.select(F.col("stock_code").alias("product_code"), F.col("quantity").alias("product_quantity"))
    )
    units = units.join(codes, "product_code", "left_semi").groupBy("product_code").agg(F.sum("product_quantity").alias("units"))
    totals = run.write(known.join(units, "product_code"), "products")
    value = (F.col("units") * F.col("price")).cast("decimal(33,3)").alias("product_total_revenue")
    _store(tables["product_revenue"], totals.select("product_code", value, "product_description"), codes)
    sales = totals.select("product_code", F.col("units").alias("product_total_quantity_sold"), "product_description")
    _store(tables["product_sale_counts"], sales, codes)


def erase_customer(tables: dict[str, KeyedTable], clean: DataFrame, customer_id: int) -> None:
    """Erase a customer from the stored tables and their older versions.

    ``clean`` are the clean sales lines. Days and products without other sales
    disappear; prices and descriptions stay, even those taken from the
    customer's own lines. An unknown customer changes nothing.
    """
    spark = clean.sparkSession
    run = RunFolder(spark, "erase-customer")
    stored = tables["customer_invoice"].read()
    theirs = F.col("customer_id") == customer_id
    undated = clean.where(F.col("invoice_date").isNull())
    days = run.write(stored.where(theirs).select(_day()).distinct(), "days")
    bought = stored.where(theirs).select("product_code").union(undated.where(theirs).select("stock_code"))
    codes = run.write(bought.distinct(), "codes")
    if not codes.isEmpty():
        _refresh_rollups(tables, run, stored.where(~theirs), undated.where(~theirs), days, codes)
        tables["customer_invoice"].delete(spark.createDataFrame([(customer_id,)], "customer_id int"))
    for table in tables.values():
        table.remove_older()
    for name in ("days", "codes", "daily", "products"):
        run.remove(name)


def apply_returns(tables: dict[str, KeyedTable], numbered: DataFrame) -> None:
    """Take returned units off the stored sales that they belong to.

    ``numbered`` are the raw sales lines with their position as ``id``. Every
    cancelled line with a negative quantity is taken off the customer's latest
    earlier sale of the product, which never falls below 0. Sales, days and
    products left with nothing stay.
    """
    run = RunFolder(numbered.sparkSession, "apply-returns")
    returned = numbered.where("quantity < 0").select("line_no", (-F.col("quantity").cast("bigint")).alias("units"))
    matched = history.match_cancellations(numbered).where(F.col("sale_line_no").isNotNull())
    off = matched.join(returned, "line_no").groupBy(F.col("sale_line_no").alias("line_no")).agg(F.sum("units").alias("units"))
    left = F.greatest(F.col("quantity") - F.col("units"), F.lit(0)).cast("int").alias("left")
    remaining = numbered.join(off, "line_no").select(F.col("id").alias("invoice_id"), left)

    stored = tables["customer_invoice"].read()
    changed = stored.join(remaining, "invoice_id").where("left != product_quantity")
    changed = changed.withColumn("product_quantity", F.col("left")).withColumn(
        "invoice_total", (F.col("left") * F.col("product_unit_price")).cast(stored.schema["invoice_total"].dataType)
    )
    changed = run.write(changed.select(stored.columns), "changed")
    if changed.isEmpty():
        return
    sold = stored.join(changed.select("invoice_id"), "invoice_id", "left_anti").unionByName(changed)
    undated = etl.clean_sales(numbered).where(F.col("invoice_date").isNull())
    days, codes = changed.select(_day()).distinct(), changed.select("product_code").distinct()
    _refresh_rollups(tables, run, sold, undated, days, codes)
    tables["customer_invoice"].upsert(changed)
