"""Retail reports over time: returning customers, country periods, returns and their sales.

A customer or a (customer, product) pair may hold a large share of all lines.
Each report therefore reduces or orders lines per day first; what remains for a
whole customer or pair is about one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.retail.etl import is_clean
from tessera.plans.retail.reports import CANCELLATION_PREFIX


def repeat_purchase_rate(clean: DataFrame) -> DataFrame:
    """Per month of first purchase: customers, how many came back in a later month, and their share.

    Undated lines are ignored.
    """
    month = F.trunc(F.to_date("invoice_date"), "month")
    customers = (
        clean.where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(month).alias("first_month"), F.max(month).alias("last_month"))
    )
    came_back = F.count_if(F.col("last_month") > F.col("first_month"))
    return customers.groupBy("first_month").agg(
        F.count("*").alias("customers"),
        came_back.alias("repeat_customers"),
        (came_back / F.count("*")).alias("repeat_rate"),
    )


def customer_country_history(clean: DataFrame) -> DataFrame:
    """Periods of unchanged country per customer: country, valid_from and valid_to (null for the last).

    The country at a moment is that of the latest dated line up to then; among
    lines of one moment the one with the greatest line_no counts.
    """
    moments = (
        clean.where(F.col("invoice_date").isNotNull())
        .groupBy(F.col("customer_id").cast("int").alias("customer_id"), F.col("invoice_date").alias("valid_from"))
        .agg(F.max(F.struct("line_no", "country")).alias("latest"))
        .select("customer_id", "valid_from", "latest.country")
    )

    def changes(rows: DataFrame, *keys: str | Column) -> DataFrame:
        """Rows whose country differs from the row before, and the first of each key."""
        before = F.lag("country").over(Window.partitionBy(*keys).orderBy("valid_from"))
        return rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("country"))).drop("before")

    daily = changes(moments, "customer_id", F.to_date("valid_from"))
    periods = changes(daily, "customer_id")
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.select("customer_id", "country", "valid_from", following.alias("valid_to"))


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Every cancelled line with the customer's latest sale of the same product up to then.

    Among sales of one moment the one with the greatest line_no is taken. The
    sale columns are null without such a sale, and for cancellations without a
    customer, product or date.
    """
    cancelled = F.coalesce(F.col("invoice").startswith(CANCELLATION_PREFIX), F.lit(False))
    dated = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    sale = F.struct(F.col("invoice_date").alias("at"), "line_no", "invoice")
    events = raw.where(dated & (cancelled | is_clean())).select(
        "customer_id",
        "stock_code",
        F.to_date("invoice_date").alias("day"),
        "invoice_date",
        "line_no",
        cancelled.alias("cancelled"),
        F.when(~cancelled, sale).alias("sale"),
    )
    pair = ["customer_id", "stock_code"]
    so_far = Window.partitionBy(*pair, "day").orderBy("invoice_date", "cancelled", "line_no")
    same_day = events.withColumn("sale", F.last("sale", ignorenulls=True).over(so_far)).where("cancelled")

    days = events.groupBy(*pair, "day").agg(F.max("sale").alias("sale"))
    earlier = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*pair, "day", F.last("sale", ignorenulls=True).over(earlier).alias("earlier_sale"))

    found = same_day.join(carried, [*pair, "day"]).select(
        "line_no", F.coalesce("sale", "earlier_sale").alias("sale")
    )
    matched = found.select(
        "line_no",
        F.col("sale.line_no").alias("sale_line_no"),
        F.col("sale.invoice").alias("sale_invoice"),
        F.col("sale.at").alias("sale_date"),
    )
    unmatched = raw.where(cancelled & ~dated).select("line_no")
    return matched.unionByName(unmatched, allowMissingColumns=True)
