"""What to plan for: groups of customers that buy alike, and the units that will be sold.

Both take the clean sales lines. Lines without a date say nothing about when a
customer bought or how demand moves, so they only count for product prices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.retail.etl import product_prices
from tessera.session import materialise

# Clusterings start from different customers this many times; the tightest one counts.
STARTS = 4
MAX_STEPS = 200
# A sale counts half as much for the demand to come once it is this many days old.
HALF_LIFE_DAYS = 365


def customer_measures(clean: DataFrame) -> DataFrame:
    """(customer_id, last, invoices, spend) from the dated lines, valued at each product's highest price."""
    customer = F.col("customer_id").cast("int").alias("customer_id")
    dated = clean.where(F.col("invoice_date").isNotNull())
    bought = dated.groupBy(customer, F.col("stock_code").alias("code")).agg(
        F.sum("quantity").cast("long").alias("units"), F.max(F.to_date("invoice_date")).alias("last")
    )
    spend = bought.join(product_prices(clean), "code").groupBy("customer_id").agg(
        F.max("last").alias("last"), F.sum(F.col("units") * F.col("unit_price")).cast("decimal(33,3)").alias("spend")
    )
    invoices = dated.select(customer, "invoice").distinct().groupBy("customer_id").agg(F.count("*").alias("invoices"))
    return spend.join(invoices, "customer_id")


def _clustered(rows: DataFrame, measures: tuple[str, ...], k: int) -> DataFrame:
    """``rows`` with their ``cluster`` by k-means over the logarithms of ``measures``, each scaled to the same spread."""
    spread = rows.agg(*[F.stddev_pop(F.log1p(name)).alias(name) for name in measures]).first()
    point = [F.log1p(name) / F.lit(spread[name]) if spread[name] else F.lit(0.0) for name in measures]
    points = rows.withColumn("point", array_to_vector(F.array(*point))).persist()
    kmeans = KMeans(k=k, featuresCol="point", predictionCol="cluster", maxIter=MAX_STEPS, tol=1e-3)
    models = [kmeans.copy({kmeans.seed: start}).fit(points) for start in range(STARTS)]
    points.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def customer_segments(clean: DataFrame, segments: int = 5) -> DataFrame:
    """Customers divided by how recently, how often and for how much they bought.

    Segment 1 has the highest average spend. Equal customers share a segment, so
    there may be fewer segments than asked for.
    """
    customers = materialise(customer_measures(clean), "customer-segments")
    latest = customers.agg(F.max("last")).first()[0]
    measures = ("recency_days", "invoices", "spend")
    customers = customers.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), "last"))
    if customers.select(*measures).distinct().limit(segments + 1).count() <= segments:
        grouped = customers.withColumn("cluster", F.struct(*measures))
    else:
        grouped = _clustered(customers, measures, segments)
    # One row per segment.
    ranks = grouped.groupBy("cluster").agg(F.avg("spend").alias("average"))
    ranks = ranks.select("cluster", F.row_number().over(Window.orderBy(F.desc("average"), "cluster")).alias("segment"))
    return grouped.join(F.broadcast(ranks), "cluster").select("customer_id", *measures, "segment")


def demand_forecast(clean: DataFrame, first_day: dt.date, weeks: int = 4) -> DataFrame:
    """Units of every product expected in each of the ``weeks`` from ``first_day`` on.

    The average week of the product so far, in which recent days weigh more
    (see ``HALF_LIFE_DAYS``). Every product is measured over the time since the
    shop's first sale, so one that sells now and then gets a fraction of a unit.
    """
    age = F.datediff(F.lit(first_day), F.to_date("invoice_date"))
    sold = clean.select(F.col("stock_code").alias("product_code"), "quantity", age.alias("age")).where("age > 0")
    fading = 0.5 ** (1 / HALF_LIFE_DAYS)
    demand = sold.groupBy("product_code").agg(
        F.sum(F.col("quantity") * F.pow(F.lit(fading), F.col("age"))).alias("weighted"), F.max("age").alias("oldest")
    )
    demand = materialise(demand, "demand-forecast")
    days = demand.agg(F.max("oldest")).first()[0] or 0
    weight = sum(fading**day for day in range(1, days + 1)) or 1.0
    starts = [F.lit(first_day + dt.timedelta(weeks=week)) for week in range(weeks)]
    units = F.col("weighted") * 7 / F.lit(weight)
    return demand.select("product_code", F.explode(F.array(*starts)).alias("week_start"), units.alias("units"))
