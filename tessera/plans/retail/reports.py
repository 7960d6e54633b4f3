"""Further retail reports over the same tables.

* ``customer_rfm``: recency, frequency and monetary value per customer, the
  usual inputs of customer segmentation.
* ``monthly_revenue_by_country``: revenue and lines per calendar month and
  customer country, from the dated lines of the wide table.
* ``cancellations_by_product``: how often each product is cancelled, from the
  raw lines (cancellations are invoices starting with ``C`` and never reach
  the clean tables).
* ``frequently_bought_together``: products often found on the same invoice.
* ``recommend_products``: what each customer may want to buy next, from those pairs.

Revenue values every line at its product's highest price, as in the rest of
the retail jobs. Quantities are summed per (customer or month, product) before
product prices are joined, so large customers collapse in partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.udf import ship_by_value
from tessera.session import materialise

# Invoice numbers of cancellations start with this letter.
CANCELLATION_PREFIX = "C"
# A task counts the pairs of products on its invoices over this many lines at a time.
COUNTED_LINES = 1_000_000
# Customers are ranked in groups with about this many different purchases.
RANKED_PURCHASES = 100_000


def customer_rfm(invoice: DataFrame, product: DataFrame, raw_clean: DataFrame) -> DataFrame:
    """Per customer: last dated purchase, distinct invoices, lines and spend.

    ``raw_clean`` is the clean sales lines (for invoice numbers, which the fact
    table does not carry); ``invoice`` and ``product`` are star tables.
    """
    spend = (
        invoice.groupBy("customer_id", "product_code")
        .agg(F.sum("quantity").cast("long").alias("qty"), F.count("*").alias("lines"), F.max("invoice_date").alias("last"))
        .join(product, F.col("product_code") == F.col("code"))
        .groupBy("customer_id")
        .agg(
            F.max("last").alias("last_purchase"),
            F.sum("lines").alias("lines"),
            F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(33,3)").alias("spend"),
        )
    )
    invoices = (
        raw_clean.select(F.col("customer_id").cast("int").alias("customer_id"), "invoice")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count("*").alias("invoices"))
    )
    return spend.join(invoices, "customer_id").select("customer_id", "last_purchase", "invoices", "lines", "spend")


def monthly_revenue_by_country(invoice: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue and lines per (month, customer country) over dated lines."""
    month = F.trunc(F.to_date("invoice_date"), "month")
    per = (
        invoice.where(F.col("invoice_date").isNotNull())
        .groupBy(month.alias("month"), "customer_id", "product_code")
        .agg(F.sum("quantity").cast("long").alias("qty"), F.count("*").alias("n"))
        .join(product, F.col("product_code") == F.col("code"))
        .groupBy("month", "customer_id")
        .agg(F.sum(F.col("qty") * F.col("unit_price")).alias("revenue"), F.sum("n").alias("lines"))
    )
    with_country = per.join(customer.select(F.col("id").alias("customer_id"), "country"), "customer_id")
    return with_country.groupBy("month", "country").agg(
        F.sum("revenue").cast("decimal(33,3)").alias("revenue"), F.sum("lines").alias("lines")
    )


def cancellations_by_product(raw: DataFrame) -> DataFrame:
    """Per stock code of the raw lines: lines, cancelled lines, cancelled units and the cancelled share."""
    cancelled = F.coalesce(F.col("invoice").startswith(CANCELLATION_PREFIX), F.lit(False))
    per = raw.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(cancelled, 1).otherwise(0)).cast("long").alias("cancelled_lines"),
        F.coalesce(F.sum(F.when(cancelled, F.abs("quantity"))), F.lit(0)).cast("long").alias("cancelled_units"),
    )
    return per.select(
        "stock_code", "lines", "cancelled_lines", "cancelled_units", (F.col("cancelled_lines") / F.col("lines")).alias("cancellation_rate")
    )


def _common_invoices(products: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    """Pairs a < b with the number of invoices that have both.

    ``products`` holds one invoice after the other, each ascending and of the given length.
    """
    ids, product = np.unique(products, return_inverse=True)
    end = np.repeat(np.cumsum(lengths), lengths)
    lines = np.split(np.argsort(product, kind="stable"), np.cumsum(np.bincount(product))[:-1])
    found = []
    for a, line in enumerate(lines):
        # What follows a product on its invoices are its partners with higher numbers.
        after = end[line] - line - 1
        partner = np.arange(after.sum()) + np.repeat(line + 1 - np.cumsum(after) + after, after)
        together = np.bincount(product[partner])
        b = np.flatnonzero(together)
        found.append((np.full(len(b), ids[a]), ids[b], together[b]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], names=["a", "b", "invoices"])


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_common_invoices`` of a task's invoices, each a list of products, in bounded memory."""
    held, lines = [], 0
    for batch in batches:
        held.append((batch.column(0).flatten().to_numpy(), batch.column(0).value_lengths().to_numpy()))
        lines += len(held[-1][0])
        if lines >= COUNTED_LINES:
            yield _common_invoices(*map(np.concatenate, zip(*held)))
            held, lines = [], 0
    if lines:
        yield _common_invoices(*map(np.concatenate, zip(*held)))


def frequently_bought_together(clean: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Ordered pairs of products on at least ``min_share`` of all invoices, with confidence and lift.

    ``confidence`` is the share of the first product's invoices that have the
    other one too; ``lift`` compares it with the other's share of all invoices.
    Only products that are frequent enough by themselves are paired, of which
    there are at most the mean basket size over ``min_share``: an invoice with
    very many lines gives no more pairs than these products have. Each task adds
    up the pairs of its invoices, so what is shuffled are its different pairs.
    """
    baskets = materialise(clean.select("invoice", "stock_code").distinct(), "baskets")
    invoices = baskets.select("invoice").distinct().count()
    needed = max(1, math.ceil(Fraction(str(min_share)) * invoices))
    bought = baskets.groupBy("stock_code").agg(F.count("*").alias("bought")).where(F.col("bought") >= needed)
    bought = materialise(bought.withColumn("id", F.monotonically_increasing_id()), "frequent_products")
    frequent = baskets.where(F.col("invoice").isNotNull()).join(bought, "stock_code")
    lists = frequent.groupBy("invoice").agg(F.sort_array(F.collect_list("id")).alias("products")).select("products")
    ship_by_value(_count_pairs)
    pairs = lists.mapInArrow(_count_pairs, "a long, b long, invoices long").groupBy("a", "b")
    pairs = pairs.agg(F.sum("invoices").alias("invoices")).where(F.col("invoices") >= needed)
    for x in "ab":
        pairs = pairs.join(bought.select(F.col("id").alias(x), F.col("stock_code").alias(f"code_{x}"), F.col("bought").alias(f"bought_{x}")), x)

    lift = F.col("invoices").cast("double") * invoices / (F.col("bought_a").cast("double") * F.col("bought_b"))
    orders = [
        F.struct(
            F.col(f"code_{x}").alias("product_code"), F.col(f"code_{y}").alias("other_code"), (F.col("invoices") / F.col(f"bought_{x}")).alias("confidence")
        )
        for x, y in ("ab", "ba")
    ]
    both = pairs.select("invoices", lift.alias("lift"), F.explode(F.array(*orders)).alias("pair"))
    return both.select("pair.product_code", "pair.other_code", "invoices", "pair.confidence", "lift")


def _strongest_pairs(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of some customers' purchases and all pairs: each customer's ``top`` new products."""

    def rank(purchases: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by([("confidence", "descending"), ("other_code", "ascending"), ("product_code", "ascending")])
        codes = pc.unique(pa.chunked_array(pairs["product_code"].chunks + pairs["other_code"].chunks, pa.string()))
        source, target = (pc.index_in(pairs[name], codes).to_numpy() for name in ("product_code", "other_code"))
        leads = np.split(np.argsort(source, kind="stable"), np.cumsum(np.bincount(source, minlength=len(codes)))[:-1])

        purchases = purchases.filter(pc.is_in(purchases["product_code"], codes)).sort_by("customer_id")
        customers, starts = np.unique(purchases["customer_id"].to_numpy(), return_index=True)
        owned = np.split(pc.index_in(purchases["product_code"], codes).to_numpy(), starts[1:])
        picked = [np.empty(0, np.int64)]
        for _, own in zip(customers, owned):
            # The strongest pair that leads to each product: written last, so it stays.
            rows = np.sort(np.concatenate([leads[product] for product in own]))[::-1]
            best = np.full(len(codes), len(pairs))
            best[target[rows]] = rows
            best[own] = len(pairs)
            best = np.sort(best)[:top]
            picked.append(best[best < len(pairs)])

        counts = [len(rows) for rows in picked]
        chosen = pairs.take(pa.array(np.concatenate(picked)))
        ranks = np.concatenate([np.arange(1, n + 1) for n in counts])
        columns = [pa.array(np.repeat(customers, counts[1:]), pa.int32()), pa.array(ranks, pa.int32())]
        columns += [chosen[name] for name in ("other_code", "confidence", "product_code")]
        return pa.table(columns, names=["customer_id", "rank", "product_code", "score", "because_of"])

    return rank


def recommend_products(clean: DataFrame, min_share: float = 0.001, top: int = 10) -> DataFrame:
    """Per customer the products not yet bought that its purchases point to most strongly.

    The score of a product is the highest confidence among the pairs of
    ``frequently_bought_together`` that lead to it from a product the customer
    bought; ``because_of`` is that product, the smallest code on ties. A customer
    enters with its distinct products, however many lines it has. Customers are
    dealt into groups, and each group gets all pairs, strongest first: there are
    at most the mean number of pairs on an invoice over ``min_share``, however
    many invoices there are. So no customer's candidates are written out.
    """
    pairs = materialise(frequently_bought_together(clean, min_share).select("product_code", "other_code", "confidence"), "product_pairs")
    bought = clean.select(F.col("customer_id").cast("int").alias("customer_id"), F.col("stock_code").alias("product_code"))
    bought = materialise(bought.where(F.col("customer_id").isNotNull()).distinct(), "bought")
    groups = 1 + bought.count() // RANKED_PURCHASES
    customers = bought.withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int")).groupBy("part")
    everywhere = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("part")
    rank = _strongest_pairs(top)
    ship_by_value(rank)
    result = "customer_id int, rank int, product_code string, score double, because_of string"
    return customers.cogroup(everywhere).applyInArrow(rank, result)
