"""The ten retail questions, each asked of the star tables and of the wide table or rollups.

Star forms take the invoice, customer and product tables of
:mod:`tessera.plans.retail.etl`; wide forms take the denormalised
customer-invoice table (as stored: undated lines cannot be keyed and are
absent) or a stored rollup. Arguments default to the values that the demo
reports use; ``None`` for an invoice id or postcode means "derive it from the
default customer", resolved inside the plan by an equi-join with a one-row
table rather than by a round trip through the driver.

Sort ties are broken by key so that results are deterministic. The star forms
sort undated lines first when ordering by date descending, as the source
database does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.retail.etl import stand_in_attributes

# The customer the demo reports ask about.
DEFAULT_CUSTOMER = 13000
# The default purchase window, both ends inclusive.
DEFAULT_FROM = dt.datetime(2022, 11, 8, 0, 0, 0)
DEFAULT_TO = dt.datetime(2023, 11, 8, 0, 0, 0)
# Size of the top-customers report.
TOP_CUSTOMERS = 100

_WIDE_DETAIL = (
    "customer_id",
    "invoice_id",
    "invoice_date",
    "product_code",
    "product_description",
    "product_quantity",
    "product_unit_price",
)


def default_postcode(customer_id: int = DEFAULT_CUSTOMER) -> F.Column:
    """The stand-in postcode of ``customer_id``, as a constant expression."""
    return stand_in_attributes(F.lit(customer_id).cast("int"))[2]


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


# ---------------------------------------------------------------- star forms


def default_invoice_id_star(invoice: DataFrame, customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    """One row: the smallest line id of ``customer_id``."""
    return invoice.where(F.col("customer_id") == customer_id).agg(F.min("id").alias("id")).where(F.col("id").isNotNull())


def invoice_email_star(invoice: DataFrame, customer: DataFrame, invoice_id: int | None = None) -> DataFrame:
    """Email of the customer who bought invoice line ``invoice_id``."""
    if invoice_id is None:
        # The default line belongs to the default customer, so only its lines need joining.
        own = invoice.where(F.col("customer_id") == DEFAULT_CUSTOMER)
        lines = own.join(default_invoice_id_star(invoice), "id")
    else:
        lines = invoice.where(F.col("id") == invoice_id)
    return lines.join(customer, lines.customer_id == customer.id).select(customer.email)


def last_purchase_star(invoice: DataFrame, customer: DataFrame, customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    """Latest purchase time of one customer; null if any of its lines is undated, no row if it has none."""
    known = customer.where(F.col("id") == customer_id).select(F.col("id").alias("known_id"))
    lines = invoice.where(F.col("customer_id") == customer_id).join(known, F.col("customer_id") == F.col("known_id"))
    latest = F.when(F.count("*") > F.count("invoice_date"), F.lit(None)).otherwise(F.max("invoice_date"))
    return lines.groupBy("customer_id").agg(latest.cast("timestamp_ntz").alias("invoice_date")).select("invoice_date")


def _detail_star(invoice: DataFrame, customer: DataFrame, product: DataFrame, customer_id: int) -> DataFrame:
    lines = invoice.where(F.col("customer_id") == customer_id)
    cust = customer.where(F.col("id") == customer_id).select(F.col("id").alias("cid"))
    joined = lines.join(cust, lines.customer_id == cust.cid).join(product, lines.product_code == product.code)
    return joined.select(
        F.col("cid").alias("customer_id"),
        F.col("id").alias("invoice_id"),
        "invoice_date",
        F.col("code").alias("product_code"),
        "description",
        "quantity",
        "unit_price",
    )


def purchases_between_star(
    invoice: DataFrame,
    customer: DataFrame,
    product: DataFrame,
    customer_id: int = DEFAULT_CUSTOMER,
    start=DEFAULT_FROM,
    end=DEFAULT_TO,
) -> DataFrame:
    """Purchase detail of one customer with start <= invoice_date <= end, newest first."""
    lines = invoice.where(F.col("invoice_date").between(_ts(start), _ts(end)))
    return _detail_star(lines, customer, product, customer_id).orderBy(F.desc("invoice_date"), "invoice_id")


def purchase_history_star(
    invoice: DataFrame, customer: DataFrame, product: DataFrame, customer_id: int = DEFAULT_CUSTOMER
) -> DataFrame:
    """All purchase detail of one customer, newest first, undated lines first."""
    return _detail_star(invoice, customer, product, customer_id).orderBy(F.desc_nulls_first("invoice_date"), "invoice_id")


def _spend_per_customer(invoice: DataFrame, product: DataFrame) -> DataFrame:
    """Spend and line count per customer, valuing lines at the product's unit price.

    Quantities are first summed per (customer, product), so the join with the
    product table sees one row per pair instead of one per line, and a hot
    customer is collapsed by the partial aggregation before any shuffle.
    """
    pairs = invoice.groupBy("customer_id", "product_code").agg(
        F.sum("quantity").cast("long").alias("qty"), F.count("*").alias("lines")
    )
    priced = pairs.join(product, pairs.product_code == product.code)
    return priced.groupBy("customer_id").agg(
        F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(33,3)").alias("spend"),
        F.sum("lines").alias("lines"),
    )


def top_customers_star(
    invoice: DataFrame, customer: DataFrame, product: DataFrame, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """The ``limit`` customers with the highest spend, with their emails."""
    spend = _spend_per_customer(invoice, product)
    top = spend.join(customer, spend.customer_id == customer.id)
    return (
        top.orderBy(F.desc("spend"), F.asc("customer_id"))
        .limit(limit)
        .select("email", F.col("spend").alias("total_expenditure"))
    )


def average_spend_star(invoice: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Spend divided by number of lines, per customer, highest first."""
    spend = _spend_per_customer(invoice, product)
    avg = spend.join(customer, spend.customer_id == customer.id).select(
        F.col("id"), (F.col("spend").cast("double") / F.col("lines")).alias("average_order_expenditure")
    )
    return avg.orderBy(F.desc("average_order_expenditure"), "id")


def _priced_by(invoice: DataFrame, product: DataFrame, key, name: str) -> DataFrame:
    per_key = invoice.groupBy(key.alias(name), "product_code").agg(F.sum("quantity").cast("long").alias("qty"))
    return per_key.join(product, per_key.product_code == product.code)


def revenue_by_day_star(invoice: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue per calendar date, newest first; undated lines form one group, listed first."""
    priced = _priced_by(invoice, product, F.to_date("invoice_date"), "date")
    out = priced.groupBy("date").agg(F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(33,3)").alias("total_revenue"))
    return out.orderBy(F.desc_nulls_first("date"))


def _product_sums(invoice: DataFrame, product: DataFrame) -> DataFrame:
    per_code = invoice.groupBy("product_code").agg(F.sum("quantity").cast("long").alias("qty"))
    return per_code.join(product, per_code.product_code == product.code)


def units_by_product_star(invoice: DataFrame, product: DataFrame) -> DataFrame:
    """Units sold per product, most first, including products with a null description."""
    out = _product_sums(invoice, product).select("code", "description", F.col("qty").alias("total_quantity_sold"))
    return out.orderBy(F.desc("total_quantity_sold"), "code")


def revenue_by_product_star(invoice: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue per product at its highest price, most first, including null descriptions."""
    out = _product_sums(invoice, product).select(
        "code", "description", (F.col("qty") * F.col("unit_price")).cast("decimal(33,3)").alias("total_revenue")
    )
    return out.orderBy(F.desc("total_revenue"), "code")


def invoices_by_postcode_star(invoice: DataFrame, customer: DataFrame, postcode: str | None = None) -> DataFrame:
    """Line ids bought by customers living in ``postcode``."""
    wanted = default_postcode() if postcode is None else F.lit(postcode)
    living = customer.where(F.col("postcode") == wanted).select("id")
    return invoice.join(living, invoice.customer_id == living.id).select(invoice.id.alias("invoice_id"))


# ---------------------------------------------------------------- wide forms


def default_invoice_id_wide(wide: DataFrame, customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    return (
        wide.where(F.col("customer_id") == customer_id)
        .agg(F.min("invoice_id").alias("invoice_id"))
        .where(F.col("invoice_id").isNotNull())
    )


def invoice_email_wide(wide: DataFrame, invoice_id: int | None = None) -> DataFrame:
    """Email of the customer of invoice line ``invoice_id``, by scanning the wide table."""
    if invoice_id is None:
        own = wide.where(F.col("customer_id") == DEFAULT_CUSTOMER)
        rows = own.join(default_invoice_id_wide(wide), "invoice_id")
    else:
        rows = wide.where(F.col("invoice_id") == invoice_id)
    return rows.select("customer_email")


def last_purchase_wide(wide: DataFrame, customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    """Latest purchase time of one customer from its partition of the wide table."""
    return (
        wide.where(F.col("customer_id") == customer_id)
        .groupBy("customer_id")
        .agg(F.max("invoice_date").alias("invoice_date"))
        .select("invoice_date")
    )


def purchases_between_wide(wide: DataFrame, customer_id: int = DEFAULT_CUSTOMER, start=DEFAULT_FROM, end=DEFAULT_TO) -> DataFrame:
    """Purchase detail of one customer in [start, end], newest first, from the wide table."""
    rows = wide.where((F.col("customer_id") == customer_id) & F.col("invoice_date").between(_ts(start), _ts(end)))
    return rows.select(*_WIDE_DETAIL).orderBy(F.desc("invoice_date"), "invoice_id")


def purchase_history_wide(wide: DataFrame, customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    """All purchase detail of one customer, newest first, from the wide table."""
    return wide.where(F.col("customer_id") == customer_id).select(*_WIDE_DETAIL).orderBy(F.desc("invoice_date"), "invoice_id")


def customer_spend_wide(wide: DataFrame) -> DataFrame:
    """Total spend of every customer from the stored line totals, unsorted."""
    return wide.groupBy("customer_id").agg(F.sum("invoice_total").alias("customer_expenditure"))


def spend_and_orders_wide(wide: DataFrame) -> DataFrame:
    """Total spend and number of lines per customer, undivided, unsorted."""
    return wide.groupBy("customer_id").agg(
        F.sum("invoice_total").alias("customer_total_expenditure"), F.count("*").alias("number_of_orders")
    )


def revenue_by_day_rollup(daily: DataFrame) -> DataFrame:
    """The stored daily revenue rollup, unsorted."""
    return daily.select("invoice_date", "daily_revenue")


def units_by_product_rollup(sale_counts: DataFrame) -> DataFrame:
    """The stored units-sold rollup, unsorted."""
    return sale_counts.select("product_code", "product_description", "product_total_quantity_sold")


def revenue_by_product_rollup(revenue: DataFrame) -> DataFrame:
    """The stored product revenue rollup, unsorted."""
    return revenue.select("product_code", "product_description", "product_total_revenue")


def invoices_by_postcode_wide(wide: DataFrame, postcode: str | None = None) -> DataFrame:
    """Line ids bought by customers living in ``postcode``, by scanning the wide table."""
    wanted = default_postcode() if postcode is None else F.lit(postcode)
    return wide.where(F.col("customer_postcode") == wanted).select("invoice_id")
