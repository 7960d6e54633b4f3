"""Retail ETL: raw sales lines -> clean lines -> star tables -> wide table -> rollups.

Raw lines carry ``line_no`` (file position), invoice, stock_code, description,
quantity, invoice_date, price (decimal), customer_id (a whole number stored as
a double) and country.

* A *clean* line has invoice, stock_code, customer_id, country, price and
  quantity present, with price > 0 and quantity > 0.
* The *line id* of a row is its 0-based position in the unfiltered file; it
  replaces the invoice number as the key of the invoice fact table.
* A *percentage cut* keeps the first floor(n * pct / 100) clean lines in file
  order, n being the number of clean lines.
* The product table keeps, per stock code, the highest clean price and the
  description of the line carrying it (smallest line_no on ties). Every revenue
  figure values a line at that highest price, not at its own price.
* The customer table keeps, per customer, the country of its first clean line
  and stand-in contact attributes derived from a hash of the id.

All functions take and return DataFrames. Functions that accept ``by`` group
additionally by those columns, which is how the per-percentage tables are built
in one pass (``by=["pct"]``).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import stand_in_int
from tessera.operators.joins import salted_join
from tessera.operators.ordering import assign_positions
from tessera.session import materialise

# Fields that a usable sales line must have.
REQUIRED_FIELDS = ("invoice", "stock_code", "customer_id", "country", "price", "quantity")

# The sample sizes exported by the star and wide jobs, in percent of the clean lines.
PERCENTAGES = (20, 40, 60, 80, 100)

# Default seed of the stand-in customer attributes.
DEFAULT_SEED = 0

# Stand-in attribute ranges, [lo, hi): phone number, postcode and house number.
PHONE_RANGE = (1111111111, 9999999999)
POSTCODE_RANGE = (11111, 99999)
HOUSE_NUMBER_RANGE = (1, 1000)

# Domain of the generated email addresses.
EMAIL_DOMAIN = "@gmail.com"

def is_clean() -> Column:
    """True for lines the star schema can use."""
    present = [F.col(c).isNotNull() for c in REQUIRED_FIELDS]
    cond = present[0]
    for p in present[1:]:
        cond = cond & p
    return cond & (F.col("price") > 0) & (F.col("quantity") > 0)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw lines that pass :func:`is_clean`, every column unchanged."""
    return raw.where(is_clean())


@dataclass(frozen=True)
class NumberedSales:
    """Raw lines with ``id`` (position in the raw file) and ``clean_rank``
    (position among clean lines, null for unusable lines).

    ``totals`` holds the raw and clean line counts, computed on first use."""

    lines: DataFrame
    totals: object

    @property
    def n_raw(self) -> int:
        return self.totals["id"]

    @property
    def n_clean(self) -> int:
        return self.totals["clean_rank"]

    def cut(self, pct: int) -> int:
        """Number of clean lines kept at ``pct`` percent."""
        return self.n_clean * pct // 100

    def clean(self) -> DataFrame:
        return self.lines.where(F.col("clean_rank").isNotNull())

    def kept(self, pct: int = 100) -> DataFrame:
        """Clean lines within the first ``pct`` percent, without a pct column."""
        return self.clean().where(F.col("clean_rank") < F.lit(self.cut(pct)))

    def kept_by_pct(self, percentages=PERCENTAGES) -> DataFrame:
        """One row per (pct, kept line): a line appears under every cut that keeps it."""
        cuts = F.array(*[F.struct(F.lit(p).alias("pct"), F.lit(self.cut(p)).cast("long").alias("cut")) for p in percentages])
        chosen = F.filter(cuts, lambda c: F.col("clean_rank") < c["cut"])
        return (
            self.clean()
            .withColumn("pct", F.explode(F.transform(chosen, lambda c: c["pct"])))
            .select("pct", *[c for c in self.lines.columns])
        )


def number_lines(raw: DataFrame, buckets: int | None = None, carry: bool = True) -> NumberedSales:
    """Give every raw line its file position ``id`` and clean lines their ``clean_rank``.

    With ``carry`` the numbering shuffle moves whole rows, which suits jobs
    that use every line. Without it only ``line_no`` and the clean flag are
    numbered and the positions are joined back by ``line_no``; a later filter
    on the raw columns (one customer, say) then reaches the Parquet scan.
    """
    positions = {"id": None, "clean_rank": is_clean()}
    if carry:
        lines, totals = assign_positions(raw, "line_no", positions, buckets=buckets)
        return NumberedSales(lines, totals)
    narrow = raw.select("line_no", is_clean().alias("_clean"))
    ids, totals = assign_positions(narrow, "line_no", {"id": None, "clean_rank": F.col("_clean")}, buckets=buckets)
    lines = raw.join(ids.drop("_clean"), "line_no")
    return NumberedSales(lines, totals)


def invoice_fact(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The invoice fact table: one row per sales line, keyed by line id."""
    by = by or []
    return lines.select(
        *by,
        F.col("id").cast("long").alias("id"),
        F.col("invoice_date"),
        F.col("customer_id").cast("int").alias("customer_id"),
        F.col("stock_code").alias("product_code"),
        F.col("quantity"),
    )


# Line numbers are below 2**63 < LINE_SPAN, so (price, line) pairs pack into one decimal(38,0).
LINE_SPAN = 10**19


def product_prices(lines: DataFrame) -> DataFrame:
    """Per stock code its highest price, for results that do not show descriptions."""
    return lines.groupBy(F.col("stock_code").alias("code")).agg(F.max("price").alias("unit_price"))


def product_winners(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per stock code the line with the highest price and, among equal prices, the smallest line_no.

    Both are packed into one decimal key (price in thousandths times
    ``LINE_SPAN`` plus ``LINE_SPAN - 1 - line_no``) whose maximum a hash
    aggregation finds with partial aggregation before the shuffle, so a heavily
    sold code costs no more than any other and no input partition is sorted.
    """
    by = by or []
    span = F.lit(Decimal(LINE_SPAN)).cast("decimal(38,0)")
    last = F.lit(Decimal(LINE_SPAN - 1)).cast("decimal(38,0)")
    price_units = (F.col("price") * 1000).cast("decimal(38,0)")
    key = (price_units * span + (last - F.col("line_no").cast("decimal(38,0)"))).cast("decimal(38,0)")
    best = lines.groupBy(*by, F.col("stock_code").alias("code")).agg(F.max(key).alias("_key"))
    return best.select(
        *by,
        "code",
        (last - F.pmod(F.col("_key"), span)).cast("long").alias("_line"),
        ((F.col("_key") - F.pmod(F.col("_key"), span)) / span / 1000).cast("decimal(12,3)").alias("unit_price"),
    )


def product_dim(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per stock code: the highest price and the description of the line with it.

    The winning lines, one per code, are written first. Their real size is then
    known when their descriptions are looked up: as long as it allows they are
    broadcast, and the lines stay where they are.
    """
    by = by or []
    winners = materialise(product_winners(lines, by), "product_winners")
    described = lines.select(*by, F.col("stock_code").alias("code"), F.col("line_no").alias("_line"), "description")
    return described.join(winners, [*by, "code", "_line"]).select(*by, "code", "description", "unit_price")


def stand_in_attributes(id_col: Column, seed: int = DEFAULT_SEED) -> list[Column]:
    """Email, phone number, postcode, house number and loyalty flag of a customer id."""
    id_text = id_col.cast("string")
    house = stand_in_int(seed, "house_number", id_text, *HOUSE_NUMBER_RANGE)
    return [
        F.concat(id_text, F.lit(EMAIL_DOMAIN)).alias("email"),
        stand_in_int(seed, "phone_number", id_text, *PHONE_RANGE).cast("string").alias("phone_number"),
        stand_in_int(seed, "postcode", id_text, *POSTCODE_RANGE).cast("string").alias("postcode"),
        house.cast("string").alias("house_number"),
        (F.pmod(house, F.lit(2)) == 1).alias("has_loyalty_card"),
    ]


def customer_table(firsts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The customer table from (id, country) rows, one per customer, with stand-in attributes."""
    attrs = stand_in_attributes(F.col("id"), seed)
    return firsts.select("id", attrs[0], attrs[1], "country", attrs[2], attrs[3], attrs[4])


def customer_dim(
    lines: DataFrame, by: list[str] | None = None, seed: int = DEFAULT_SEED, line_counts: bool = False
) -> DataFrame:
    """Per customer: the country of its first line (by line_no) and stand-in attributes.

    With ``line_counts`` the table also carries ``n_lines``, the customer's
    number of lines, counted in the same aggregation; joins use it to spread
    customers holding many lines.
    """
    by = by or []
    first = F.min(F.struct(F.col("line_no"), F.col("country"))).alias("first")
    aggs = [first, F.count("*").alias("n_lines")] if line_counts else [first]
    per_customer = lines.groupBy(*by, F.col("customer_id").cast("int").alias("id")).agg(*aggs)
    attrs = stand_in_attributes(F.col("id"), seed)
    return per_customer.select(
        *by,
        "id",
        attrs[0],
        attrs[1],
        F.col("first.country").alias("country"),
        attrs[2],
        attrs[3],
        attrs[4],
        *(["n_lines"] if line_counts else []),
    )


WIDE_COLUMNS = (
    "customer_id",
    "invoice_date",
    "product_code",
    "invoice_id",
    "customer_email",
    "customer_phone_number",
    "customer_country",
    "customer_postcode",
    "customer_house_number",
    "customer_has_loyalty_card",
    "product_description",
    "product_unit_price",
    "product_quantity",
    "invoice_total",
)


def customer_invoice(invoice: DataFrame, customer: DataFrame, product: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The denormalised customer-invoice table: fact rows with customer and product attributes.

    Adds ``invoice_total = quantity * unit_price`` (the product's highest price).
    Both joins are inner equi-joins on the dimension keys. The customer join is
    salted (:func:`tessera.operators.joins.salted_join`) so that a customer
    holding a large share of all lines is spread over several tasks; the
    product table, one row per code, is broadcast by the runtime plan when its
    measured size allows.
    """
    by = by or []
    inv = invoice.select(
        *by,
        "customer_id",
        "invoice_date",
        "product_code",
        F.col("id").alias("invoice_id"),
        F.col("quantity").alias("product_quantity"),
    )
    cust = customer.select(
        *by,
        F.col("id").alias("customer_id"),
        F.col("email").alias("customer_email"),
        F.col("phone_number").alias("customer_phone_number"),
        F.col("country").alias("customer_country"),
        F.col("postcode").alias("customer_postcode"),
        F.col("house_number").alias("customer_house_number"),
        F.col("has_loyalty_card").alias("customer_has_loyalty_card"),
    )
    prod = product.select(
        *by,
        F.col("code").alias("product_code"),
        F.col("description").alias("product_description"),
        F.col("unit_price").alias("product_unit_price"),
    )
    counts = None
    if "n_lines" in customer.columns:
        counts = customer.select(*by, F.col("id").alias("customer_id"), F.col("n_lines").alias("n"))
    wide = salted_join(inv, cust, [*by, "customer_id"], "inner", spread_by=["invoice_id", "invoice_date", "product_code"], counts=counts)
    wide = wide.join(prod, [*by, "product_code"], "inner")
    wide = wide.withColumn("invoice_total", F.col("product_quantity") * F.col("product_unit_price"))
    return wide.select(*by, *WIDE_COLUMNS)


def stored_wide(wide: DataFrame) -> DataFrame:
    """Rows of the wide table that a table keyed by invoice_date can hold."""
    return wide.where(F.col("invoice_date").isNotNull())


def daily_revenue(wide: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue per calendar date; undated lines are left out."""
    by = by or []
    return (
        wide.where(F.col("invoice_date").isNotNull())
        .groupBy(*by, F.to_date("invoice_date").alias("invoice_date"))
        .agg(F.sum("invoice_total").alias("daily_revenue"))
    )


def _product_totals(wide: DataFrame, by: list[str]) -> DataFrame:
    return (
        wide.where(F.col("product_description").isNotNull())
        .groupBy(*by, "product_code", "product_description")
        .agg(
            F.sum("invoice_total").alias("product_total_revenue"),
            F.sum("product_quantity").cast("long").alias("product_total_quantity_sold"),
        )
    )


def product_revenue(wide: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue per product; products whose chosen description is null are absent."""
    by = by or []
    return _product_totals(wide, by).select(*by, "product_code", "product_total_revenue", "product_description")


def product_sale_counts(wide: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Units sold per product; products whose chosen description is null are absent."""
    by = by or []
    return _product_totals(wide, by).select(*by, "product_code", "product_total_quantity_sold", "product_description")


def daily_revenue_from_star(invoice: DataFrame, product: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue per calendar date straight from the star tables, equal to :func:`daily_revenue`.

    Every fact row has its customer, so the wide table's customer join drops
    nothing; quantities are summed per (date, code) before the product prices
    are joined, so the join and the final sum see one row per pair.
    """
    by = by or []
    per_pair = (
        invoice.where(F.col("invoice_date").isNotNull())
        .groupBy(*by, F.to_date("invoice_date").alias("invoice_date"), "product_code")
        .agg(F.sum("quantity").cast("long").alias("qty"))
    )
    priced = per_pair.join(product.withColumnRenamed("code", "product_code"), [*by, "product_code"])
    return priced.groupBy(*by, "invoice_date").agg(
        F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(33,3)").alias("daily_revenue")
    )


def daily_revenue_from_lines(clean: DataFrame) -> DataFrame:
    """Revenue per calendar date from one read of the clean lines, equal to :func:`daily_revenue`.

    Lines are summed per (date, product) first. A product is then left with at
    most one row per date, so its highest price is found over a small window.
    Undated lines count towards that price but not towards any date.
    """
    per_pair = clean.groupBy(F.to_date("invoice_date").alias("invoice_date"), "stock_code").agg(
        F.sum("quantity").cast("long").alias("qty"), F.max("price").alias("price")
    )
    highest = F.max("price").over(Window.partitionBy("stock_code"))
    valued = per_pair.withColumn("revenue", F.col("qty") * highest).where(F.col("invoice_date").isNotNull())
    return valued.groupBy("invoice_date").agg(F.sum("revenue").cast("decimal(33,3)").alias("daily_revenue"))


def product_totals_from_star(invoice: DataFrame, product: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue and units per product with a non-null chosen description, from the star tables."""
    by = by or []
    per_code = invoice.groupBy(*by, "product_code").agg(F.sum("quantity").cast("long").alias("qty"))
    priced = per_code.join(product.withColumnRenamed("code", "product_code"), [*by, "product_code"])
    return priced.where(F.col("description").isNotNull()).select(
        *by,
        "product_code",
        (F.col("qty") * F.col("unit_price")).cast("decimal(33,3)").alias("product_total_revenue"),
        F.col("qty").alias("product_total_quantity_sold"),
        F.col("description").alias("product_description"),
    )


@dataclass(frozen=True)
class Star:
    """Invoice facts and the product and customer tables (the latter may carry ``n_lines``)."""

    invoice: DataFrame
    customer: DataFrame
    product: DataFrame


def star_tables(lines: DataFrame, by: list[str] | None = None, seed: int = DEFAULT_SEED) -> Star:
    """Invoice, customer and product tables over ``lines`` (clean, numbered lines)."""
    return Star(invoice_fact(lines, by), customer_dim(lines, by, seed, line_counts=True), product_dim(lines, by))


def wide_table(star: Star, by: list[str] | None = None) -> DataFrame:
    return customer_invoice(star.invoice, star.customer, star.product, by)
