"""Structured Streaming versions of the batch jobs.

Running totals live in Spark's state store: a streaming ``groupBy`` keeps the
per-key state, checkpointed with the stream, so a restart neither recounts nor
skips input. Each micro-batch emits the keys whose totals changed (``update``
mode) and ``foreachBatch`` upserts those absolute totals into a keyed table,
using the batch id as the version number, so replaying a batch after a
failure changes nothing. Append-only outputs go to one commit folder per
batch (:class:`tessera.sources.batches.BatchFolders`) or to Spark's
exactly-once file sink.

Every ``maintain_*`` function takes a streaming DataFrame plus output and
checkpoint locations, starts the query and returns it with the handle of its
output. ``trigger`` defaults to processing everything available, then stopping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import linalg, measurements, words
from tessera.operators.ordering import assign_positions
from tessera.operators.joins import latest_per_key, salted_join
from tessera.plans.retail import etl
from tessera.plans.retail.export import WIDE_KEY, WIDE_SCHEMA
from tessera.session import materialise
from tessera.sources.batches import BatchFolders
from tessera.sources.keyed import KeyedTable, _fs
from tessera.sources.tables import table_path
from tessera.sources.text import delimited_line


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream (a single file or a folder of files)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs, p, _ = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(folder)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def _upserting(table: KeyedTable):
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, version=batch_id)

    return sink


# ---------------------------------------------------------------- words and readings


def maintain_word_counts(lines: DataFrame, table_path_: str, checkpoint: str, trigger=None):
    """Keep (word, count) of the filtered word count up to date in a keyed table."""
    table = KeyedTable(lines.sparkSession, table_path_, ["word"])
    counts = words.filtered_word_count(lines)
    return _start(counts, "update", _upserting(table), checkpoint, trigger), table


def word_counts(table: KeyedTable) -> DataFrame:
    return table.read().select("word", "count")


def maintain_monthly_sums(lines: DataFrame, table_path_: str, checkpoint: str, min_quality=measurements.DEFAULT_MIN_QUALITY, trigger=None):
    """Keep the sum and count of good temperatures per (year, month) in a keyed table."""
    table = KeyedTable(lines.sparkSession, table_path_, ["year", "month"])
    readings = measurements.parse_readings(lines)
    good = readings.where((F.col("quality") >= F.lit(float(min_quality))) & ~F.isnan("quality"))
    sums = good.groupBy("year", "month").agg(
        F.sum(F.col("temperature").cast("long")).alias("total"), F.count("*").alias("readings")
    )
    return _start(sums, "update", _upserting(table), checkpoint, trigger), table


def monthly_averages(table: KeyedTable) -> DataFrame:
    return table.read().select("year", "month", (F.col("total") / F.col("readings")).alias("average"))


# ---------------------------------------------------------------- sales


def maintain_clean_sales(raw: DataFrame, output: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append the clean lines to a Parquet table with Spark's exactly-once file sink."""
    writer = (
        etl.clean_sales(raw)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


@dataclass(frozen=True)
class DailyRevenueTables:
    by_day_and_code: KeyedTable
    daily: KeyedTable


def maintain_daily_revenue(raw: DataFrame, root: str, checkpoint: str, trigger=None):
    """Keep revenue per day up to date, valuing lines at each product's highest price so far.

    The state is the quantity sold and the highest price per (date, code),
    undated lines included (their prices count). After every batch the daily
    table is recomputed from that state, which is bounded by dates x codes, so
    a new highest price revalues every earlier day.
    """
    spark = raw.sparkSession
    tables = DailyRevenueTables(
        KeyedTable(spark, f"{root}/by_day_and_code", ["invoice_date", "code"], null_keys=True),
        KeyedTable(spark, f"{root}/daily_revenue", ["invoice_date"]),
    )
    state = (
        etl.clean_sales(raw)
        .groupBy(F.to_date("invoice_date").alias("invoice_date"), F.col("stock_code").alias("code"))
        .agg(F.sum("quantity").cast("long").alias("quantity"), F.max("price").alias("max_price"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.by_day_and_code.upsert(batch, version=batch_id)
        cells = tables.by_day_and_code.read_before(batch_id + 1)
        prices = cells.groupBy("code").agg(F.max("max_price").alias("unit_price"))
        daily = (
            cells.where(F.col("invoice_date").isNotNull())
            .join(prices, "code")
            .groupBy("invoice_date")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(33,3)").alias("daily_revenue"))
        )
        tables.daily.upsert(daily, version=batch_id)

    return _start(state, "update", sink, checkpoint, trigger), tables


def daily_revenue(tables: DailyRevenueTables) -> DataFrame:
    return tables.daily.read().select("invoice_date", "daily_revenue")


def maintain_product_totals(raw: DataFrame, table_path_: str, checkpoint: str, trigger=None):
    """Keep units, highest price and chosen description per product code in a keyed table."""
    table = KeyedTable(raw.sparkSession, table_path_, ["product_code"])
    best = F.max(F.struct(F.col("price"), (-F.col("line_no")).alias("neg_line"), F.col("description")))
    state = (
        etl.clean_sales(raw)
        .groupBy(F.col("stock_code").alias("product_code"))
        .agg(best.alias("best"), F.sum("quantity").cast("long").alias("quantity"))
        .select(
            "product_code",
            F.col("best.description").alias("product_description"),
            F.col("best.price").alias("unit_price"),
            "quantity",
        )
    )
    return _start(state, "update", _upserting(table), checkpoint, trigger), table


def product_totals(table: KeyedTable) -> DataFrame:
    """Revenue and units per product whose chosen description is not null."""
    rows = table.read().where(F.col("product_description").isNotNull())
    return rows.select(
        "product_code",
        "product_description",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(33,3)").alias("product_total_revenue"),
        F.col("quantity").alias("product_total_quantity_sold"),
    )


@dataclass(frozen=True)
class CustomerInvoiceTables:
    raw: BatchFolders
    products: KeyedTable
    customers: KeyedTable
    progress: KeyedTable
    wide: KeyedTable


_PRODUCT_STATE = "code string, price decimal(12,3), neg_line bigint, description string"
_CUSTOMER_STATE = "id int, first_line bigint, country string"


def _before_or_empty(table: KeyedTable, batch_id: int, schema: str) -> DataFrame:
    rows = table.read_before(batch_id)
    return table.spark.createDataFrame([], schema) if rows is None else rows


def maintain_customer_invoice(raw: DataFrame, root: str, checkpoint: str, trigger=None):
    """Keep the keyed customer-invoice table equal to the batch wide table of all lines so far.

    Each micro-batch's raw lines are written once to their own folder. The
    first batch builds the table from its lines like the batch job. When a
    later batch's lines all come after the lines seen so far (the usual case)
    the batch is appended: its line ids continue from the number of lines
    seen, the per-product best line and per-customer first line (small states,
    derived once from the stored lines after a build) are merged with the
    batch, new wide rows are built for the batch, and stored rows are revalued
    only for products whose best line changed. A batch holding a line earlier
    than lines already seen shifts the ids of later lines, so the table is
    built again from every stored line. States and progress are versioned by
    batch id and the wide table is written last, so a replayed batch redoes
    nothing that was committed.
    """
    spark = raw.sparkSession
    tables = CustomerInvoiceTables(
        BatchFolders(spark, f"{root}/raw"),
        KeyedTable(spark, f"{root}/products", ["code"]),
        KeyedTable(spark, f"{root}/customers", ["id"]),
        KeyedTable(spark, f"{root}/progress", ["k"]),
        KeyedTable(spark, f"{root}/customer_invoice", WIDE_KEY, cluster_by=WIDE_KEY),
    )

    def best_lines(clean: DataFrame) -> DataFrame:
        best = F.max(F.struct(F.col("price"), (-F.col("line_no")).alias("neg_line"), F.col("description")))
        return clean.groupBy(F.col("stock_code").alias("code")).agg(best.alias("b")).select("code", "b.*")

    def first_lines(clean: DataFrame) -> DataFrame:
        first = F.min(F.struct(F.col("line_no").alias("first_line"), F.col("country")))
        return clean.groupBy(F.col("customer_id").cast("int").alias("id")).agg(first.alias("f")).select("id", "f.*")

    def wide_rows(clean_numbered: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
        product_table = products.select("code", "description", F.col("price").alias("unit_price"))
        customer_table = etl.customer_table(customers.select("id", "country"))
        return etl.stored_wide(etl.customer_invoice(etl.invoice_fact(clean_numbered), customer_table, product_table))

    def progress(lines: int, last_line: int, states_current: bool) -> DataFrame:
        return spark.createDataFrame(
            [(0, lines, last_line, states_current)], "k int, lines bigint, last_line bigint, states_current boolean"
        )

    def stored_lines(batch_id: int) -> DataFrame:
        """Raw lines of every committed batch up to and including ``batch_id``."""
        return spark.read.parquet(*[f"{folder}/rows" for n, folder in tables.raw.folders() if n <= batch_id])

    def previous_states(batch_id: int, seen) -> tuple[DataFrame, DataFrame]:
        """Product and customer states as of the previous batch (derived from the raw lines after a build)."""
        if seen["states_current"]:
            return (
                _before_or_empty(tables.products, batch_id, _PRODUCT_STATE),
                _before_or_empty(tables.customers, batch_id, _CUSTOMER_STATE),
            )
        clean = etl.clean_sales(stored_lines(batch_id - 1))
        return materialise(best_lines(clean), "product_state"), materialise(first_lines(clean), "customer_state")

    def append(batch_id: int, arrived: DataFrame, seen, span) -> None:
        before = seen["lines"]
        ids, _ = assign_positions(arrived, "line_no", {"id": None})
        clean = materialise(etl.clean_sales(ids.withColumn("id", F.col("id") + F.lit(before))), "clean_lines")
        old_products, old_customers = previous_states(batch_id, seen)
        products = best_lines(
            old_products.select(
                F.col("code").alias("stock_code"), "price", (-F.col("neg_line")).alias("line_no"), "description"
            ).unionByName(clean.select("stock_code", "price", "line_no", "description"))
        )
        products = materialise(products, "product_state")
        customers = materialise(
            first_lines(
                old_customers.select(F.col("id").alias("customer_id"), F.col("first_line").alias("line_no"), "country")
                .unionByName(clean.select(F.col("customer_id").cast("int").alias("customer_id"), "line_no", "country"))
            ),
            "customer_state",
        )
        changed = products.join(old_products, ["code", "price", "neg_line"], "left_anti").select(
            F.col("code").alias("product_code")
        )
        stored = tables.wide.read_before(batch_id)
        prices = products.select(
            F.col("code").alias("product_code"),
            F.col("description").alias("product_description"),
            F.col("price").alias("product_unit_price"),
        )
        revalued = (
            stored.join(changed, "product_code", "left_semi")
            .drop("product_description", "product_unit_price", "invoice_total")
            .join(prices, "product_code")
            .withColumn("invoice_total", F.col("product_quantity") * F.col("product_unit_price"))
            .select(*etl.WIDE_COLUMNS)
        )
        kept = stored.join(changed, "product_code", "left_anti")
        rows = kept.unionByName(revalued).unionByName(wide_rows(clean, products, customers).select(*etl.WIDE_COLUMNS))
        tables.products.replace(products, batch_id, keys_unique=True)
        tables.customers.replace(customers, batch_id, keys_unique=True)
        last = max(span["hi"], seen["last_line"])
        tables.progress.replace(progress(before + span["n"], last, True), batch_id, keys_unique=True)
        tables.wide.replace(rows, batch_id, keys_unique=True)

    def build(batch_id: int) -> None:
        lines = stored_lines(batch_id)
        numbered = etl.number_lines(lines)
        wide = etl.stored_wide(etl.wide_table(etl.star_tables(numbered.clean())))
        span = lines.agg(F.count("*").alias("n"), F.max("line_no").alias("hi")).first()
        tables.progress.replace(progress(span["n"], span["hi"], False), batch_id, keys_unique=True)
        tables.wide.replace(wide, batch_id, keys_unique=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if tables.wide.committed(batch_id) is not None:
            return
        folder = tables.raw.write(batch_id, {"rows": lambda p: batch.write.parquet(p)})
        arrived = spark.read.parquet(f"{folder}/rows")
        span = arrived.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"), F.count("*").alias("n")).first()
        if span["n"] == 0:
            return
        previous = tables.progress.read_before(batch_id)
        seen = previous.first() if previous else None
        if seen is not None and span["lo"] > seen["last_line"]:
            append(batch_id, arrived, seen, span)
        else:
            # The first batch, or one with lines earlier than lines already seen.
            build(batch_id)

    query = raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query = query.trigger(**trigger) if trigger else query.trigger(availableNow=True)
    return query.start(), tables


def customer_invoice(tables: CustomerInvoiceTables) -> DataFrame:
    """The maintained wide table; empty while no line has arrived."""
    if not tables.wide.exists():
        return tables.wide.spark.createDataFrame([], WIDE_SCHEMA)
    return tables.wide.read().select(*etl.WIDE_COLUMNS)


# ---------------------------------------------------------------- books and matrices


def _batch_output(spark: SparkSession, root: str, columns):
    folders = BatchFolders(spark, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        stored = batch.persist()
        try:
            folders.write(
                batch_id,
                {
                    "text": lambda p: stored.select(delimited_line(stored, columns)).write.text(p),
                    "rows": lambda p: stored.write.parquet(p),
                },
            )
        finally:
            stored.unpersist()

    return folders, sink


def maintain_books_with_authors(books: DataFrame, authors: DataFrame, root: str, checkpoint: str, trigger=None):
    """Join arriving books to the current author names; write text lines and rows once per batch.

    The author list is fixed: current names are worked out and stored once,
    before the stream starts. Books of a prolific author are spread over tasks.
    """
    current = materialise(latest_per_key(authors, "author_id", "line_no", ["name"]), "current_authors")
    folders, write = _batch_output(books.sparkSession, root, ["author", "title", "year"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        named = salted_join(batch, current, "author_id", "left")
        write(named.select(F.col("name").alias("author"), "title", "year"), batch_id)

    return _start(books, "append", sink, checkpoint, trigger), folders


def maintain_matrix_vector_product(matrix_lines: DataFrame, vector: list[float], root: str, checkpoint: str, trigger=None):
    """Multiply arriving matrix rows by ``vector``; write ``row_id<TAB>dot`` lines and rows once per batch."""
    products = linalg.matrix_vector_product(linalg.parse_matrix_lines(matrix_lines), vector)
    folders, sink = _batch_output(matrix_lines.sparkSession, root, ["row_id", "dot"])
    return _start(products, "append", sink, checkpoint, trigger), folders
