"""Appending a DataFrame to a table of a SQL database over JDBC.

Rows are inserted in batches (``batch_size`` rows per round trip). Spark
commits one transaction per partition, so by default the rows are first
gathered into one partition: the table is then committed once, or the load
fails and the database rolls the transaction back, leaving the table as it
was. ``single_transaction=False`` loads in parallel, one transaction per
partition, which is faster but not atomic. A failure always raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per insert batch.
DEFAULT_BATCH_SIZE = 1000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    single_transaction: bool = True,
) -> None:
    """Append ``df`` to ``table`` at ``url``; raises if the load fails."""
    rows = df.coalesce(1) if single_transaction else df
    (
        rows.write.mode("append")
        .option("batchsize", int(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=dict(properties or {}))
    )


def append_star_tables(star: dict[str, DataFrame], url: str, properties: dict | None = None) -> None:
    """Append the product, customer and invoice tables, each in its own transaction."""
    for name in ("product", "customer", "invoice"):
        write_jdbc(star[name], url, name, properties)
