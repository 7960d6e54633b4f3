"""SHA-256 of many rows joined into one text, in bounded memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.operators.udf import ship_by_value


def digest_runs(df: DataFrame, key: str, value: str, separator: str) -> DataFrame:
    """(key, sha256) of the ``value`` texts of every key, joined by ``separator``.

    The partitions of ``df`` must hold all rows of a key together and in the
    wanted order, as after ``repartition(key).sortWithinPartitions(key, ...)``.
    Texts are hashed as they pass, so a key may have any number of rows. Null
    values count as empty texts; an empty table gives no rows.
    """
    ship_by_value(digest_runs)
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or name != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = name, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update((text or "").encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types(batch))], names=[key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((current, digest.hexdigest()), types(batch))], names=[key, "sha256"])

    def types(batch: pa.RecordBatch) -> tuple[pa.DataType, pa.DataType]:
        return batch.schema.types[0], pa.string()

    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("sha256", T.StringType())])
    return df.select(key, value).mapInArrow(run, schema)
