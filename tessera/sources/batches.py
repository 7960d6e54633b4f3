"""Append-only output written from streaming micro-batches, each batch at most once.

``foreachBatch`` may run a batch again after a failure. Each batch therefore
writes into its own folder ``batch-<id>-<token>``; a batch whose folder
already carries Spark's commit marker is skipped, and an uncommitted folder
left by a stopped attempt is never read. Together with the stream's checkpoint
this gives exactly-once output across stops and restarts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.keyed import _fs

_BATCH = re.compile(r"^batch-(\d{10})-([0-9a-f]{32})$")

# Name of the part that is written last; its commit marker commits the batch.
FINAL_PART = "rows"


class BatchFolders:
    """One committed folder per micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folders(self) -> list[tuple[int, str]]:
        fs, root, jvm = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        chosen: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _BATCH.match(name)
            if not (m and status.isDirectory()):
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), f"{FINAL_PART}/_SUCCESS")
            if fs.exists(marker):
                n = int(m.group(1))
                folder = f"{self.root}/{name}"
                chosen[n] = min(chosen.get(n, folder), folder)
        return sorted(chosen.items())

    def committed(self, batch_id: int) -> str | None:
        return dict(self.folders()).get(batch_id)

    def write(self, batch_id: int, parts: dict[str, Callable[[str], None]]) -> str:
        """Run each ``parts[name](path)`` writer into the batch folder, ``rows`` last."""
        done = self.committed(batch_id)
        if done is not None:
            return done
        target = f"{self.root}/batch-{batch_id:010d}-{uuid.uuid4().hex}"
        for name, writer in sorted(parts.items(), key=lambda kv: kv[0] == FINAL_PART):
            writer(f"{target}/{name}")
        return target

    def read(self, part: str, schema) -> DataFrame:
        """All committed batches' ``part``, as Parquet (``rows``) with ``schema``."""
        paths = [f"{folder}/{part}" for _, folder in self.folders()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_text(self, part: str) -> DataFrame:
        paths = [f"{folder}/{part}" for _, folder in self.folders()]
        if not paths:
            return self.spark.createDataFrame([], "value string")
        return self.spark.read.text(paths)
