"""Session helpers: recommended settings and the shared scratch location.

Jobs that must materialise intermediate results (checkpoints, written tables,
streaming state) put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster points at shared storage. The library never invents a
machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs are designed around: adaptive execution re-plans
# joins from runtime sizes (broadcasting a side only when it is measured to be
# small), splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call spark.sparkContext.setCheckpointDir) before running jobs that write intermediate data"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tessera-runs/{job}/{uuid.uuid4().hex}"


class RunFolder:
    """Tables that one run of a job writes and reads back, in a fresh folder of its own.

    ``write`` cuts the lineage of a result: later steps, and retries after a lost
    executor, reread files instead of recomputing the plan. ``remove`` deletes a
    table written by this same object once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` (once per run) and return it read back."""
        if name in self._written:
            raise ValueError(f"table {name!r} was already written in this run")
        self._written.add(name)
        df.write.parquet(f"{self.path}/{name}")
        # Reading with the known schema needs no job of its own.
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        """Delete table ``name`` if this object wrote it; anything else is left alone."""
        if name not in self._written:
            return
        self._written.discard(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh run folder and return it read back.

    Cuts the lineage of a result that several later steps read, so a lost
    executor or a second action rereads files instead of recomputing the plan.
    (``DataFrame.checkpoint`` computes an unpersisted plan twice: once to count
    and once to save.)
    """
    path = new_run_dir(df.sparkSession, job) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
