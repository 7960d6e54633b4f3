"""Keyed tables on plain Parquet: create if absent, upsert and delete by key, read the latest.

A table is a folder of numbered *versions*. A version lists the data folders it
consists of; that list is written last and commits it, so

* readers keep reading the previous version while a new one is being written;
* a load stopped half way leaves a folder that nobody reads, and the next load
  starts again from the last committed version;
* a load with a ``version`` number (a streaming batch id) that is committed
  already writes nothing.

A table created with ``cluster_by`` is laid out in ranges of those columns, each
in a data folder of its own and sorted, so that a filter on the first of them
reads few files. A load writes only the ranges that its keys fall into and takes
over the others from the version before. A load that concerns over half of the
ranges lays the whole table out anew, which also splits ranges that have grown.
Tables without ``cluster_by`` (small ones, such as rollups) are one range.

The newest ``keep`` versions stay for readers that began earlier. Older ones are
removed after each load, as far as this process wrote them; ``outdated`` names
those that an earlier process left.

Rows whose key has a null part cannot be keyed and are not stored, unless the
table is created with ``null_keys=True`` (then null matches null). Incoming
rows with the same key are reduced to one: the one with the greatest
``order_by`` value when given, otherwise the job fails. One writer at a time is
assumed per table.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialise

_VERSION = re.compile(r"^version-(\d{10})-([0-9a-f]{32})$")
_LIST = "ranges.json"

# Powers of two that a search among the ranges steps by; their sum bounds the number of ranges.
_STEPS = [512, 256, 128, 64, 32, 16, 8, 4, 2, 1]

# Version folders that this process wrote, and may remove.
_WRITTEN: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


@dataclass(frozen=True)
class Version:
    """A committed version: the data folder of each range and the folder with the first key of each, relative to the table."""

    number: int
    folder: str
    ranges: dict[int, str]
    bounds: str | None
    schema: T.StructType


class KeyedTable:
    """A primary-keyed table stored as versioned Parquet folders under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        cluster_by: list[str] | None = None,
        null_keys: bool = False,
        keep: int = 3,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.cluster_by = list(cluster_by) if cluster_by else None
        self.null_keys = null_keys
        self.keep = keep

    # ------------------------------------------------------------ versions

    def committed_versions(self) -> list[tuple[int, str]]:
        """(number, folder) of every committed version, oldest first."""
        fs, root, jvm = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _LIST)):
                found.append((int(m.group(1)), f"{self.path}/{name}"))
        return sorted(found)

    def committed(self, number: int) -> str | None:
        """The folder of committed version ``number``, if there is one."""
        return dict(self.committed_versions()).get(number)

    def exists(self) -> bool:
        return bool(self.committed_versions())

    def version(self, before: int | None = None) -> Version | None:
        """The newest committed version, or the newest numbered below ``before``."""
        versions = [v for v in self.committed_versions() if before is None or v[0] < before]
        return self._open(*versions[-1]) if versions else None

    def _open(self, number: int, folder: str) -> Version:
        fs, path, jvm = _fs(self.spark, f"{folder}/{_LIST}")
        stream = fs.open(path)
        try:
            listed = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        ranges = {int(k): v for k, v in listed["ranges"].items()}
        return Version(number, folder, ranges, listed["bounds"], T.StructType.fromJson(listed["schema"]))

    def _rows(self, version: Version, ranges=None) -> DataFrame:
        chosen = version.ranges if ranges is None else sorted(version.ranges.keys() & set(ranges))
        if not chosen:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*[f"{self.path}/{version.ranges[r]}" for r in chosen])

    def read(self) -> DataFrame:
        """The rows of the latest committed version."""
        latest = self.version()
        if latest is None:
            raise FileNotFoundError(f"keyed table {self.path} has no committed version")
        return self._rows(latest)

    def read_before(self, number: int) -> DataFrame | None:
        """The rows of the newest version numbered below ``number``, if there is one."""
        version = self.version(number)
        return self._rows(version) if version else None

    # ------------------------------------------------------------ writing

    def _commit(self, folder: str, ranges: dict[int, str], bounds: str | None, schema: T.StructType) -> None:
        """Write the version's list under another name first, so that it appears complete or not at all."""
        listed = json.dumps({"ranges": ranges, "bounds": bounds, "schema": schema.jsonValue()})
        fs, draft, jvm = _fs(self.spark, f"{folder}/_{_LIST}")
        stream = fs.create(draft)
        stream.write(bytearray(listed.encode()))
        stream.close()
        if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{folder}/{_LIST}")):
            raise OSError(f"could not commit {folder}")
        self.remove_older(self.keep)

    def _new_folder(self, number: int) -> str:
        name = f"version-{number:010d}-{uuid.uuid4().hex}"
        _WRITTEN.add(f"{self.path}/{name}")
        return name

    def _written_ranges(self, name: str) -> dict[int, str]:
        fs, rows, _ = _fs(self.spark, f"{self.path}/{name}/rows")
        found = [s.getPath().getName() for s in fs.listStatus(rows) if s.isDirectory()]
        return {int(f.removeprefix("_range=")): f"{name}/rows/{f}" for f in found if f.startswith("_range=")}

    def _write_whole(self, rows: DataFrame, number: int) -> str:
        """A version made of ``rows`` alone, laid out anew."""
        name = self._new_folder(number)
        target = f"{self.path}/{name}"
        if not self.cluster_by:
            rows.write.parquet(f"{target}/rows")
            self._commit(target, {0: f"{name}/rows"}, None, rows.schema)
            return target
        # Neighbouring tasks share a range where there are more tasks than ranges.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        at = F.floor(F.spark_partition_id() / -(-tasks // sum(_STEPS))).cast("int")
        laid_out = rows.repartitionByRange(*self.cluster_by).withColumn("_range", at)
        laid_out.sortWithinPartitions("_range", *self.cluster_by).write.partitionBy("_range").parquet(f"{target}/rows")
        ranges, bounds = self._written_ranges(name), None
        if len(ranges) > 1:
            bounds = f"{name}/bounds"
            stored = self.spark.read.parquet(f"{target}/rows")
            first = stored.groupBy("_range").agg(F.min(F.struct(*self.cluster_by)).alias("first"))
            first.coalesce(1).write.parquet(f"{self.path}/{bounds}")
            # Ranges are counted from 0 without gaps, in the order of their first keys.
            ranges = dict(enumerate(ranges[r] for r in sorted(ranges)))
        self._commit(target, ranges, bounds, rows.schema)
        return target

    def _with_range(self, version: Version, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``_range`` that each key falls into, by binary search among the first keys."""
        firsts = self.spark.read.parquet(f"{self.path}/{version.bounds}")
        key = F.struct(*self.cluster_by)
        found = F.aggregate(
            F.array(*map(F.lit, _STEPS)),
            F.lit(0),
            lambda at, step: F.when(F.get("_firsts", at + step) <= key, at + step).otherwise(at),
        )
        known = rows.withColumn("_firsts", firsts.agg(F.array_sort(F.collect_list("first"))).scalar())
        return known.withColumn("_range", found).drop("_firsts")

    def _write_ranges(self, base: Version, touched: set[int], rows: DataFrame, number: int) -> str:
        """A version that takes over ``base`` but for the ``touched`` ranges, which hold ``rows`` (with their ``_range``)."""
        name = self._new_folder(number)
        order = ["_range", *self.cluster_by]
        laid_out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        laid_out.write.partitionBy("_range").parquet(f"{self.path}/{name}/rows")
        kept = {r: folder for r, folder in base.ranges.items() if r not in touched}
        self._commit(f"{self.path}/{name}", kept | self._written_ranges(name), base.bounds, base.schema)
        return f"{self.path}/{name}"

    def _few(self, base: Version | None, rows: DataFrame | None) -> set[int] | None:
        """The ranges that ``rows`` fall into, or nothing if the whole table had better be written."""
        if base is None or base.bounds is None:
            return None
        touched = {r[0] for r in self._with_range(base, rows).select("_range").distinct().collect()}
        return touched if 2 * len(touched) <= len(base.ranges) else None

    # ------------------------------------------------------------ loads

    def _deduplicated(self, incoming: DataFrame, order_by: str | None) -> DataFrame:
        keyed = incoming
        if not self.null_keys:
            present = F.lit(True)
            for k in self.key:
                present = present & F.col(k).isNotNull()
            keyed = incoming.where(present)
        if order_by is None:
            dup = F.count("*").over(Window.partitionBy(*self.key))
            message = F.lit(f"incoming rows repeat a key of {self.path}")
            return keyed.withColumn("_dups", dup).where(
                F.when(F.col("_dups") > 1, F.raise_error(message)).otherwise(F.lit(True))
            ).drop("_dups")
        latest = F.max(F.struct(F.col(order_by).alias("_o"), F.struct(*keyed.columns).alias("_row")))
        return keyed.groupBy(*self.key).agg(latest.alias("_l")).select("_l._row.*")

    @staticmethod
    def _matching(stored: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Rows of ``stored`` that match (``left_semi``) or do not match (``left_anti``) ``keys``; null matches null."""
        other = keys.select(*[F.col(k).alias(f"_k_{k}") for k in keys.columns])
        return stored.join(other, [stored[k].eqNullSafe(other[f"_k_{k}"]) for k in keys.columns], how)

    def upsert(self, incoming: DataFrame, order_by: str | None = None, version: int | None = None) -> str:
        """Merge ``incoming`` into the table (creating it if absent); return the new version folder.

        With ``version`` (for instance a streaming batch id) the merge is
        idempotent: if that version is already committed nothing is written,
        otherwise the merge starts from the newest committed version below it.
        """
        if version is not None and (done := self.committed(version)) is not None:
            return done
        rows = self._deduplicated(incoming, order_by)
        base = self.version(version)
        number = version if version is not None else (base.number + 1 if base else 0)
        if base is None:
            return self._write_whole(rows, number)
        if base.bounds is not None:
            rows = materialise(rows, "keyed-load")
        rows = rows.select(*base.schema.names)
        touched = self._few(base, rows)
        merged = self._matching(self._rows(base, touched), rows.select(*self.key), "left_anti").unionByName(rows)
        if touched is None:
            return self._write_whole(merged, number)
        return self._write_ranges(base, touched, self._with_range(base, merged), number)

    def delete(self, keys: DataFrame) -> str | None:
        """Remove every row that equals a row of ``keys`` in its columns, which may be any of the table's.

        Older versions still hold the rows; see ``remove_older``. Nothing is
        written if no row matches.
        """
        base = self.version()
        if base is None:
            return None
        doomed = self._matching(self._rows(base), keys, "left_semi")
        if doomed.isEmpty():
            return None
        touched = self._few(base, doomed)
        left = self._matching(self._rows(base, touched), keys, "left_anti")
        if touched is None:
            return self._write_whole(left, base.number + 1)
        return self._write_ranges(base, touched, self._with_range(base, left), base.number + 1)

    def replace(self, rows: DataFrame, version: int | None = None, keys_unique: bool = False) -> str:
        """Store ``rows`` as the whole new content; idempotent per ``version``.

        Keys must be unique; they are checked unless the caller vouches for
        them with ``keys_unique``.
        """
        if version is not None and (done := self.committed(version)) is not None:
            return done
        if version is None:
            latest = self.committed_versions()
            version = latest[-1][0] + 1 if latest else 0
        return self._write_whole(rows if keys_unique else self._deduplicated(rows, None), version)

    # ------------------------------------------------------------ clean-up

    def _unused(self, keep: int) -> tuple[list[str], set[str]]:
        """Folders of all versions but the newest ``keep``, and the data folders that those still need."""
        versions = self.committed_versions()
        used: set[str] = set()
        for version in versions[-keep:]:
            opened = self._open(*version)
            used |= {f"{self.path}/{folder}" for folder in [*opened.ranges.values(), opened.bounds] if folder}
        return [folder for _, folder in versions[:-keep]], used

    def remove_older(self, keep: int = 1) -> None:
        """Remove all versions but the newest ``keep``, with the data that only they hold.

        Only what this process wrote is removed. A version stops being listed
        before its data goes, so a stop half way leaves no broken version; data
        that a newer version has taken over stays until that one goes.
        """
        if len(self.committed_versions()) > keep:
            older, _ = self._unused(keep)
            for folder in older:
                if folder in _WRITTEN:
                    self._delete(f"{folder}/{_LIST}")
        listed = {folder for _, folder in self.committed_versions()}
        retired = [f for f in _WRITTEN if f.startswith(f"{self.path}/version-") and f not in listed]
        if not retired:
            return
        _, used = self._unused(len(listed))
        for folder in retired:
            needed = {f for f in used if f.startswith(f"{folder}/")}
            if not needed:
                self._delete(folder)
                _WRITTEN.discard(folder)
                continue
            for part in self._children(f"{folder}/rows"):
                if part not in needed:
                    self._delete(part)

    def outdated(self) -> list[str]:
        """Data folders that the latest version does not use, left by earlier processes."""
        older, used = self._unused(1)
        found = []
        for folder in older:
            needed = {f for f in used if f.startswith(f"{folder}/")}
            found += [folder] if not needed else [p for p in self._children(f"{folder}/rows") if p not in needed]
        return found

    def _children(self, folder: str) -> list[str]:
        fs, path, _ = _fs(self.spark, folder)
        return [f"{folder}/{s.getPath().getName()}" for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []

    def _delete(self, path: str) -> None:
        fs, target, _ = _fs(self.spark, path)
        fs.delete(target, True)
