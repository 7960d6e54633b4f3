"""User-defined map and reduce functions as DataFrame operators.

* ``flat_map`` applies a Python function to every row; it returns any number
  of output rows (a table function). Rows travel to Python in Arrow batches.
* ``map_reduce`` runs a user map function, shuffles its (key, value) records
  by key, sorts each partition by key and calls a user reduce function once
  per key with that key's values.
  With a ``combiner`` (an associative function folding values of one key into
  one value of the same type, as a Hadoop combiner) each task folds its records
  before the shuffle, so a key that holds most of the data arrives at its
  reducer as one partial value per task instead of one value per record.
  Where values can't be folded, ``stream`` hands the reducer an iterator, so a
  key with any number of values reduces in bounded memory.

User functions are shipped to the Python workers by value, so workers need not
have the defining module installed.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# A task folding with a combiner emits its partial values once it holds this many keys.
MAX_COMBINED_KEYS = 100_000
# Rows that a reducer yields are sent on in batches of this many.
REDUCED_ROWS = 10_000


def ship_by_value(*functions: Callable) -> None:
    """Serialise this library's code by value, so Python workers need not import it.

    The modules defining ``functions`` and every loaded module of this package
    (helpers the functions call) are registered with cloudpickle.
    """
    package = __name__.split(".")[0]
    modules = {getattr(fn, "__module__", None) for fn in functions}
    modules |= {name for name in list(sys.modules) if name == package or name.startswith(package + ".")}
    for name in modules:
        module = sys.modules.get(name or "")
        if module is not None and name.split(".")[0] == package:
            cloudpickle.register_pickle_by_value(module)


def _schema(schema) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def _same_key(a, b) -> bool:
    """Key equality as Spark groups keys: NaN equals NaN."""
    return a == b or (a != a and b != b)


def _records(batch: pa.RecordBatch):
    """Rows of an Arrow batch as dicts of plain Python values; nulls are None."""
    columns = batch.schema.names
    for values in zip(*(column.to_pylist() for column in batch.columns)):
        yield dict(zip(columns, values))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of tuples, every value kept as it is."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _runs(batches) -> Iterator[tuple[object, Iterator]]:
    """Each key of key-sorted Arrow batches with an iterator over its values."""

    def numbered():
        run, current = 0, None
        for batch in batches:
            for k, v in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist()):
                if run == 0 or not _same_key(k, current):
                    run, current = run + 1, k
                yield run, k, v

    for _, records in groupby(numbered(), key=itemgetter(0)):
        _, key, first = next(records)
        yield key, chain([first], map(itemgetter(2), records))


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema, keep=()) -> DataFrame:
    """Rows ``keep + fn(row)`` for every output tuple of ``fn`` on every input row.

    ``fn`` receives the row as a dict of column values and yields tuples
    matching ``schema``; ``keep`` columns are copied from the input row in front.
    """
    ship_by_value(fn)
    out = StructType([df.schema[k] for k in keep] + list(_schema(schema).fields))
    arrow = to_arrow_schema(out)
    keep = tuple(keep)

    def run(batches):
        for batch in batches:
            rows = []
            for rec in _records(batch):
                base = tuple(rec[k] for k in keep)
                for produced in fn(rec):
                    rows.append(base + tuple(produced))
            yield _batch(rows, arrow)

    return df.mapInArrow(run, out)


def map_reduce(
    df: DataFrame,
    mapper: Callable[[dict], Iterable[tuple]],
    reducer: Callable[[object, Iterable], Iterable[tuple]],
    key_type: str,
    value_type: str,
    schema,
    combiner: Callable[[object, list], object] | None = None,
    num_partitions: int | None = None,
    order_by: str | None = None,
    stream: bool = False,
) -> DataFrame:
    """Map every row to (key, value) records, group them by key and reduce each group.

    ``mapper(row_dict)`` yields (key, value) pairs; ``reducer(key, values)``
    yields output tuples matching ``schema``; ``combiner(key, values)``, if
    given, returns one value standing for ``values``. ``num_partitions`` fixes
    the number of reduce partitions.

    The reduce side hash-partitions the records by key and sorts each partition
    by key (Spark's external sort, which spills), then walks the contiguous runs
    of equal keys, so one reducer call holds one key's values: as a list or,
    with ``stream``, as an iterator that reads them as the reducer asks for
    them; values that it leaves unread are skipped. ``order_by``
    names an input column whose order the values of a key follow (ties in any
    order); it cannot be combined with a combiner.
    """
    if order_by is not None and combiner is not None:
        raise ValueError("order_by fixes the order of raw values; a combiner would fold them first")
    ship_by_value(mapper, reducer, *([combiner] if combiner else []))
    kv = _schema(f"key {key_type}, value {value_type}")
    if order_by is not None:
        kv = StructType([*kv.fields, StructField("_order", df.schema[order_by].dataType)])
    out = _schema(schema)
    pairs, arrow = to_arrow_schema(kv), to_arrow_schema(out)

    def fold(acc: dict, grouped: dict) -> None:
        for k, vs in grouped.items():
            acc[k] = combiner(k, ([acc[k]] if k in acc else []) + vs)

    def map_side(batches):
        acc: dict = {}
        for batch in batches:
            if combiner is None:
                extra = (lambda rec: ()) if order_by is None else (lambda rec: (rec[order_by],))
                yield _batch([(k, v, *extra(rec)) for rec in _records(batch) for k, v in mapper(rec)], pairs)
                continue
            grouped = defaultdict(list)
            for rec in _records(batch):
                for k, v in mapper(rec):
                    grouped[k].append(v)
            fold(acc, grouped)
            if len(acc) >= MAX_COMBINED_KEYS:
                yield _batch(list(acc.items()), pairs)
                acc = {}
        if combiner is not None and acc:
            yield _batch(list(acc.items()), pairs)

    mapped = df.mapInArrow(map_side, kv)
    shuffled = mapped.repartition(int(num_partitions), "key") if num_partitions else mapped.repartition("key")
    ordered = shuffled.sortWithinPartitions("key", *(["_order"] if order_by else []))

    def reduce_side(batches):
        reduced = (row for key, values in _runs(batches) for row in reducer(key, values if stream else list(values)))
        while rows := list(islice(reduced, REDUCED_ROWS)):
            yield _batch(rows, arrow)

    return ordered.drop(*(["_order"] if order_by else [])).mapInArrow(reduce_side, out)
