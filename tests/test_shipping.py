"""User functions reach Python workers that cannot import this library."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    if {disable!r}:
        import tessera.operators.udf as udf_module
        udf_module.ship_by_value = lambda *functions: None
    from tessera.plans import batch
    lines = spark.createDataFrame([(0, "The cat, the hat"), (1, "cat")], "line_no bigint, value string")
    got = sorted(tuple(r) for r in batch.run_map_reduce_word_count(lines, 2).collect())
    assert got == [("cat", 2), ("hat", 1)], got
    rows = batch.udf.flat_map(lines, batch.word_rows, "position int, word string, value bigint", keep=("line_no",))
    assert rows.count() == 3
    print("shipped")
    """
)


def _run(disable_shipping: bool) -> subprocess.CompletedProcess:
    elsewhere = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.format(repo=REPO, disable=disable_shipping)
    return subprocess.run([sys.executable, "-c", script], cwd=elsewhere, env=env, capture_output=True, text=True, timeout=600)


def test_user_functions_run_where_workers_cannot_import_the_library():
    done = _run(disable_shipping=False)
    assert "shipped" in done.stdout, done.stderr[-3000:]


def test_such_workers_really_cannot_import_it():
    done = _run(disable_shipping=True)
    assert "shipped" not in done.stdout and "tessera" in done.stderr
