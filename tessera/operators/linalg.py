"""Matrix-vector products, sparse rows and least squares through the normal equations.

Matrix rows are ``(row_id string, values array<double>)``; a sparse row keeps
``dim`` and a ``map<int,double>`` of its non-zero entries by 0-based position.

* Products with one shared vector run as per-row array expressions in the
  JVM. The vector is a single text line, so its size is bounded by one row; it
  is part of the plan as one constant, whatever its length.
* ``normal_equations`` multiplies each batch of examples in NumPy and adds the
  products up by (i, j), so only d(d+1) numbers leave each task and the driver
  never sees a data row. A NaN in the data stays NaN in the sums.
* ``least_squares`` solves the d x d system on the driver, after checking its
  rank, with column scaling to tame features of very different magnitude.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import DOUBLE_PATTERN, checked


# ---------------------------------------------------------------- parsing


def number_array(text: Column, sep: str = ";") -> tuple[Column, Column]:
    """(values, valid) for ``sep``-separated numbers; one trailing separator is ignored."""
    stripped = F.regexp_replace(text, F.lit(sep + r"\z"), F.lit(""))
    parts = F.split(stripped, F.lit(sep), -1)
    values = F.transform(parts, lambda p: p.try_cast("double"))
    valid = F.forall(parts, lambda p: F.coalesce(p.rlike(DOUBLE_PATTERN), F.lit(False))) & F.forall(
        values, lambda v: v.isNotNull()
    )
    return values, F.coalesce(valid, F.lit(False))


def parse_matrix_lines(lines: DataFrame, text_col: str = "value", keep=("line_no",)) -> DataFrame:
    """``row_id<TAB>v;v;...`` -> (row_id, values); a line without a tab or with a bad number fails."""
    text = F.col(text_col)
    tab = F.instr(text, "\t")
    rest = F.substr(text, tab + 1, F.length(text))
    values, valid = number_array(rest)
    keep = [c for c in keep if c in lines.columns]
    label = F.col(keep[0]).cast("string") if keep else text
    message = F.concat(F.lit("malformed matrix line: "), label)
    ok = (tab > 0) & valid
    return lines.select(
        *keep,
        checked(F.substring_index(text, "\t", 1), ok, message).alias("row_id"),
        checked(values, ok, message).alias("values"),
    )


def first_vector(vector_lines: DataFrame, text_col: str = "value", order_col: str = "line_no") -> list[float]:
    """The vector on the first line (smallest ``order_col``) of a vector file, as floats."""
    line = vector_lines.agg(F.min_by(text_col, order_col).alias("v"))
    values, valid = number_array(F.col("v"))
    row = line.select(checked(values, valid, F.lit("malformed vector line")).alias("values")).first()
    if row is None or row["values"] is None:
        raise ValueError("the vector file is empty")
    return [float(v) for v in row["values"]]


# ---------------------------------------------------------------- sparse rows


def sparsify(rows: DataFrame, values_col: str = "values", keep=("line_no", "row_id")) -> DataFrame:
    """Per row: dim, number of zeros (negative zero included), sparse flag and non-zero entries."""
    values = F.col(values_col)
    entries = F.transform(values, lambda x, i: F.struct(i.alias("key"), x.alias("value")))
    nonzeros = F.map_from_entries(F.filter(entries, lambda e: e["value"] != 0.0))
    zeros = F.size(F.filter(values, lambda x: x == 0.0))
    return rows.select(
        *keep,
        F.size(values).alias("dim"),
        zeros.alias("zeros"),
        (zeros * 2 >= F.size(values)).alias("is_sparse"),
        nonzeros.alias("nonzeros"),
    )


# ---------------------------------------------------------------- products


def _vector_literal(vector: list[float]) -> Column:
    """The vector as one text constant, which Spark turns into an array before the plan runs."""
    if not vector:
        return F.array().cast("array<double>")
    return F.split(F.lit(";".join(repr(float(v)) for v in vector)), ";").cast("array<double>")


def _length_checked(dot: Column, dim: Column, d: int) -> Column:
    message = F.concat(F.lit(f"row length differs from the vector length {d}: "), dim.cast("string"))
    return checked(dot, dim == F.lit(d), message)


def dense_dot(values: Column, vector: list[float]) -> Column:
    """Sum over positions of values[i] * vector[i], in position order."""
    products = F.zip_with(values, _vector_literal(vector), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sparse_dot(nonzeros: Column, vector: list[float]) -> Column:
    """Sum over a row's non-zero entries of value * vector[position]."""
    vec = _vector_literal(vector)
    return F.aggregate(
        F.map_entries(nonzeros), F.lit(0.0), lambda acc, e: acc + e["value"] * F.get(vec, e["key"])
    )


def matrix_vector_product(rows: DataFrame, vector: list[float], keep=("line_no", "row_id")) -> DataFrame:
    """(keep..., dot) per matrix row; a row whose length differs from the vector fails the job."""
    d = len(vector)
    dot = dense_dot(F.col("values"), vector)
    return rows.select(*keep, _length_checked(dot, F.size("values"), d).alias("dot"))


def sparse_matrix_vector_product(sparse_rows: DataFrame, vector: list[float], keep=("line_no", "row_id")) -> DataFrame:
    """(keep..., dot) per sparse row; absent positions add nothing, an empty row gives 0.0."""
    d = len(vector)
    dot = sparse_dot(F.col("nonzeros"), vector)
    return sparse_rows.select(*keep, _length_checked(dot, F.col("dim"), d).alias("dot"))


# ---------------------------------------------------------------- least squares


def feature_dimension(obs: DataFrame, features_col: str = "features") -> int | None:
    """The common length of all feature arrays; None for empty input, ValueError if they differ."""
    row = obs.agg(F.min(F.size(features_col)).alias("lo"), F.max(F.size(features_col)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    if row["lo"] != row["hi"]:
        raise ValueError(f"feature arrays differ in length ({row['lo']} to {row['hi']})")
    return int(row["hi"])


_NE_SCHEMA = "i int, j int, value double"


def _partial_products(obs: DataFrame, d: int, features_col: str, label_col: str) -> DataFrame:
    """Each task's own [X^T X | X^T y] as (i, j, value) rows; null numbers count as NaN."""

    def partial(batches):
        total = np.zeros((d, d + 1))
        for batch in batches:
            # A null number of an Arrow column reads as NaN.
            x = batch.column(0).flatten().cast("double").to_numpy(zero_copy_only=False).astype(float).reshape(-1, d)
            y = batch.column(1).cast("double").to_numpy(zero_copy_only=False).astype(float)
            total += x.T @ np.column_stack([x, y])
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (i, j, total)], names=["i", "j", "value"])

    return obs.select(features_col, label_col).mapInArrow(partial, _NE_SCHEMA)


def normal_equations(
    obs: DataFrame, features_col: str = "features", label_col: str = "label", d: int | None = None
) -> DataFrame:
    """The augmented matrix [X^T X | X^T y] in long form (i, j, value), j = d being X^T y.

    ``d`` is the feature length when already known; otherwise one pass checks
    that all arrays share a length and finds it.
    """
    if d is None:
        d = feature_dimension(obs, features_col)
    if d is None:
        return obs.sparkSession.createDataFrame([], _NE_SCHEMA)
    partials = _partial_products(obs, d, features_col, label_col)
    return partials.groupBy("i", "j").agg(F.sum("value").alias("value"))


def solve_normal_equations(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve a x = b for symmetric positive semi-definite ``a``; raise if it is singular.

    Columns are scaled to unit diagonal first (features of very different
    magnitude otherwise square the condition number twice over), and the rank
    is judged from the singular values of the scaled matrix.
    """
    d = a.shape[0]
    diag = np.diag(a).astype(float)
    if np.any(~np.isfinite(a)) or np.any(~np.isfinite(b)):
        raise ValueError("normal equations contain non-finite values")
    if np.any(diag <= 0):
        raise ValueError("X^T X is singular: a feature is zero on every example")
    s = 1.0 / np.sqrt(diag)
    scaled = a * s[:, None] * s[None, :]
    sv = np.linalg.svd(scaled, compute_uv=False)
    rank = int(np.sum(sv > sv.max() * d * np.finfo(float).eps * 10))
    if rank < d:
        raise ValueError(f"X^T X is singular (rank {rank} < {d})")
    return s * np.linalg.solve(scaled, b * s)


def augmented_to_numpy(rows, d: int) -> tuple[np.ndarray, np.ndarray]:
    m = np.zeros((d, d + 1))
    for r in rows:
        m[r["i"], r["j"]] = r["value"]
    return m[:, :d], m[:, d]


def least_squares(obs: DataFrame, features_col: str = "features", label_col: str = "label") -> DataFrame:
    """(feature_index, coefficient) solving (X^T X) beta = X^T y; no intercept, no regularisation."""
    spark = obs.sparkSession
    d = feature_dimension(obs, features_col)
    schema = "feature_index int, coefficient double"
    if d is None:
        return spark.createDataFrame([], schema)
    ne = normal_equations(obs, features_col, label_col, d=d).collect()
    a, b = augmented_to_numpy(ne, d)
    beta = solve_normal_equations(a, b)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(beta)], schema)


def regression_diagnostics(obs: DataFrame, features_col: str = "features", label_col: str = "label") -> DataFrame:
    """The least squares coefficients with standard error, t value and the fit's share of variance explained.

    A second pass over the examples sums the squared residuals, which the
    normal equations would give only with heavy cancellation. ``r_squared`` is
    null if all labels are equal. Fails on singular input and unless there are
    more examples than features; empty input gives no rows.
    """
    spark = obs.sparkSession
    schema = "feature_index int, coefficient double, standard_error double, t_value double, r_squared double"
    d = feature_dimension(obs, features_col)
    if d is None:
        return spark.createDataFrame([], schema)
    a, b = augmented_to_numpy(normal_equations(obs, features_col, label_col, d=d).collect(), d)
    beta = solve_normal_equations(a, b)
    products = F.zip_with(features_col, F.array(*[F.lit(float(x)) for x in beta]), lambda x, c: x * c)
    residual = F.col(label_col) - F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    fit = obs.agg(
        F.count("*").alias("n"),
        F.sum(residual * residual).alias("rss"),
        (F.var_pop(label_col) * F.count("*")).alias("spread"),
        (F.min(label_col) == F.max(label_col)).alias("constant"),
    ).first()
    if fit["n"] <= d:
        raise ValueError(f"{fit['n']} examples are too few to judge {d} coefficients")
    scale = 1 / np.sqrt(np.diag(a))
    inverse_diagonal = scale**2 * np.diag(np.linalg.inv(a * np.outer(scale, scale)))
    errors = np.sqrt(inverse_diagonal * fit["rss"] / (fit["n"] - d))
    with np.errstate(divide="ignore", invalid="ignore"):
        t_values = beta / errors
    explained = None if fit["constant"] else 1 - fit["rss"] / fit["spread"]
    rows = zip(range(d), beta.tolist(), errors.tolist(), t_values.tolist(), [explained] * d)
    return spark.createDataFrame(list(rows), schema)


# ---------------------------------------------------------------- principal components


def _dot(values: Column, vector: np.ndarray) -> Column:
    products = F.zip_with(values, F.array(*[F.lit(float(x)) for x in vector]), lambda x, c: x * c)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def principal_components(rows: DataFrame, components: int = 5, values_col: str = "values") -> DataFrame:
    """``rows`` with their ``coordinates`` along the directions of greatest variance, instead of their values.

    Columns are centred but not scaled. One pass over the rows finds the means, a
    second one the covariances of the centred rows, which avoids cancellation;
    the driver only sees these d x d sums. The entry of greatest magnitude of each
    direction is positive. Rows of different lengths fail; an empty table gives
    no rows.
    """
    kept = [c for c in rows.columns if c != values_col]
    d = feature_dimension(rows, values_col)
    if d is None:
        return rows.select(*kept, F.array().cast("array<double>").alias("coordinates"))
    means = np.array(rows.agg(F.array(*[F.avg(F.get(values_col, F.lit(i))) for i in range(d)])).first()[0])
    centred = F.zip_with(values_col, F.array(*[F.lit(float(m)) for m in means]), lambda x, m: x - m)
    moved = rows.select(*kept, centred.alias("centred"))
    sums = normal_equations(moved.select("centred", F.lit(0.0).alias("none")), "centred", "none", d=d)
    covariance, _ = augmented_to_numpy(sums.collect(), d)
    _, directions = np.linalg.eigh(covariance)
    directions = directions[:, ::-1][:, :components].T
    greatest = np.argmax(np.abs(directions).round(12), axis=1)
    directions *= np.sign(directions[np.arange(len(directions)), greatest])[:, None]
    return moved.select(*kept, F.array(*[_dot(F.col("centred"), v) for v in directions]).alias("coordinates"))
