"""Reference SQL for the batch jobs of :mod:`tessera.plans.batch`, written for DuckDB.

Each constant states one job's result over the raw tables (``reading_lines``,
``books``, ``authors``, ``matrix_lines``, ``vector_lines``, ``observations``)
in plain SQL; the tests compare the Spark jobs with them. The word jobs have no
entry: DuckDB's ``lower`` uses the simple case mapping, not the full Unicode
mapping the jobs use, so their tests compare with plain Python instead.
"""

PARSE_READING_LINES_SQL = """
WITH p AS (SELECT line_no, string_split(value, chr(9)) AS f FROM reading_lines)
SELECT line_no, CAST(f[1] AS INTEGER) AS year, CAST(f[2] AS INTEGER) AS month,
       CAST(f[3] AS INTEGER) AS temperature, CAST(f[4] AS DOUBLE) AS quality
FROM p
"""

MONTHLY_AVERAGE_TEMPERATURE_SQL = """
WITH p AS (SELECT string_split(value, chr(9)) AS f FROM reading_lines),
r AS (SELECT CAST(f[1] AS INTEGER) AS year, CAST(f[2] AS INTEGER) AS month,
             CAST(f[3] AS INTEGER) AS temperature, CAST(f[4] AS DOUBLE) AS quality FROM p)
SELECT year, month, avg(temperature) AS average FROM r
WHERE quality >= 0.25 AND NOT isnan(quality) GROUP BY year, month
"""

BOOKS_WITH_AUTHORS_SQL = """
WITH cur AS (SELECT author_id, arg_max(name, line_no) AS name FROM authors GROUP BY author_id)
SELECT cur.name AS author, b.title, b.year FROM books b LEFT JOIN cur ON cur.author_id = b.author_id
"""

_PARSED_MATRIX = """
parsed AS (
  SELECT line_no, split_part(value, chr(9), 1) AS row_id,
    list_transform(string_split(regexp_replace(substr(value, strpos(value, chr(9)) + 1), ';$', ''), ';'),
                   lambda x: CAST(x AS DOUBLE)) AS vals
  FROM matrix_lines
)"""

_VECTOR = """
vec AS (
  SELECT list_transform(string_split(regexp_replace(value, ';$', ''), ';'), lambda x: CAST(x AS DOUBLE)) AS v
  FROM vector_lines ORDER BY line_no LIMIT 1
)"""

PARSE_MATRIX_LINES_SQL = "WITH" + _PARSED_MATRIX + " SELECT line_no, row_id, vals AS values FROM parsed"

SPARSIFY_MATRIX_SQL = "WITH" + _PARSED_MATRIX + """
SELECT line_no, row_id, CAST(len(vals) AS INTEGER) AS dim,
  CAST(len(list_filter(vals, lambda x: x = 0)) AS INTEGER) AS zeros,
  len(list_filter(vals, lambda x: x = 0)) * 2 >= len(vals) AS is_sparse,
  map_from_entries(list_filter(
    list_transform(range(len(vals)), lambda i: {'key': CAST(i AS INTEGER), 'value': vals[i + 1]}),
    lambda e: e.value <> 0)) AS nonzeros
FROM parsed
"""

MATRIX_VECTOR_PRODUCT_SQL = "WITH" + _PARSED_MATRIX + "," + _VECTOR + """
SELECT line_no, row_id, list_sum(list_transform(range(len(vals)), lambda i: vals[i + 1] * v[i + 1])) AS dot
FROM parsed, vec
"""

SPARSE_MATRIX_VECTOR_PRODUCT_SQL = MATRIX_VECTOR_PRODUCT_SQL

NORMAL_EQUATIONS_SQL = """
WITH dims AS (SELECT max(len(features)) AS d FROM observations),
cells AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, d FROM dims, range(d) a(i), range(d + 1) b(j))
SELECT c.i, c.j,
  sum(CASE WHEN c.j < c.d THEN o.features[c.i + 1] * o.features[c.j + 1] ELSE o.features[c.i + 1] * o.label END)
    AS value
FROM cells c, observations o GROUP BY c.i, c.j
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH averages AS ({MONTHLY_AVERAGE_TEMPERATURE_SQL}),
normals AS (SELECT month, avg(average) AS normal FROM averages WHERE year BETWEEN 1961 AND 1990 GROUP BY month)
SELECT year, month, average, normal, average - normal AS anomaly FROM averages LEFT JOIN normals USING (month)
"""
