"""Shared SQL fragments for the reference SQL of the jobs.

The reference SQL states, in plain SQL over the stored tables, what a job
returns.  Tests run it in DuckDB and compare it with the Spark job.
"""

# The most recently trained detector: the default of every scoring job.
LATEST_DETECTOR = (
    "SELECT model_id, threshold FROM detector_models "
    "ORDER BY trained_at DESC NULLS LAST, model_id DESC LIMIT 1"
)


def _fill(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END AS {col}"


# CDR rows with a time, ids and channels filled with 0, with the two features.
FEATURE_ROWS = f"""
rec AS (
  SELECT row_number() OVER () AS rid,
         COALESCE(square_id, 0) AS square_id, time_ms, COALESCE(country, 0) AS country,
         {_fill('sms_in')}, {_fill('sms_out')}, {_fill('call_in')}, {_fill('call_out')}, {_fill('internet')},
         source_file
  FROM cdr_records WHERE time_ms IS NOT NULL
),
feat AS (
  SELECT *, (((sms_in + sms_out) + call_in) + call_out) + internet AS total,
         CAST((((time_ms % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour
  FROM rec
)"""

# Every feature row scored against the latest detector.
SCORED_ROWS = f"""
det AS ({LATEST_DETECTOR}),
cen AS (
  SELECT DISTINCT c.cluster, c.total AS c_total, c.hour AS c_hour
  FROM model_centres c JOIN det USING (model_id)
),
{FEATURE_ROWS.strip()},
dist AS (
  SELECT f.rid, cen.cluster,
         (f.total - cen.c_total) * (f.total - cen.c_total)
           + (f.hour - cen.c_hour) * (f.hour - cen.c_hour) AS d2
  FROM feat f CROSS JOIN cen
),
best AS (SELECT rid, min(d2) AS error FROM dist GROUP BY rid),
pick AS (
  SELECT d.rid, min(d.cluster) AS cluster
  FROM dist d JOIN best b ON d.rid = b.rid AND d.d2 = b.error GROUP BY d.rid
),
scored AS (
  SELECT f.*, p.cluster, b.error, b.error > (SELECT threshold FROM det) AS is_anomaly
  FROM feat f JOIN best b ON f.rid = b.rid JOIN pick p ON f.rid = p.rid
)"""

# Each cell's location, once.
UNIQUE_CELLS = "cells AS (SELECT square_id, min(lat) AS lat, min(lon) AS lon FROM grid_cells GROUP BY square_id)"


def nearest_centre_sql(features: str, key: str) -> str:
    """CTEs scoring the rows of CTE ``features`` (unique ``key``) with the latest detector.

    Ends with CTE ``scored``: the feature rows plus cluster, error, is_anomaly.
    """
    return f"""det AS ({LATEST_DETECTOR}),
cen AS (
  SELECT DISTINCT c.cluster, c.total AS c_total, c.hour AS c_hour
  FROM model_centres c JOIN det USING (model_id)
),
dist AS (
  SELECT f.{key} AS k, cen.cluster,
         (f.total - cen.c_total) * (f.total - cen.c_total)
           + (f.hour - cen.c_hour) * (f.hour - cen.c_hour) AS d2
  FROM {features} f CROSS JOIN cen
),
best AS (SELECT k, min(d2) AS error FROM dist GROUP BY k),
pick AS (SELECT d.k, min(d.cluster) AS cluster FROM dist d JOIN best b ON d.k = b.k AND d.d2 = b.error GROUP BY d.k),
scored AS (
  SELECT f.*, p.cluster, b.error, b.error > (SELECT threshold FROM det) AS is_anomaly
  FROM {features} f JOIN best b ON f.{key} = b.k JOIN pick p ON f.{key} = p.k
)"""
