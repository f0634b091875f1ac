"""Distance-detector jobs over stored CDR rows.

Every job scores the rows of ``cdr_records`` against stored detectors.  The
detector defaults to the most recently trained one.  Scoring is a projection
over the scan; summaries are hash aggregations with map-side combining; the
location list is a size-checked broadcast.  Jobs over all detectors score each
row against every detector in the same pass instead of re-reading the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.functions.features import with_features
from cellwatch.functions.messages import encode_scored, geojson_point
from cellwatch.functions.time import utc_day
from cellwatch.operators.aggregates import verdict_summary
from cellwatch.operators.location import attach_location, locations_for_join
from cellwatch.operators.scoring import SAVED, score_records, summarise_each
from cellwatch.plans.oracle_sql import FEATURE_ROWS, LATEST_DETECTOR, SCORED_ROWS, UNIQUE_CELLS
from cellwatch.schema import CDR_FIELDS, CHANNELS
from cellwatch.session import run_folder
from cellwatch.sources import tables
from cellwatch.sources.cdr_files import day_file_name
from cellwatch.sources.detectors import Detector, DetectorCatalog, save_detector as write_detector

SCORED_COLUMNS = (*CDR_FIELDS, "source_file", "total", "hour", "cluster", "error", "is_anomaly")
DEFAULT_SWEEP = (10_000.0, 20_000.0, 50_000.0, 100_000.0, 200_000.0, 500_000.0)


def _scored(spark: SparkSession, data_dir: str, model_id: int | None, threshold=SAVED, store: str | None = None) -> DataFrame:
    detector = DetectorCatalog.open(spark, data_dir, store).fetch(model_id)
    return score_records(tables.cdr_records(spark, data_dir), detector, threshold)


def _summary(spark: SparkSession, data_dir: str, model_id: int | None, by: list, extra: Column) -> DataFrame:
    detector = DetectorCatalog.from_tables(spark, data_dir).fetch(model_id)
    scored = score_records(tables.cdr_records(spark, data_dir), detector)
    return verdict_summary(scored, by, [extra], judged=detector.threshold is not None)


# --- per-row scoring -------------------------------------------------------

SCORED_RECORDS_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT square_id, time_ms, country, sms_in, sms_out, call_in, call_out, internet, source_file,
       total, hour, cluster, error, is_anomaly
FROM scored"""


def score_cdr_batch(spark: SparkSession, data_dir: str, model_id: int | None = None, store: str | None = None) -> DataFrame:
    """Nearest centre, squared distance and verdict for every CDR row with a time,
    by a detector of the stored tables or of a detector ``store``."""
    return _scored(spark, data_dir, model_id, store=store).select(*SCORED_COLUMNS)


NEAREST_CLUSTER_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT square_id, time_ms, country, total, hour, cluster FROM scored"""


def assign_cluster(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Index of the nearest centre of a detector for every CDR row."""
    return _scored(spark, data_dir, model_id).select("square_id", "time_ms", "country", "total", "hour", "cluster")


NEAREST_DISTANCE_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT square_id, time_ms, country, total, hour, error FROM scored"""


def distance_score(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Squared Euclidean distance to the nearest centre for every CDR row."""
    return _scored(spark, data_dir, model_id).select("square_id", "time_ms", "country", "total", "hour", "error")


ANOMALY_FLAGS_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT square_id, time_ms, country, error, is_anomaly FROM scored"""


def flag_anomalies(
    spark: SparkSession, data_dir: str, model_id: int | None = None, threshold: float | None = None
) -> DataFrame:
    """Verdict error > threshold per row; ``threshold`` overrides the saved one."""
    thr = SAVED if threshold is None else float(threshold)
    return _scored(spark, data_dir, model_id, thr).select("square_id", "time_ms", "country", "error", "is_anomaly")


RESULT_MESSAGES_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT to_json(struct_pack(square_id, time_ms, country, sms_in, sms_out, call_in, call_out, internet,
                           cluster, error, is_anomaly))::VARCHAR AS value
FROM scored"""


def encode_results(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Scored rows as the result topic's JSON messages."""
    cols = ("square_id", "time_ms", "country", *CHANNELS, "cluster", "error", "is_anomaly")
    return _scored(spark, data_dir, model_id).select(encode_scored(cols).alias("value"))


# --- summaries of one detector --------------------------------------------

VERDICT_COUNTS_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT is_anomaly, count(*) AS rows FROM scored GROUP BY is_anomaly"""


def count_by_class(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Rows per verdict (true, false, or null without a threshold)."""
    return _scored(spark, data_dir, model_id).groupBy("is_anomaly").agg(F.count(F.lit(1)).alias("rows"))


def _sweep_sql(thresholds: Sequence[float]) -> str:
    values = ", ".join(f"({float(t)!r}::DOUBLE)" for t in dict.fromkeys(float(t) for t in thresholds))
    return f"""WITH {SCORED_ROWS.strip()},
cand(threshold) AS (VALUES {values})
SELECT c.threshold, (SELECT count(*) FROM scored) AS rows,
       (SELECT count(*) FROM scored s WHERE s.error > c.threshold) AS anomalies
FROM cand c"""


THRESHOLD_SWEEP_SQL = _sweep_sql(DEFAULT_SWEEP)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    model_id: int | None = None,
    thresholds: Sequence[float] = DEFAULT_SWEEP,
) -> DataFrame:
    """Rows a detector would flag at each candidate threshold, in one pass."""
    cands = list(dict.fromkeys(float(t) for t in thresholds))
    scored = _scored(spark, data_dir, model_id)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col("error") > F.lit(t)).alias(f"a{i}") for i, t in enumerate(cands)
    ]
    one = scored.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(t).alias("threshold"), F.col(f"a{i}").alias("anomalies")) for i, t in enumerate(cands)]
    )
    return one.select(F.col("rows"), F.explode(pairs).alias("_p")).select(
        F.col("_p.threshold").cast("double").alias("threshold"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("_p.anomalies").cast("bigint").alias("anomalies"),
    )


ANOMALIES_PER_DAY_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT DATE '1970-01-01' + CAST(floor(time_ms / 86400000) AS INTEGER) AS day, count(*) AS rows,
       CASE WHEN count(is_anomaly) > 0 THEN count(*) FILTER (WHERE is_anomaly) END AS anomalies,
       max(error) AS max_error
FROM scored GROUP BY 1"""


def anomalies_by_day(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Scored and anomalous rows per UTC day of the record's time."""
    return _summary(spark, data_dir, model_id, [utc_day("time_ms").alias("day")], F.max("error").alias("max_error"))


ANOMALIES_PER_HOUR_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT hour, count(*) AS rows,
       CASE WHEN count(is_anomaly) > 0 THEN count(*) FILTER (WHERE is_anomaly) END AS anomalies,
       avg(error) AS mean_error
FROM scored GROUP BY hour"""


def anomalies_by_hour(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Scored and anomalous rows and the mean score per UTC hour of day."""
    return _summary(spark, data_dir, model_id, ["hour"], F.avg("error").alias("mean_error"))


ANOMALIES_PER_CELL_SQL = f"""WITH {SCORED_ROWS.strip()}, {UNIQUE_CELLS},
per_cell AS (
  SELECT square_id, count(*) AS rows,
         CASE WHEN count(is_anomaly) > 0 THEN count(*) FILTER (WHERE is_anomaly) END AS anomalies,
         max(error) AS max_error
  FROM scored GROUP BY square_id
)
SELECT p.square_id, p.rows, p.anomalies, p.max_error, c.lat, c.lon
FROM per_cell p LEFT JOIN cells c ON p.square_id = c.square_id"""


def anomalies_by_cell(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Scored and anomalous rows per grid cell, with the cell's location."""
    per_cell = _summary(spark, data_dir, model_id, ["square_id"], F.max("error").alias("max_error"))
    return attach_location(per_cell, tables.grid_cells(spark, data_dir))


_TOP_ORDER = ("time_ms", "square_id", "country", "source_file", *CHANNELS)

TOP_ANOMALIES_SQL = f"""WITH {SCORED_ROWS.strip()}, {UNIQUE_CELLS},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY error DESC, {', '.join(_TOP_ORDER)}) AS rank FROM scored
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.square_id, r.time_ms, r.country, r.sms_in, r.sms_out, r.call_in,
       r.call_out, r.internet, r.source_file, r.total, r.hour, r.cluster, r.error, r.is_anomaly, c.lat, c.lon
FROM ranked r LEFT JOIN cells c ON r.square_id = c.square_id
WHERE r.rank <= 20"""


def top_anomalies(spark: SparkSession, data_dir: str, model_id: int | None = None, n: int = 20) -> DataFrame:
    """The n rows farthest from every centre, with their location.

    The ordering and limit plan as a per-task top-n followed by one merge of at
    most n rows per task; only those rows are ranked and located.
    """
    order = [F.col("error").desc(), *[F.col(c).asc() for c in _TOP_ORDER]]
    scored = _scored(spark, data_dir, model_id).select(*SCORED_COLUMNS)
    top = scored.orderBy(*order).limit(int(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    located = attach_location(ranked, tables.grid_cells(spark, data_dir))
    return located.select("rank", *SCORED_COLUMNS, "lat", "lon").orderBy("rank")


ANOMALY_FEATURES_SQL = f"""WITH {SCORED_ROWS.strip()}, {UNIQUE_CELLS}
SELECT s.square_id, s.time_ms, s.error,
       to_json(struct_pack(type := 'Feature',
               geometry := struct_pack(type := 'Point', coordinates := [c.lon, c.lat]),
               properties := struct_pack(square_id := s.square_id, time_ms := s.time_ms, error := s.error)))::VARCHAR
         AS feature
FROM scored s JOIN cells c ON s.square_id = c.square_id
WHERE s.is_anomaly"""


def anomaly_map_export(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Every flagged row whose cell has a location, as a GeoJSON point feature."""
    scored = _scored(spark, data_dir, model_id).where(F.col("is_anomaly"))
    loc = locations_for_join(tables.grid_cells(spark, data_dir))
    located = scored.join(loc, scored["square_id"] == loc["square_id"], "inner").select(
        scored["square_id"], scored["time_ms"], scored["error"], loc["lat"], loc["lon"]
    )
    feature = geojson_point("lon", "lat", [F.col("square_id"), F.col("time_ms"), F.col("error")])
    return located.select("square_id", "time_ms", "error", feature.alias("feature"))


# --- all detectors at once -------------------------------------------------


def _per_detector(
    spark: SparkSession, data_dir: str, summary: Callable[[Detector, Column], dict[str, Column]], training_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Per-detector summaries of every row's score, and the detector table.

    The records are read once, however many detectors there are.
    ``training_only`` reads only files that some detector was fitted on.
    """
    catalog = DetectorCatalog.from_tables(spark, data_dir)
    detectors = catalog.fetch_all() or [Detector()]  # a nameless one matches no row of the table
    records = tables.cdr_records(spark, data_dir)
    if training_only:
        records = records.where(F.col("source_file").isin(sorted({day_file_name(d.training_day) for d in detectors if d.training_day})))
    return summarise_each(with_features(records), detectors, summary), catalog.models


def _per_detector_sql(where: str, select: str) -> str:
    return f"""WITH {FEATURE_ROWS.strip()},
cen AS (SELECT DISTINCT model_id, cluster, total AS c_total, hour AS c_hour FROM model_centres),
dist AS (
  SELECT m.model_id, f.rid,
         min((f.total - c.c_total) * (f.total - c.c_total) + (f.hour - c.c_hour) * (f.hour - c.c_hour)) AS error,
         any_value(m.threshold) AS threshold
  FROM detector_models m JOIN feat f ON {where}
  LEFT JOIN cen c ON c.model_id = m.model_id
  GROUP BY m.model_id, f.rid
)
{select}"""


COST_PER_DETECTOR_SQL = _per_detector_sql(
    "TRUE",
    """SELECT m.model_id, COALESCE(count(d.rid), 0) AS rows, sum(d.error) AS cost
FROM detector_models m LEFT JOIN dist d ON d.model_id = m.model_id GROUP BY m.model_id""",
)


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored detector's cost: the sum of squared distances of all rows."""
    per, models = _per_detector(spark, data_dir, lambda _, error: {"rows": F.count(F.lit(1)), "cost": F.sum(error)})
    return (
        models.select("model_id")
        .join(per, "model_id", "left")
        .select("model_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "cost")
    )


DETECTOR_COMPARISON_SQL = _per_detector_sql(
    "TRUE",
    """, per AS (
  SELECT model_id, count(*) AS rows,
         CASE WHEN any_value(threshold) IS NOT NULL THEN count(*) FILTER (WHERE error > threshold) END AS anomalies,
         sum(error) AS cost, max(error) AS max_error
  FROM dist GROUP BY model_id
), ncen AS (SELECT model_id, count(*) AS centres FROM cen GROUP BY model_id)
SELECT m.model_id, COALESCE(n.centres, 0) AS centres, COALESCE(p.rows, 0) AS rows,
       CASE WHEN m.threshold IS NOT NULL THEN COALESCE(p.anomalies, 0) END AS anomalies, p.cost, p.max_error
FROM detector_models m LEFT JOIN per p ON p.model_id = m.model_id LEFT JOIN ncen n ON n.model_id = m.model_id""",
).replace("\n)\n, per AS", "\n), per AS", 1)


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres, rows, anomalies, cost and largest score of every detector."""

    def summary(detector: Detector, error: Column) -> dict[str, Column]:
        anomalies = F.lit(None).cast("bigint") if detector.threshold is None else F.count_if(error > F.lit(detector.threshold))
        return {"rows": F.count(F.lit(1)), "anomalies": anomalies, "cost": F.sum(error), "max_error": F.max(error)}

    per, models = _per_detector(spark, data_dir, summary)
    catalog = DetectorCatalog.from_tables(spark, data_dir)
    centres = catalog.centres.groupBy("model_id").agg(F.count(F.lit(1)).alias("centres"))
    return (
        models.select("model_id", "threshold")
        .join(F.broadcast(centres), "model_id", "left")
        .join(per, "model_id", "left")
        .select(
            "model_id",
            F.coalesce("centres", F.lit(0)).cast("bigint").alias("centres"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.when(F.col("threshold").isNotNull(), F.coalesce("anomalies", F.lit(0))).cast("bigint").alias("anomalies"),
            "cost",
            "max_error",
        )
    )


TRAINING_MAX_SCORE_SQL = _per_detector_sql(
    "f.source_file = 'cdr-activity-' || m.training_day || '.tsv'",
    """SELECT m.model_id, COALESCE(count(d.rid), 0) AS rows, max(d.error) AS max_error
FROM detector_models m LEFT JOIN dist d ON d.model_id = m.model_id GROUP BY m.model_id""",
)


def max_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest score among each detector's training-day rows."""

    def summary(detector: Detector, error: Column) -> dict[str, Column]:
        own = F.col("source_file") == F.lit(day_file_name(detector.training_day) if detector.training_day else None)
        return {"rows": F.count_if(own), "max_error": F.max(F.when(own, error))}

    per, models = _per_detector(spark, data_dir, summary, training_only=True)
    return (
        models.select("model_id")
        .join(per, "model_id", "left")
        .select("model_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "max_error")
    )


# --- the detector store ----------------------------------------------------

DETECTOR_CENTRES_SQL = f"""WITH det AS ({LATEST_DETECTOR})
SELECT DISTINCT c.cluster, c.total, c.hour, m.k, m.threshold
FROM model_centres c JOIN detector_models m ON c.model_id = m.model_id
WHERE m.model_id = (SELECT model_id FROM det)"""


def load_detector(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """A stored detector's centres with its k and saved threshold."""
    catalog = DetectorCatalog.from_tables(spark, data_dir)
    mid = catalog.resolve(model_id)
    return catalog.centre_table(mid)


def save_detector(
    spark: SparkSession, data_dir: str, model_id: int | None = None, store: str | None = None
) -> DataFrame:
    """Copy a stored detector into a detector store and load it back; a repeated
    model_id replaces its rows."""
    detector = DetectorCatalog.from_tables(spark, data_dir).fetch(model_id)
    target = store or run_folder(spark, "detector-store")
    write_detector(spark, target, detector)
    return DetectorCatalog.from_store(spark, target).centre_table(detector.model_id)
