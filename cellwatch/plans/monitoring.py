"""Jobs that watch records and detectors over time: late arrival, drift after
training, the usual activity of each cell and hour, and cells that fall silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.functions.features import with_features
from cellwatch.functions.time import MS_PER_HOUR, hour_start, utc_day
from cellwatch.operators.aggregates import verdict_summary
from cellwatch.operators.incidents import join_incidents
from cellwatch.operators.scoring import score_records, summarise_each
from cellwatch.plans.oracle_sql import FEATURE_ROWS, SCORED_ROWS
from cellwatch.sources import tables
from cellwatch.sources.detectors import Detector, DetectorCatalog

ANOMALIES_PER_COUNTRY_SQL = f"""WITH {SCORED_ROWS.strip()}
SELECT COALESCE(country, 0) AS country, count(*) AS rows,
       CASE WHEN count(is_anomaly) > 0 THEN count(*) FILTER (WHERE is_anomaly) END AS anomalies
FROM scored GROUP BY 1"""


def anomalies_by_country(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Scored and anomalous rows per country of the other party (0: unknown)."""
    detector = DetectorCatalog.from_tables(spark, data_dir).fetch(model_id)
    scored = score_records(tables.cdr_records(spark, data_dir), detector)
    country = F.coalesce("country", F.lit(0)).alias("country")
    return verdict_summary(scored, [country], judged=detector.threshold is not None)


LATE_RECORDS_SQL = r"""WITH days AS (
  SELECT source_file, TRY_CAST(regexp_extract(source_file, '^cdr-activity-([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv$', 1) AS DATE) AS file_day,
         DATE '1970-01-01' + CAST(floor(time_ms / 86400000) AS INTEGER) AS day
  FROM cdr_records WHERE time_ms IS NOT NULL
)
SELECT source_file, file_day - day AS days_late, count(*) AS rows FROM days WHERE file_day > day GROUP BY 1, 2"""


def late_records_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose slot lies before their file's day, per file and days of delay."""
    rows = tables.cdr_records(spark, data_dir).where("time_ms is not null")
    file_day = F.regexp_extract("source_file", r"\Acdr-activity-([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv\z", 1).try_cast("date")
    late = rows.select("source_file", F.datediff(file_day, utc_day("time_ms")).alias("days_late")).where("days_late >= 1")
    return late.groupBy("source_file", "days_late").agg(F.count(F.lit(1)).alias("rows"))


def detector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector and later day, the share of rows above its threshold.

    All detectors are scored in one pass over the records."""
    detectors = DetectorCatalog.from_tables(spark, data_dir).fetch_all() or [Detector()]
    day = utc_day("time_ms").alias("day")
    days = {d.model_id: d.training_day for d in detectors}

    def summary(detector: Detector, error: Column) -> dict[str, Column]:
        anomalies = F.lit(None) if detector.threshold is None else F.count_if(error > F.lit(detector.threshold))
        return {"rows": F.count(F.lit(1)), "anomalies": anomalies.cast("bigint")}

    per = summarise_each(with_features(tables.cdr_records(spark, data_dir)), detectors, summary, by=[day])
    trained = spark.createDataFrame(list(days.items()), "id bigint, trained string")  # one row for each detector
    trained = trained.where(F.col("trained").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")).withColumn("trained", F.col("trained").try_cast("date"))
    later = per.join(F.broadcast(trained), (F.col("model_id") == F.col("id")) & (F.col("day") > F.col("trained")))
    return later.select("model_id", "day", "rows", "anomalies", (F.col("anomalies") / F.col("rows")).alias("share"))


CELL_HOURS_SQL = f"""WITH {FEATURE_ROWS.strip()},
days AS (
  SELECT COALESCE(square_id, 0) AS square_id, hour, floor(time_ms / 86400000) AS day, avg(total) AS value FROM feat GROUP BY 1, 2, 3
)
SELECT square_id, hour, count(*) AS days, avg(value) AS mean_total, stddev_samp(value) AS spread FROM days GROUP BY 1, 2"""


def _cell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total activity of each cell, day and UTC hour."""
    rows = with_features(tables.cdr_records(spark, data_dir))
    cell = F.coalesce("square_id", F.lit(0)).alias("square_id")
    return rows.groupBy(cell, "hour", utc_day("time_ms").alias("day")).agg(F.avg("total").alias("value"))


def cell_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total activity of each cell and UTC hour, and its spread over days.

    Each day weighs the same, so a new record can be compared with the mean."""
    days = _cell_hours(spark, data_dir)
    spread = F.when(F.count("value") > 1, F.stddev_samp("value")).alias("spread")
    return days.groupBy("square_id", "hour").agg(F.count("value").alias("days"), F.avg("value").alias("mean_total"), spread)


CELL_DEVIATIONS_SQL = f"""WITH {FEATURE_ROWS.strip()},
days AS (
  SELECT square_id, DATE '1970-01-01' + CAST(floor(time_ms / 86400000) AS INTEGER) AS day, hour, avg(total) AS value
  FROM feat GROUP BY 1, 2, 3
),
known AS (
  SELECT a.square_id, a.day, a.hour, a.value, count(b.value) AS earlier_days, avg(b.value) AS expected,
         CASE WHEN count(b.value) > 1 THEN stddev_samp(b.value) END AS spread
  FROM days a LEFT JOIN days b ON a.square_id = b.square_id AND a.hour = b.hour AND b.day < a.day GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN spread > 1e-9 * abs(expected) THEN (value - expected) / spread END AS deviation FROM known"""


def cell_hour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of each cell, day and UTC hour against the same hour on the cell's earlier days.

    ``deviation`` counts standard deviations from the earlier mean; it is null while
    fewer than two earlier days are known or if they don't differ."""
    earlier = Window.partitionBy("square_id", "hour").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = _cell_hours(spark, data_dir).select(
        "square_id",
        "day",
        "hour",
        "value",
        F.count("value").over(earlier).alias("earlier_days"),
        F.avg("value").over(earlier).alias("expected"),
        F.stddev_samp("value").over(earlier).alias("spread"),
    )
    spread = F.when(F.col("earlier_days") > 1, F.col("spread"))
    differs = spread > F.abs("expected") * 1e-9
    return known.withColumn("spread", spread).withColumn("deviation", F.when(differs, (F.col("value") - F.col("expected")) / F.col("spread")))


SILENT_CELLS_SQL = """WITH heard AS (SELECT DISTINCT square_id, CAST(floor(time_ms / 3600000) AS BIGINT) AS h FROM cdr_records WHERE time_ms IS NOT NULL),
span AS (SELECT min(h) AS lo, max(h) AS hi FROM heard),
cells AS (SELECT square_id FROM grid_cells WHERE square_id IS NOT NULL UNION SELECT square_id FROM heard WHERE square_id IS NOT NULL),
silent AS (
  SELECT c.square_id, t.h FROM cells c CROSS JOIN (SELECT unnest(range(lo, hi + 1)) AS h FROM span) t
  ANTI JOIN heard USING (square_id, h)
),
runs AS (SELECT *, h - row_number() OVER (PARTITION BY square_id ORDER BY h) AS run FROM silent)
SELECT square_id, min(h) * 3600000 AS from_ms, count(*) AS hours, max(h) = (SELECT hi FROM span) AS ongoing
FROM runs GROUP BY square_id, run HAVING count(*) >= 24"""


def silent_cells(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` full UTC hours in which a cell sent no record.

    The hours of all records span the period; known cells that never sent one are silent
    throughout.  ``ongoing`` marks runs that last to the period's end."""
    timed = tables.cdr_records(spark, data_dir).where("time_ms is not null").select("square_id", hour_start("time_ms").alias("hour_ms"))
    first, last = timed.agg(F.min("hour_ms"), F.max("hour_ms")).first()
    heard = timed.where("square_id is not null").distinct()
    cells = tables.grid_cells(spark, data_dir).where("square_id is not null").select("square_id").union(heard.select("square_id")).distinct()
    # every cell counts as heard just before and just after the period, so each silence lies between two hours
    edges = F.array(F.lit(first).cast("bigint") - MS_PER_HOUR, F.lit(last).cast("bigint") + MS_PER_HOUR)
    known = heard.union(cells.select("square_id", F.explode(edges).alias("hour_ms")).where("hour_ms is not null"))
    next_ms = F.lead("hour_ms").over(Window.partitionBy("square_id").orderBy("hour_ms"))
    runs = known.withColumn("next_ms", next_ms).select(
        "square_id",
        (F.col("hour_ms") + MS_PER_HOUR).alias("from_ms"),
        ((F.col("next_ms") - F.col("hour_ms")) / MS_PER_HOUR - 1).cast("bigint").alias("hours"),
        (F.col("next_ms") > F.lit(last)).alias("ongoing"),
    )
    return runs.where(F.col("hours") >= max(int(min_hours), 1))


def anomaly_incidents(spark: SparkSession, data_dir: str, model_id: int | None = None, gap_hours: float = 6) -> DataFrame:
    """A detector's anomalous records joined into incidents: see ``operators.incidents``."""
    detector = DetectorCatalog.from_tables(spark, data_dir).fetch(model_id)
    located = tables.cdr_records(spark, data_dir).where("square_id is not null")
    anomalies = score_records(located, detector).where("is_anomaly").select("square_id", "time_ms", "error")
    return join_incidents(anomalies, int(gap_hours * MS_PER_HOUR))
