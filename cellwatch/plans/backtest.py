"""Does refitting the distance detector every day pay?"""

from __future__ import annotations

import datetime as _dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.features import with_features
from cellwatch.operators.kmeans import Fit, fit_detector
from cellwatch.operators.scoring import score_by_choice
from cellwatch.session import run_folder
from cellwatch.sources import tables
from cellwatch.sources.detectors import save_detector

FITS_AT_ONCE = 4
DETECTORS_A_SCAN = 32  # more daily files are scored in further scans, each of its own files


def daily_refit_backtest(
    spark: SparkSession, data_dir: str, seed: int = 42, k: int = 100, max_iter: int = 100, store: str | None = None
) -> DataFrame:
    """Fit a detector on every daily file but the last and count the next file's anomalies.

    The detectors are kept in ``store`` (default: a new one), so any of them can score
    later.  All tested files are scored in one scan, each row by the detector of the
    file before its own.  Rows without a time take no part.
    """
    rows = with_features(tables.cdr_records(spark, data_dir)).select("source_file", "total", "hour")
    files = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).orderBy("source_file").collect()  # one row a day
    first_id, store = time.time_ns() // 1000, store or run_folder(spark, "detector-store")

    def fit(number: int) -> Fit:
        file = files[number]["source_file"]
        day = file.removeprefix("cdr-activity-").removesuffix(".tsv")
        points = rows.where(F.col("source_file") == F.lit(file)).select("total", "hour")
        return fit_detector(points, k, max_iter, seed, model_id=first_id + number, training_day=day, trained_at=_dt.datetime.now(_dt.timezone.utc))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fits = list(pool.map(fit, range(len(files) - 1)))
    for done in fits:
        save_detector(spark, store, done.detector)

    schema = "training_file string, tested_file string, training_rows bigint, tested_rows bigint, centres int, cost double, threshold double, model_id bigint"
    steps = [
        (a["source_file"], b["source_file"], a["n"], b["n"], len(f.detector.centres), f.cost, f.threshold, f.detector.model_id)
        for a, b, f in zip(files, files[1:], fits)
    ]
    plan = spark.createDataFrame(steps, schema)
    found = spark.createDataFrame([], "model_id bigint, anomalies bigint")
    for start in range(0, len(fits), DETECTORS_A_SCAN):
        part = steps[start : start + DETECTORS_A_SCAN]
        tested = rows.where(F.col("source_file").isin([step[1] for step in part]))
        chosen = tested.join(F.broadcast(plan.select(F.col("tested_file").alias("source_file"), "model_id")), "source_file")
        scored = score_by_choice(chosen, [f.detector for f in fits[start : start + DETECTORS_A_SCAN]])
        found = found.union(scored.groupBy("model_id").agg(F.count_if("is_anomaly").alias("anomalies")))
    return plan.join(found, "model_id").drop("model_id")
