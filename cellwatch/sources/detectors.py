"""Distance detectors: loading, fetching and saving.

A detector is a set of centres in feature space ``(total, hour)`` plus an
optional saved threshold.  Detectors live either in two tables (one row per
detector, one row per centre) or in a detector store written by
:func:`save_detector`: one Parquet table partitioned by ``model_id`` with a row
per centre that also carries the detector's settings.  A save writes detector
and centres in one step and replaces the partition of a repeated model_id.

A detector's centres are few (at most k), so :meth:`DetectorCatalog.fetch`
brings them to the driver once, and scoring ships them to the executors inside the scoring expression.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.sources import tables

MODEL_COLUMNS = ("model_id", "trained_at", "training_day", "k", "max_iter", "threshold")
CENTRE_COLUMNS = ("model_id", "cluster", "total", "hour")

STORE_SCHEMA = T.StructType(
    [
        T.StructField("trained_at", T.TimestampType(), True),
        T.StructField("training_day", T.StringType(), True),
        T.StructField("k", T.IntegerType(), True),
        T.StructField("max_iter", T.IntegerType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("cluster", T.IntegerType(), True),
        T.StructField("total", T.DoubleType(), True),
        T.StructField("hour", T.DoubleType(), True),
        T.StructField("model_id", T.LongType(), True),
    ]
)


@dataclass(frozen=True)
class Detector:
    """A distance detector held on the driver."""

    model_id: int | None = None
    centres: tuple[tuple[int, float, float], ...] = ()
    threshold: float | None = None
    k: int | None = None
    max_iter: int | None = None
    training_day: str | None = None
    trained_at: _dt.datetime | None = field(default=None, compare=False)

    @staticmethod
    def from_points(points: Sequence[Sequence[float]], threshold: float | None, **settings) -> "Detector":
        """A detector whose centres are numbered 0.. in the given order."""
        centres = tuple((i, float(p[0]), float(p[1])) for i, p in enumerate(points))
        return Detector(centres=centres, threshold=threshold, **settings)


@dataclass
class DetectorCatalog:
    """Detector settings and centres as two DataFrames."""

    models: DataFrame
    centres: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "DetectorCatalog":
        models = tables.detector_models(spark, data_dir).select(*MODEL_COLUMNS)
        centres = tables.model_centres(spark, data_dir).select(*CENTRE_COLUMNS)
        return cls(models, centres.dropDuplicates(["model_id", "cluster"]))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, store: str | None = None) -> "DetectorCatalog":
        """The detectors of ``store``, or without one those of the stored tables."""
        return cls.from_store(spark, store) if store else cls.from_tables(spark, data_dir)

    @classmethod
    def from_store(cls, spark: SparkSession, store: str) -> "DetectorCatalog":
        rows = spark.read.schema(STORE_SCHEMA).parquet(store)
        models = rows.select(*MODEL_COLUMNS).dropDuplicates(["model_id"])
        centres = rows.where(F.col("cluster").isNotNull()).select(*CENTRE_COLUMNS)
        return cls(models, centres)

    def latest_model_id(self) -> int | None:
        """The most recently trained detector (largest model_id on a tie)."""
        row = (
            self.models.orderBy(F.col("trained_at").desc_nulls_last(), F.col("model_id").desc())
            .select("model_id")
            .first()
        )
        return None if row is None else int(row[0])

    def resolve(self, model_id: int | None) -> int | None:
        return self.latest_model_id() if model_id is None else int(model_id)

    def centre_table(self, model_id: int) -> DataFrame:
        """One row per stored centre with the detector's k and threshold."""
        settings = self.models.where(F.col("model_id") == F.lit(model_id)).select("model_id", "k", "threshold")
        centres = self.centres.where(F.col("model_id") == F.lit(model_id))
        return (
            centres.join(settings, "model_id", "inner")
            .select(
                F.col("cluster").cast("int"),
                F.col("total").cast("double"),
                F.col("hour").cast("double"),
                F.col("k").cast("int"),
                F.col("threshold").cast("double"),
            )
        )

    def fetch(self, model_id: int | None = None) -> Detector:
        """Bring one detector to the driver; ``None`` means the latest one."""
        mid = self.resolve(model_id)
        if mid is None:
            raise ValueError("no detector is stored")
        settings = self.models.where(F.col("model_id") == F.lit(mid)).first()
        if settings is None:
            raise KeyError(f"unknown detector {mid}")
        rows = (
            self.centres.where(F.col("model_id") == F.lit(mid))
            .select("cluster", "total", "hour")
            .collect()
        )
        centres = tuple(sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows))
        return _detector(settings, centres)

    def in_force(self, first: int | None, last: int | None) -> list[tuple[int, int]]:
        """(trained_at, model_id) of the detectors that were the newest at some time from
        ``first`` to ``last``, newest first; times are microseconds since 1970.

        Detectors without centres don't count; of equal times the largest id does."""
        if last is None:
            return []
        at = F.unix_micros(F.col("trained_at").cast("timestamp"))
        trained = self.models.join(self.centres.select("model_id").distinct(), "model_id", "left_semi")
        known = trained.select(at.alias("at"), "model_id").where(F.col("at") <= F.lit(last)).orderBy(F.desc("at"), F.desc("model_id"))
        newest: list[tuple[int, int]] = []
        for row in known.toLocalIterator():  # ends at the first detector older than all messages
            if not newest or row["at"] < newest[-1][0]:
                newest.append((row["at"], row["model_id"]))
            if row["at"] <= first:
                break
        return newest

    def only(self, model_ids: Sequence[int]) -> "DetectorCatalog":
        chosen = F.col("model_id").isin(list(model_ids))
        return DetectorCatalog(self.models.where(chosen), self.centres.where(chosen))

    def fetch_all(self) -> list[Detector]:
        """Every detector with its centres (k rows each)."""
        grouped: dict[int, list[tuple[int, float, float]]] = {}
        for r in self.centres.select("model_id", "cluster", "total", "hour").collect():
            grouped.setdefault(int(r[0]), []).append((int(r[1]), float(r[2]), float(r[3])))
        out = []
        for settings in self.models.orderBy("model_id").collect():
            centres = tuple(sorted(grouped.get(int(settings["model_id"]), [])))
            out.append(_detector(settings, centres))
        return out


def _detector(settings, centres) -> Detector:
    return Detector(
        model_id=int(settings["model_id"]),
        centres=centres,
        threshold=None if settings["threshold"] is None else float(settings["threshold"]),
        k=settings["k"],
        max_iter=settings["max_iter"],
        training_day=settings["training_day"],
        trained_at=settings["trained_at"],
    )


def save_detector(spark: SparkSession, store: str, detector: Detector) -> None:
    """Write a detector and its centres to ``store`` in one step.

    The store is partitioned by model_id and written with dynamic partition
    overwrite, so saving a model_id again replaces its rows.
    """
    if detector.model_id is None:
        raise ValueError("a stored detector needs a model_id")
    settings = (
        detector.trained_at or _dt.datetime.now(_dt.timezone.utc),
        detector.training_day,
        detector.k,
        detector.max_iter,
        detector.threshold,
    )
    rows = [(*settings, int(c), float(t), float(h), int(detector.model_id)) for c, t, h in detector.centres]
    if not rows:
        rows = [(*settings, None, None, None, int(detector.model_id))]
    df = spark.createDataFrame(rows, STORE_SCHEMA).coalesce(1)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id")
        .parquet(store)
    )
