"""Nearest-centre expressions for distance detectors.

A detector's centres are shipped to the executors as literals inside the
expressions: scoring is a projection with no join and no shuffle.

Up to :data:`FEW_CENTRES` centres are compared one by one.  More of them get an index.
Hours are whole numbers from 0 to 23.  Each hour's line of totals is cut into cells, finer
where totals are small, and each cell lists the few centres that can be nearest to a row in
it, mostly one.  A row computes its cell and compares only those, so its cost hardly depends
on how many centres there are.  Lists are drawn wide enough for any rounding: the result,
exact ties included (they go to the lowest cluster), is that of comparing all centres.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW_CENTRES = 24  # about as many as one projection can compare in code the JVM still compiles

HOURS = 24
CELLS = 1024  # for each hour, and one more for all greater totals
REACH = 2.0**31  # other totals, and hours that are no whole hour, are compared with all centres

NEAREST_TYPE = "struct<error:double,cluster:int>"
CENTRE_TYPE = "struct<c: int, t: double, h: double>"


def _double(x: float) -> str:
    """An exact double literal in SQL text."""
    return f"{float(x)!r}D"


def squared_distance_sql(total: str, hour: str, centre_total: float, centre_hour: float) -> str:
    """(total - c.total)^2 + (hour - c.hour)^2 as SQL text, written as products."""
    dt = f"({total} - {_double(centre_total)})"
    dh = f"(CAST({hour} AS DOUBLE) - {_double(centre_hour)})"
    return f"({dt} * {dt} + {dh} * {dh})"


def nearest_of(centres: Sequence[tuple[int, float, float]], total: str = "total", hour: str = "hour") -> Column:
    """``(error, cluster)`` of the nearest of a few ``(cluster, total, hour)`` centres.

    The expression is written as SQL text and parsed once, which keeps
    building it cheap however many centres there are.
    """
    if not centres:
        return F.lit(None).cast(NEAREST_TYPE)
    candidates = [
        f"named_struct('error', {squared_distance_sql(total, hour, ct, ch)}, 'cluster', {int(c)})"
        for c, ct, ch in centres
    ]
    if len(candidates) == 1:
        return F.expr(candidates[0])
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def cells_of_centres(centres: Sequence[tuple[int, float, float]]) -> tuple[float, list[list[int]]]:
    """Cells per square root of a total, and for each hour's cells the positions in
    ``centres`` that can be nearest.  The last list, of all centres, is for other rows."""
    totals, hours = np.array([c[1] for c in centres]), np.array([c[2] for c in centres])
    scale = CELLS / np.sqrt(2 * min(max(totals.max(), 1.0), REACH / 4))
    edges = np.append((np.arange(CELLS + 1) / scale) ** 2, REACH)
    ends = np.stack([edges[:-1] * (1 - 1e-9), edges[1:] * (1 + 1e-9)])  # more than the rounding of a cell's number
    lists: list[list[int]] = []
    for hour in range(HOURS):
        distance = (ends[:, :, None] - totals) ** 2 + (hour - hours) ** 2
        unsure = 2.0**-46 * distance
        possible = np.ones(distance.shape[1:], bool)
        for end in (0, 1):  # how far a centre lies behind another grows evenly with the total
            rival = distance[end].argmin(axis=1)[None, :, None]
            behind = distance - np.take_along_axis(distance, rival, axis=2) > unsure
            possible &= ~behind.all(axis=0)
        row, centre = np.nonzero(possible)
        lists += [part.tolist() for part in np.split(centre, np.searchsorted(row, np.arange(1, CELLS + 1)))]
    return float(scale), [*lists, list(range(len(centres)))]


def _listed(centres: Sequence[tuple[int, float, float]]) -> list[dict]:
    return [{"c": int(c), "t": float(t), "h": float(h)} for c, t, h in centres]


def near_centres(centres: Sequence[tuple[int, float, float]], t: str, h: str) -> Column:
    """The centres (c, t, h) that can be nearest to a row, as an array; t and h are SQL text."""
    centres = sorted(centres)
    if len(centres) <= FEW_CENTRES:
        return F.from_json(F.lit(json.dumps(_listed(centres))), f"array<{CENTRE_TYPE}>")
    scale, lists = cells_of_centres(centres)
    numbers: dict[tuple[int, ...], int] = {}  # many cells share a list
    cells = [numbers.setdefault(tuple(near), len(numbers)) for near in lists]
    # Spark folds both into literals.
    cell_table = F.from_json(F.lit(json.dumps(cells)), "array<int>")
    list_table = F.from_json(F.lit(json.dumps([_listed([centres[i] for i in near]) for near in numbers])), f"array<array<{CENTRE_TYPE}>>")
    usual = f"{t} >= 0 AND {t} < {_double(REACH)} AND {h} >= 0 AND {h} < {HOURS} AND {h} = floor({h})"
    cell = f"int({h}) * {CELLS + 1} + least(int(sqrt({t}) * {_double(scale)}), {CELLS})"
    return F.get(list_table, F.get(cell_table, F.expr(f"CASE WHEN {usual} THEN {cell} ELSE {len(lists) - 1} END")))


def _nearest_listed(near: str, t: str, h: str) -> Column:
    """(error, cluster) of the nearest centre in the array ``near``, null if it has none."""

    def candidate(c: str) -> str:
        dt, dh = f"({t} - {c}.t)", f"(CAST({h} AS DOUBLE) - {c}.h)"
        return f"named_struct('error', {dt} * {dt} + {dh} * {dh}, 'cluster', {c}.c)"

    return F.expr(f"CASE WHEN size({near}) = 1 THEN {candidate(f'{near}[0]')} ELSE array_min(transform({near}, c -> {candidate('c')})) END")


def with_nearest(
    df: DataFrame,
    centres: Sequence[tuple[int, float, float]],
    out: str = "_nearest",
    total: str = "total",
    hour: str = "hour",
) -> DataFrame:
    """Add struct column ``out`` = (error, cluster) of the nearest centre.

    ``error`` is the smallest squared distance; null when there are no centres.
    """
    t, h = f"`{total}`", f"`{hour}`"
    if len(centres) <= FEW_CENTRES:
        return df.withColumn(out, nearest_of(sorted(centres), t, h))
    near = df.withColumn(f"{out}_near", near_centres(centres, t, h))
    return near.withColumn(out, _nearest_listed(f"`{out}_near`", t, h)).drop(f"{out}_near")


def with_nearest_of(df: DataFrame, centres: Mapping[int, Sequence[tuple[int, float, float]]], choice: str, out: str = "_nearest") -> DataFrame:
    """Like :func:`with_nearest` for rows of several detectors: ``choice`` names the
    column with each row's detector, a key of ``centres``."""
    t, h = "`total`", "`hour`"
    near = F.lit(None).cast(f"array<{CENTRE_TYPE}>")
    for model_id, own in centres.items():
        near = F.when(F.col(choice) == F.lit(model_id), near_centres(own, t, h)).otherwise(near)
    return df.withColumn(f"{out}_near", near).withColumn(out, _nearest_listed(f"`{out}_near`", t, h)).drop(f"{out}_near")
