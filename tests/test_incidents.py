"""Incidents against linking every pair of records, and silences at the period's edges."""

from __future__ import annotations

import random

from cellwatch.operators.incidents import join_incidents
from cellwatch.plans.monitoring import silent_cells

HOUR = 3_600_000


def linked(a, b, gap):
    (cell, at, _), (other, then, _) = a, b
    if abs(at - then) > gap:
        return False
    if cell == other:
        return True
    rows, columns = abs((cell - 1) // 100 - (other - 1) // 100), abs((cell - 1) % 100 - (other - 1) % 100)
    return min(cell, other) >= 1 and max(rows, columns) <= 1


def brute_force(records, gap):
    left, found = list(records), []
    while left:
        group = [left.pop()]
        for record in group:
            near = [r for r in left if linked(record, r, gap)]
            group += near
            left = [r for r in left if not linked(record, r, gap)]
        start = min(t for _, t, _ in group)
        found.append((min(c for c, t, _ in group if t == start), start, max(t for _, t, _ in group), len({c for c, _, _ in group}), len(group), max(e for *_, e in group)))
    return sorted(found)


def test_incidents_equal_all_pairs(spark):
    draw = random.Random(5)
    cells = [-1, 0, 1, 2, 99, 100, 101, 102, 199, 200, 201, 202, 301, 2**31 - 1]
    for gap in (0, 2 * HOUR, 40 * HOUR):
        # whole half-hours, so that many pairs lie exactly at the gap; some rows repeat
        records = [(draw.choice(cells), draw.randrange(-100, 700) * HOUR // 2, float(draw.randrange(9))) for _ in range(150)]
        records += records[:10] + [(1, 90 * HOUR, 1.0)] * 50
        df = spark.createDataFrame(records + [(None, 5, 1.0)], "square_id int, time_ms bigint, error double")
        assert sorted(map(tuple, join_incidents(df, gap).collect())) == brute_force(records, gap)


def test_no_anomalies_give_no_incidents(spark):
    assert join_incidents(spark.createDataFrame([], "square_id int, time_ms bigint, error double"), HOUR).count() == 0


def test_silences_reach_from_edge_to_edge(spark, tmp_path):
    rows = [(1, 30 * HOUR + 5), (1, 30 * HOUR + 5), (1, 33 * HOUR), (None, 28 * HOUR), (2, None), (3, 35 * HOUR - 1)]
    spark.createDataFrame(rows, "square_id int, time_ms bigint").write.parquet(f"{tmp_path}/cdr_records.parquet")
    spark.createDataFrame([(1, 0.0, 0.0), (4, 0.0, 0.0), (4, 0.0, 0.0)], "square_id int, lat double, lon double").write.parquet(f"{tmp_path}/grid_cells.parquet")
    got = sorted((r[0], r[1] // HOUR, r[2], r[3]) for r in silent_cells(spark, str(tmp_path), 2).collect())
    assert got == [(1, 28, 2, False), (1, 31, 2, False), (3, 28, 6, False), (4, 28, 7, True)]
