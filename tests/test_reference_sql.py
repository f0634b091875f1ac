"""Each query with reference SQL returns what the SQL returns (DuckDB)."""

from __future__ import annotations

import os

import pytest

from cellwatch.plans import detection, intake, monitoring, records, streams
from tests.oracle import assert_same, duck

CASES = {
    "load_detector": (detection.load_detector, detection.DETECTOR_CENTRES_SQL),
    "save_detector": (detection.save_detector, detection.DETECTOR_CENTRES_SQL),
    "utc_hour": (records.utc_hour, records.UTC_HOURS_SQL),
    "fill_missing": (records.fill_missing, records.FILLED_RECORDS_SQL),
    "cdr_features": (records.cdr_features, records.FEATURES_SQL),
    "feature_vector": (records.feature_vector, records.FEATURE_PAIRS_SQL),
    "channel_activity": (records.channel_activity, records.CHANNEL_TOTALS_SQL),
    "clock_label": (records.clock_label, records.CLOCK_LABELS_SQL),
    "round_significant": (records.round_significant, records.ROUNDED_ACTIVITY_SQL),
    "preview": (records.preview, records.FIRST_RECORDS_SQL),
    "attach_location": (records.attach_location, records.LOCATED_RECORDS_SQL),
    "score_cdr_batch": (detection.score_cdr_batch, detection.SCORED_RECORDS_SQL),
    "assign_cluster": (detection.assign_cluster, detection.NEAREST_CLUSTER_SQL),
    "distance_score": (detection.distance_score, detection.NEAREST_DISTANCE_SQL),
    "flag_anomalies": (detection.flag_anomalies, detection.ANOMALY_FLAGS_SQL),
    "count_by_class": (detection.count_by_class, detection.VERDICT_COUNTS_SQL),
    "threshold_sweep": (detection.threshold_sweep, detection.THRESHOLD_SWEEP_SQL),
    "anomalies_by_day": (detection.anomalies_by_day, detection.ANOMALIES_PER_DAY_SQL),
    "anomalies_by_hour": (detection.anomalies_by_hour, detection.ANOMALIES_PER_HOUR_SQL),
    "anomalies_by_cell": (detection.anomalies_by_cell, detection.ANOMALIES_PER_CELL_SQL),
    "top_anomalies": (detection.top_anomalies, detection.TOP_ANOMALIES_SQL),
    "clustering_cost": (detection.clustering_cost, detection.COST_PER_DETECTOR_SQL),
    "compare_detectors": (detection.compare_detectors, detection.DETECTOR_COMPARISON_SQL),
    "max_threshold": (detection.max_threshold, detection.TRAINING_MAX_SCORE_SQL),
    "anomalies_by_country": (monitoring.anomalies_by_country, monitoring.ANOMALIES_PER_COUNTRY_SQL),
    "late_records_by_file": (monitoring.late_records_by_file, monitoring.LATE_RECORDS_SQL),
    "cell_hour_profile": (monitoring.cell_hour_profile, monitoring.CELL_HOURS_SQL),
    "cell_hour_deviation": (monitoring.cell_hour_deviation, monitoring.CELL_DEVIATIONS_SQL),
    "silent_cells": (monitoring.silent_cells, monitoring.SILENT_CELLS_SQL),
    "parse_cdr_lines": (intake.parse_cdr_lines, intake.RAW_FIELDS_SQL),
    "row_index": (intake.row_index, intake.MESSAGE_POSITIONS_SQL),
    "coerce_fields": (intake.coerce_fields, intake.ACCEPTED_LINES_SQL),
    "reject_cdr_lines": (intake.reject_cdr_lines, intake.REJECTED_LINES_SQL),
    "reject_summary": (intake.reject_summary, intake.REJECT_REASONS_SQL),
    "count_scored": (intake.count_scored, intake.MESSAGE_COUNTS_SQL),
    "stream_score_feed": (streams.stream_score_feed, streams.STREAM_SCORED_SQL),
    "score_feed_current_detector": (streams.score_feed_current_detector, streams.CURRENT_DETECTOR_SQL),
    "live_feed_end_to_end": (streams.live_feed_end_to_end, streams.FEED_FROM_RECORDS_SQL),
    "live_activity_by_cell": (streams.live_activity_by_cell, streams.LIVE_ACTIVITY_SQL),
    "stream_quarantine": (streams.stream_quarantine, streams.QUARANTINED_LINES_SQL),
    "consume_cdr_topic": (streams.consume_cdr_topic, streams.RECORD_TOPIC_SQL),
    "consume_results_topic": (streams.consume_results_topic, streams.RESULT_TOPIC_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001).collect()
    want = duck(sf001).execute(sql).fetchall()
    assert_same(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, name):
    # the odd tables repeat rows and keys and hold extra nulls
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    assert_same(job(spark, odd).collect(), duck(odd).execute(sql).fetchall())
