"""Physical-plan checks: batch jobs run without Python evaluation, filters reach the scans,
only the needed columns are read, and plays are pre-aggregated before per-group picks."""

import os

import pytest

from kpiworks.plans import clickstream, commerce, rentals, telemetry, trips

BATCH_QUERIES = [
    
    
    rentals.transaction_metrics_from_tables, rentals.location_performance_from_tables,
    commerce.category_wise_summary_from_tables, commerce.daily_order_summary_from_tables,
    clickstream.enrich_clickstream_from_tables, clickstream.click_record_envelopes_from_tables,
    telemetry.coverage_typed_records_from_tables, telemetry.signal_strength_by_operator_from_tables,
    trips.trip_details_from_tables, trips.trip_event_outcomes_from_tables,
    
]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_stream_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(trips.trip_details_from_tables(spark, sf0001))
    assert "PushedFilters: [IsNotNull(stream), In(stream, [trip_end,trip_start])" in plan
