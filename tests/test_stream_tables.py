"""Stream-maintained tables equal the SQL statements of the same jobs."""

from __future__ import annotations

import pytest

from frames import assert_same_rows
from ovenline.plans import sql_statements, streams
from test_sql_statements import duck_result

STREAMED = {
    "order_ingest": streams.order_ingest_stream,
    "order_quarantine": streams.order_quarantine_stream,
    "order_items_enrich": streams.order_items_enrich_stream,
    "orders_enriched_upsert": streams.orders_enriched_upsert_stream,
    "hopping_window_metrics": streams.hopping_window_metrics_stream,
    "delivery_status_upsert": streams.delivery_status_upsert_stream,
    "apply_retention": streams.apply_retention_stream,
}


@pytest.mark.parametrize("name", sorted(STREAMED))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stream_table_matches_sql(spark, request, folder, name):
    assert name in sql_statements.statements()
    data_dir = request.getfixturevalue(folder)
    expected = duck_result(data_dir, name)
    actual = STREAMED[name](spark, data_dir).select(*expected.columns).toPandas()
    assert_same_rows(actual, expected)


def test_retention_keeps_only_overlapping_partitions(spark, sf001, scratch):
    from pathlib import Path

    root = f"{scratch}/retention-parts"
    streams.apply_retention_stream(spark, sf001, root=root).count()
    parts = sorted(p.name for p in Path(root, "orders_retained").iterdir() if p.name.startswith("dt="))
    assert parts and set(parts) <= {"dt=2026-05-04", "dt=2026-05-05"}
