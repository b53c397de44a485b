"""Registry upsert, ranking and event parsing on rows built here (ids and bodies are made up)."""

from datetime import date, datetime

from tenantflow.operators import registry as r
from tenantflow.operators.telemetry import events_from_blobs, log_event_enrich
from tenantflow.schemas import TENANT_INFO

D1, D2 = date(2026, 5, 6), date(2026, 5, 7)


def test_upsert_keeps_creation_date_and_overwrites_nulls(spark):
    reg = spark.createDataFrame([
        ("t1", "One", "c", "conn", "ws1", "ws_t1", "wh1", "cs", "dw_t1", "me", True, False, D1, D1),
        ("t4", "Four", "c", "conn", "ws4", "ws_t4", "wh4", "cs", "dw_t4", "me", False, True, D1, D1),
    ], TENANT_INFO)
    req = spark.createDataFrame([
        ("r1", "t4", "Four again", "c2", None, "cs2", "you", datetime(2026, 5, 7, 1)),
        ("r2", "t5", "Five", "c5", "conn5", "cs5", "you", datetime(2026, 5, 7, 1)),
        ("r3", "t5", "Five later", "c5", "conn5", "cs5", "you", datetime(2026, 5, 7, 2)),
    ], "request_id STRING, TenantId STRING, TenantName STRING, CapacityId STRING, ConnectionId STRING, "
       "ConnectionString STRING, CreatedBy STRING, requested_at TIMESTAMP")
    out = {row.TenantId: row for row in r.tenant_upsert(reg, req, D2).collect()}
    assert out["t1"].TenantName == "One" and out["t1"].LastUpdate == D1
    assert out["t4"].DateCreated == D1 and out["t4"].IsActive and out["t4"].ConnectionId is None
    assert out["t4"].WorkspaceId == "ws4"
    assert out["t5"].DateCreated == D2 and out["t5"].TenantName == "Five later" and out["t5"].WorkspaceId is None


def test_rank_is_global_order(spark):
    df = spark.createDataFrame([(f"t{i:03d}",) for i in range(50, 0, -1)], "TenantId STRING")
    ranked = r.ordered_rank(df, "TenantId", partitions=4).orderBy("rank").collect()
    assert [x.rank for x in ranked] == list(range(1, 51))
    assert [x.TenantId for x in ranked] == sorted(x.TenantId for x in ranked)


def test_event_parsing(spark):
    blobs = spark.createDataFrame([
        ("2026/05/01/e1.json", datetime(2026, 5, 1, 1), '{"event_id": "e1", "status": "SUCCESS", "duration_seconds": 1.5, "event_time": "2026-05-01T00:59:00"}'),
        ("2026/05/01/e1.json", datetime(2026, 5, 1, 1), '{"event_id": "e1", "status": "SUCCESS", "duration_seconds": 1.5, "event_time": "2026-05-01T00:59:00"}'),
        ("2026/05/01/e2.json", datetime(2026, 5, 1, 2), '{"event_id": "e2", "duration_seconds": "2.5", "extra": 1}'),
        ("2026/05/01/e3.json", datetime(2026, 5, 1, 3), '{"event_id": "e3", "dur'),
    ], "blob_name STRING, written_at TIMESTAMP, body STRING")
    ev = {e.event_id: e for e in events_from_blobs(blobs).collect()}
    assert set(ev) == {"e1", "e2"}
    assert ev["e1"].duration_seconds == 1.5 and ev["e2"].duration_seconds is None
    assert ev["e1"].event_time == datetime(2026, 5, 1, 0, 59)
    enriched = log_event_enrich(blobs).collect()
    assert [x.ok for x in enriched].count(False) == 1
