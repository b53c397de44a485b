"""CSV drops whose headers differ, loaded into one lasting Silver table."""

from datetime import date, datetime, timezone
from pathlib import Path

from tenantflow.plans.silver import csv_drops_to_silver

NOW = datetime(2026, 5, 29, 6, 0, tzinfo=timezone.utc)


def drop(root: Path, tenant: str, day: str, text: str) -> None:
    folder = root / f"tenant_id={tenant}" / f"ingestion_date={day}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "orders.csv").write_text(text, encoding="utf-8")


def load(spark, tmp_path, drops: str) -> dict:
    table = csv_drops_to_silver(spark, str(tmp_path / drops), str(tmp_path / "silver"), str(tmp_path / "log"), NOW)
    return {(r.tenant_id, r.ingestion_date.day, r.order_id): r for r in table.collect()}


def test_new_delivery_replaces_or_empties_its_slice(spark, tmp_path):
    for day in ("20260501", "20260502", "20260503"):
        drop(tmp_path / "first", "t", day, "order_id,amount\n1,1\n2,1\n")
    drop(tmp_path / "second", "t", "20260502", "amount,order_id,discount\n5,1,0.5\n")
    drop(tmp_path / "second", "t", "20260503", "order_id,amount\n")
    assert len(load(spark, tmp_path, "first")) == 6
    rows = load(spark, tmp_path, "second")
    assert set(rows) == {("t", 1, 1), ("t", 1, 2), ("t", 2, 1)}
    assert (rows["t", 2, 1].amount, rows["t", 2, 1].discount) == (5.0, 0.5)
    assert rows["t", 1, 1].ingestion_date == date(2026, 5, 1)
