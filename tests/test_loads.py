"""Whole loads on small hand-made drops: resuming, corrected drops, load events, unregistered tenants."""

import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tenantflow.plans import gold, silver
from tenantflow.sources.silver import read_silver

NOW = datetime(2026, 5, 29, 6, 0, tzinfo=timezone.utc)
DAYS = [date(2026, 5, d) for d in range(1, 11)]
DROPS = "order_id LONG, amount DOUBLE, tenant_id STRING, ingestion_date STRING"


def drops(spark, factor=1.0):
    return spark.createDataFrame([(d.day, d.day * factor, "007", f"{d:%Y%m%d}") for d in DAYS], DROPS)


def total(spark, path):
    return read_silver(spark, path).agg(F.count("*"), F.sum("amount")).first()


def test_backfill_resumes_a_job_and_a_new_job_reloads(spark):
    path = tempfile.mkdtemp() + "/silver"
    assert silver.backfill(spark, drops(spark), path, DAYS[:4], NOW, job="first") == DAYS[:4]
    assert silver.backfill(spark, drops(spark), path, DAYS, NOW, job="first") == DAYS[4:]
    assert silver.backfill(spark, drops(spark), path, DAYS, NOW, job="first") == []
    assert tuple(total(spark, path)) == (10, 55.0)
    assert silver.backfill(spark, drops(spark, 2.0), path, DAYS, NOW, job="corrected") == DAYS
    assert tuple(total(spark, path)) == (10, 110.0)


def test_unregistered_tenants_keep_their_products(spark, sf0001):
    registry = spark.read.parquet(f"{sf0001}/tenant_info.parquet").select(F.col("TenantId").alias("tenant_id"))
    before = gold.gold_products(spark, sf0001).join(registry, "tenant_id", "left_anti")
    after = gold.silver_to_gold_products(spark, sf0001).join(registry, "tenant_id", "left_anti")
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()


def test_loading_a_day_opens_no_file_of_other_days(spark, tmp_path):
    path, names = str(tmp_path / "silver"), {"table_name": "orders", "source": "orders", "now": NOW, "log_path": str(tmp_path / "log")}
    for number, day in enumerate(DAYS[:3]):
        drop = drops(spark).where(F.col("ingestion_date") == f"{day:%Y%m%d}")
        drop = drop.withColumn("discount", F.lit(0.1)) if number == 2 else drop
        slices = silver.load_table(spark, drop, path, run_id=str(number), **names)
        assert [tuple(row) for row in slices.collect()] == [("007", day, 1)]
        if number == 0:
            earlier = {file: file.read_bytes() for file in (tmp_path / "silver").glob("tenant_id=*/*/*.parquet")}
            for file in earlier:
                file.write_bytes(b"not Parquet")
                (file.parent / f".{file.name}.crc").unlink()
    for file, content in earlier.items():
        file.write_bytes(content)
    found = {row.ingestion_date: row.discount for row in read_silver(spark, path).collect()}
    assert found == {DAYS[0]: None, DAYS[1]: None, DAYS[2]: 0.1}
