"""Silver loads: day parsing, slice replacement, schema widening, CSV round trip."""

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tenantflow.functions.columns import parse_day
from tenantflow.operators.silver import to_silver
from tenantflow.plans.inputs import bronze_orders
from tenantflow.sources.silver import read_silver, silver_partition_overwrite, silver_schema_merge, write_slices

NOW = datetime(2026, 5, 29, 6, 0)


def test_blank_or_bad_day_raises(spark):
    for bad in ["", "   ", "2026-05-01", "20261301"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "d STRING").select(parse_day("d")).collect()


def test_repeats_kept_once_per_drop_only(spark):
    rows = [("t1", "20260501", 1), ("t1", "20260501", 1), ("t1", "20260502", 1), ("t2", "20260501", 1)]
    df = spark.createDataFrame(rows, "tenant_id STRING, ingestion_date STRING, v INT")
    assert to_silver(df).count() == 3


def test_rows_are_shuffled_once_before_repeats_are_dropped(spark):
    rows = [("t1", "20260501", 0.0), ("t1", "20260501", -0.0), ("t1", "20260501", 1.5), ("t1", "20260501", None), ("t1", "20260501", None)]
    silver = to_silver(spark.createDataFrame(rows, "tenant_id STRING, ingestion_date STRING, amount DOUBLE"))
    assert silver.count() == 3
    above, *below = silver._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "HashAggregate" in above and len(below) == 1 and "Aggregate" not in below[0]


def test_reload_replaces_only_its_slice(spark, sf0001):
    path = tempfile.mkdtemp() + "/silver"
    silver = to_silver(bronze_orders(spark, sf0001), NOW)
    write_slices(silver, path)
    write_slices(silver, path)
    assert read_silver(spark, path).count() == silver.count()
    one = silver.where((F.col("tenant_id") == "tenant7") & (F.col("ingestion_date") == F.lit(date(2026, 5, 10))))
    silver_partition_overwrite(one.limit(0), path, "tenant7", date(2026, 5, 10))
    assert read_silver(spark, path).count() == silver.count() - one.count()


def test_new_column_reads_null_in_older_slices(spark, sf0001):
    path = tempfile.mkdtemp() + "/silver"
    b = bronze_orders(spark, sf0001)
    write_slices(to_silver(b.where("ingestion_date < '20260515'").drop("discount"), NOW), path)
    late = to_silver(b.where("ingestion_date >= '20260515'"), NOW)
    write_slices(silver_schema_merge(spark, late, path), path)
    table = read_silver(spark, path)
    assert table.where("ingestion_date < DATE'2026-05-15' AND discount IS NOT NULL").count() == 0
    assert table.where("ingestion_date >= DATE'2026-05-15'").count() == late.count()
