"""Packing small files, stopped between any two steps, and removal of tenants. All rows are made up for the tests."""

import glob
from collections import Counter
from datetime import date

import pytest

from tenantflow.operators.purge import flagged_tenants, purge_tenants
from tenantflow.sources import compaction
from tenantflow.sources.compaction import compact, read_compacted

ROWS = "order_id long, notes string, tenant_id string, ingestion_date date"


class Stopped(Exception):
    pass


@pytest.fixture
def table(spark, tmp_path):
    rows = [(n % 50, " é\n" if n % 3 else None, ["007", "a:b+c d%", "7", None][n % 4], date(2026, 5, 1 + n % 3)) for n in range(400)]
    path = str(tmp_path / "silver")
    spark.createDataFrame(rows, ROWS).repartition(5).write.partitionBy("tenant_id", "ingestion_date").parquet(path)
    return path, Counter(rows)


def files_per_slice(path):
    return Counter(file.rsplit("/", 1)[0] for file in glob.glob(f"{path}/tenant_id=*/*/*.parquet"))


def rows_of(spark, path):
    return Counter(map(tuple, read_compacted(spark, path).select("order_id", "notes", "tenant_id", "ingestion_date").collect()))


def test_slices_end_in_one_file_with_the_same_rows(spark, table):
    path, rows = table
    assert min(files_per_slice(path).values()) > 1
    assert compact(spark, path) == 12
    assert set(files_per_slice(path).values()) == {1} and rows_of(spark, path) == rows
    assert compact(spark, path) == 0


def test_large_slices_keep_several_files(spark, table):
    path, rows = table
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or Spark joins parts as small as these
    try:
        assert compact(spark, path, target_bytes=1500) == 12
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 1 < max(files_per_slice(path).values()) < 5 and rows_of(spark, path) == rows


def test_packing_shuffles_rows_once(spark, table):
    path, _ = table
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table with many files
    try:
        scattered = compaction.scattered_slices(spark, path, 256 << 20).checkpoint()
        plan = compaction.packed_rows(spark.read.schema(ROWS).parquet(path), scattered)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("stop", [0, 1, 2, 3, 10, 23, 24])
def test_a_stop_between_any_two_steps_loses_and_doubles_nothing(spark, table, monkeypatch, stop):
    path, rows = table
    move, done = compaction._move, []

    def stopping(*args):
        if len(done) == stop:
            raise Stopped
        done.append(args)
        move(*args)

    monkeypatch.setattr(compaction, "MOVES", 1)
    monkeypatch.setattr(compaction, "_move", stopping)
    with pytest.raises(Stopped):
        compact(spark, path)
    monkeypatch.setattr(compaction, "_move", move)
    assert rows_of(spark, path) == rows
    assert set(files_per_slice(path).values()) == {1}


def test_a_stop_before_all_is_packed_leaves_the_table_alone(spark, table, monkeypatch):
    path, rows = table
    pack = compaction._pack

    def stopping(*args):
        pack(*args)
        raise Stopped

    monkeypatch.setattr(compaction, "_pack", stopping)
    with pytest.raises(Stopped):
        compact(spark, path)
    assert rows_of(spark, path) == rows and min(files_per_slice(path).values()) > 1


def test_purged_tables_hold_no_row_of_flagged_tenants(spark, tmp_path):
    registry = spark.createDataFrame([("007", True), ("7", False), ("gone", True), ("x", None)], "TenantId string, DeletionFlag boolean")
    rows = spark.createDataFrame([(1, "007"), (2, "007"), (3, "7"), (4, " 007"), (5, "stranger"), (6, None)], "n int, tenant_id string")
    tenants = flagged_tenants(registry)
    report = purge_tenants({"t": rows, "none": rows.limit(0)}, tenants, str(tmp_path / "a"))
    assert {tuple(r) for r in report.collect()} == {("007", "t", 2, 4), ("gone", "t", 0, 4), ("007", "none", 0, 0), ("gone", "none", 0, 0)}
    left = spark.read.schema(rows.schema).parquet(str(tmp_path / "a/t"))
    assert sorted(r.n for r in left.collect()) == [3, 4, 5, 6]
    again = purge_tenants({"t": left}, tenants, str(tmp_path / "b"))
    assert {tuple(r) for r in again.collect()} == {("007", "t", 0, 4), ("gone", "t", 0, 4)}
