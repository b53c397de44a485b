"""The file streams neither lose nor double what arrives; all rows here are made up for the tests."""

from datetime import datetime

from tenantflow.schemas import BRONZE_ORDERS
from tenantflow.streaming import logs, orders


def land(spark, path, delivery, amounts):
    rows = [(i, 1, "O", amount, "EUR", datetime(2026, 5, 1), "1", "web", None, "", "t1", "20260501")
            for i, amount in enumerate(amounts)]
    df = spark.createDataFrame(rows, BRONZE_ORDERS).selectExpr("*", f"'{delivery}' AS delivery")
    df.repartition(3, "order_id").write.mode("append").partitionBy("delivery", "ingestion_date", "tenant_id").parquet(path)


def test_a_drop_of_several_files_survives_small_batches_and_a_correction(spark, tmp_path):
    source, silver, state = (str(tmp_path / name) for name in ("source", "silver", "state"))
    land(spark, source, "1", [10.0] * 13)
    orders.load_orders_stream(spark, source, silver, state, files_per_batch=1)
    assert orders.read_streamed_silver(spark, silver).count() == 13
    land(spark, source, "2", [20.0] * 13)
    land(spark, source, "3", [30.0] * 12)
    orders.load_orders_stream(spark, source, silver, state)
    assert [row.amount for row in orders.read_streamed_silver(spark, silver).collect()] == [30.0] * 12


def test_a_batch_opens_only_files_of_the_slices_it_touches(spark, tmp_path, monkeypatch):
    source, silver, state = (str(tmp_path / name) for name in ("source", "silver", "state"))
    opened, read = [], orders.read_drops
    monkeypatch.setattr(orders, "read_drops", lambda slices, source: opened.append(
        {file.rsplit("/", 4)[1] for row in slices.collect() for file in row.files}) or read(slices, source))
    for delivery in ("2", "1", "3"):
        land(spark, source, delivery, [float(delivery)] * 5)
        orders.load_orders_stream(spark, source, silver, state)
    assert [files for files in opened if files] == [{"delivery=2"}, {"delivery=3"}]
    assert {row.amount for row in orders.read_streamed_silver(spark, silver).collect()} == {3.0}


def test_each_streamed_slice_is_written_as_one_small_file(spark, tmp_path):
    source, silver, state = (str(tmp_path / name) for name in ("source", "silver", "state"))
    land(spark, source, "1", [float(amount) for amount in range(200)])
    orders.load_orders_stream(spark, source, silver, state)
    assert orders.read_streamed_silver(spark, silver).count() == 200
    assert len(list((tmp_path / "silver").glob("tenant_id=*/*/*.parquet"))) == 1


def test_an_event_from_the_future_does_not_make_others_late(spark, tmp_path):
    source, target, state = (str(tmp_path / name) for name in ("source", "target", "state"))
    bodies = [('{"event_id":"a","event_time":"2099-01-01T00:00:00"}', 1), ('{"event_id":"b","event_time":"2026-05-02T00:00:00"}', 2),
              ('{"event_id":"c"} {"event_id":"d"}', 3)]
    for body, day in bodies:
        blob = spark.createDataFrame([(f"{day}.json", datetime(2026, 5, day, 12), body)], "blob_name string, written_at timestamp, body string")
        blob.write.mode("append").parquet(source)
        logs.ingest_log_stream(spark, source, target, state)
    assert sorted(row.event_id for row in logs.read_ingested_events(spark, target).collect()) == ["a", "b"]
