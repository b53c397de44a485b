"""Loads above a lasting mark, against a plain model and across a stop."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from tenantflow.plans import watermarks
from tenantflow.plans.inputs import silver_orders
from tenantflow.plans.watermarks import load_day, read_loaded, read_results, watermark_load_daily

FIRST, LAST = date(2026, 5, 1), date(2026, 5, 5)


def plain_loads(spark, root, full):
    days = defaultdict(list)
    for row in silver_orders(spark, root).collect():
        days[row.ingestion_date, row.tenant_id].append(row)
    marks, loaded, found = {}, defaultdict(set), Counter()
    for (day, tenant), rows in sorted(days.items()):
        if day > LAST:
            continue
        mark = marks.get(tenant)
        new = [r for r in rows if tenant in full or mark is None or (r.order_ts is not None and r.order_ts > mark)]
        old = {r.order_id for r in rows if r not in new and r.order_id is not None}
        loaded[tenant] |= {r.order_id for r in new}
        marks[tenant] = max([r.order_ts for r in new if r.order_ts] + [mark] * (mark is not None), default=None)
        found[tenant, day, len(new), len(rows) - len(new), len(old - loaded[tenant]), marks[tenant]] += 1
    return found


def test_daily_loads_equal_a_plain_model_and_survive_a_stop(spark, sf0001, tmp_path, monkeypatch):
    path, publish, done = str(tmp_path / "orders"), watermarks.publish, []

    def stopping(*args):
        done.append(args)
        if len(done) == 3:
            raise RuntimeError("stopped")
        publish(*args)

    monkeypatch.setattr(watermarks, "publish", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        watermark_load_daily(spark, sf0001, FIRST, LAST, path)
    found = watermark_load_daily(spark, sf0001, FIRST, LAST, path)
    assert Counter(map(tuple, found.collect())) == plain_loads(spark, sf0001, {"beta-eu"})
    again = watermark_load_daily(spark, sf0001, FIRST, LAST, path)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found.collect()))
    rows = read_loaded(spark, path, silver_orders(spark, sf0001).schema)
    assert rows.count() == sum(row.loaded for row in found.collect())


def test_loading_a_day_opens_no_rows_of_earlier_days(spark, tmp_path):
    path, schema = str(tmp_path / "orders"), "tenant_id string, ingestion_date date, order_id long, order_ts timestamp"
    nobody = spark.createDataFrame([], "tenant_id string")
    drops = {1: [(1, 9), (2, 9)], 2: [(1, 5), (3, 5), (3, 5), (4, 5)], 3: [(3, 12), (2, 5)]}  # order and hour, made up for the test
    for day, orders in drops.items():
        rows = [("t1", date(2026, 5, day), order, datetime(2026, 5, 1, hour)) for order, hour in orders]
        load_day(spark, spark.createDataFrame(rows, schema), nobody, path, date(2026, 5, day))
        if day == 1:
            earlier = {file: file.read_bytes() for file in (tmp_path / "orders" / "rows").glob("*/*.parquet")}
            for file in earlier:
                file.write_bytes(b"not Parquet")
                (file.parent / f".{file.name}.crc").unlink()
    for file, content in earlier.items():
        file.write_bytes(content)
    found = {row.ingestion_date.day: (row.loaded, row.left_behind, row.missing_orders) for row in read_results(spark, path).collect()}
    assert found == {1: (2, 0, 0), 2: (0, 4, 2), 3: (1, 1, 0)}
