"""Hand-worked SCD cases, merge invariants and the merge against its steps."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tenantflow.operators import scd
from tenantflow.operators.mapping import PRODUCT_SPEC, ScdSpec
from tenantflow.operators.replay import replay_days
from tenantflow.schemas import GOLD_PRODUCTS

D1, D2, END = date(2026, 5, 6), date(2026, 5, 7), date(9999, 12, 31)
STAGED = "tenant_id STRING, product_id INT, category_id INT, cost_price DOUBLE, list_price DOUBLE, product_name STRING, brand STRING, ingestion_date DATE"


def dim_row(key, price, name, brand, frm=D1, to=END, active=True, tenant="t1"):
    return (tenant, key, 1, 5.0, float(price), name, brand, frm, frm, to, active)


def staged_row(key, price, name, brand, tenant="t1", day=D2):
    return (tenant, key, 1, 5.0, float(price), name, brand, day)


@pytest.fixture
def golden(spark):
    before = [dim_row(k, 10, "a", "x") for k in range(1, 8)]
    source = [
        staged_row(1, 10, "a", "x"),
        staged_row(2, 12, "a", "x"),
        staged_row(3, 10, "b", "x"),
        staged_row(4, 12, "b", "x"),
        staged_row(5, 10, "a", "y"),
        staged_row(6, 10, "b", "y"),
        staged_row(8, 10, "a", "x"),
    ]
    return spark.createDataFrame(before, GOLD_PRODUCTS), spark.createDataFrame(source, STAGED)


def rows(df):
    return sorted((r.product_id, r.list_price, r.product_name, r.brand, r.valid_from, r.valid_to, r.is_active) for r in df.collect())


def test_hand_worked_merge(golden):
    dim, src = golden
    got = rows(scd.scd_apply(dim, src, PRODUCT_SPEC, D2))
    assert got == sorted([
        (1, 10.0, "a", "x", D1, END, True),
        (2, 10.0, "a", "x", D1, D2, False), (2, 12.0, "a", "x", D2, END, True),
        (3, 10.0, "b", "x", D1, END, True),
        (4, 10.0, "a", "x", D1, D2, False), (4, 12.0, "b", "x", D2, END, True),
        (5, 10.0, "a", "x", D1, END, True),
        (6, 10.0, "b", "y", D1, END, True),
        (7, 10.0, "a", "x", D1, END, True),
        (8, 10.0, "a", "x", D2, END, True),
    ])


def test_detect_and_preview(golden):
    dim, src = golden
    labels = {r.product_id: r.change_type for r in scd.scd_detect_changes(dim, src, PRODUCT_SPEC).collect()}
    assert labels == {2: "Changed", 4: "Changed", 8: "New"}
    actions = {r.action: r.rows for r in scd.scd_preview(dim, src, PRODUCT_SPEC).collect()}
    assert actions == {"insert": 1, "version": 2, "overwrite": 2, "skip": 2}


def test_merge_equals_its_steps(golden):
    dim, src = golden
    expired = scd.scd2_expire(dim, src, PRODUCT_SPEC, D2)
    inserted = expired.unionByName(scd.scd2_insert_changed(dim, src, PRODUCT_SPEC, D2)).unionByName(
        scd.scd_insert_new(dim, src, PRODUCT_SPEC, D2)
    )
    stepwise = scd.scd1_update(inserted, src, PRODUCT_SPEC)
    assert rows(stepwise) == rows(scd.scd_apply(dim, src, PRODUCT_SPEC, D2))


def test_null_values_compare_equal_and_null_keys_are_new(spark):
    dim = spark.createDataFrame([("t1", 1, None, 5.0, 10.0, "a", "x", D1, D1, END, True)], GOLD_PRODUCTS)
    src = spark.createDataFrame([
        ("t1", 1, None, 5.0, 10.0, "a", "x", D2),
        ("t1", None, 3, 5.0, 10.0, "n", "x", D2),
    ], STAGED)
    out = scd.scd_apply(dim, src, PRODUCT_SPEC, D2).collect()
    assert len(out) == 2
    assert {(r.product_id, r.is_active) for r in out} == {(1, True), (None, True)}


def test_expired_only_key_and_composite_key(spark):
    spec = ScdSpec(keys=("product_id", "category_id"), columns=("product_id", "category_id", "cost_price", "list_price",
                   "product_name", "brand"), type1=("brand", "product_name"), tracked_type1=("product_name",),
                   tracked_type2=("cost_price", "list_price"))
    dim = spark.createDataFrame([
        ("t1", 1, 1, 5.0, 10.0, "a", "x", D1, D1, D2, False),
        ("t1", 2, 1, 5.0, 10.0, "a", "x", D1, D1, END, True),
    ], GOLD_PRODUCTS)
    src = spark.createDataFrame([
        ("t1", 1, 1, 5.0, 10.0, "a", "x", D2),
        ("t1", 2, 2, 5.0, 10.0, "a", "x", D2),
    ], STAGED)
    out = {(r.product_id, r.category_id, r.valid_from, r.is_active) for r in scd.scd_apply(dim, src, spec, D2).collect()}
    assert out == {(1, 1, D1, False), (1, 1, D2, True), (2, 1, D1, True), (2, 2, D2, True)}


def test_refused_tenant_keeps_its_rows(spark, golden):
    dim, src = golden
    bad = spark.createDataFrame([staged_row(2, 99, "z" * 101, "x", tenant="t2")], STAGED)
    dim2 = dim.unionByName(spark.createDataFrame([dim_row(2, 10, "a", "x", tenant="t2")], GOLD_PRODUCTS))
    nxt, refused = scd.scd_merge_checked(dim2, src.unionByName(bad), PRODUCT_SPEC, D2)
    assert [r.tenant_id for r in refused.collect()] == ["t2"]
    t2 = [(r.list_price, r.is_active) for r in nxt.where(F.col("tenant_id") == "t2").collect()]
    assert t2 == [(10.0, True)]
    assert nxt.where("tenant_id = 't1' AND is_active").count() == 8


def test_one_active_row_per_key_and_no_overlaps(golden):
    dim, src = golden
    nxt = scd.scd_apply(dim, src, PRODUCT_SPEC, D2)
    assert scd.scd_integrity_check(nxt).count() == 0


def test_rerun_changes_nothing(golden):
    dim, src = golden
    once = scd.scd_apply(dim, src, PRODUCT_SPEC, D2)
    twice = scd.scd_apply(once, src, PRODUCT_SPEC, D2)
    assert rows(once) == rows(twice)


def test_replay_equals_day_by_day_merges(spark):
    rng = random.Random(7)
    days = [date(2026, 5, d) for d in range(1, 9)]
    dim = spark.createDataFrame(
        [dim_row(k, rng.choice([10, 11]), rng.choice("ab"), rng.choice("xy")) for k in range(1, 30)]
        + [dim_row(3, 11, "c", "x")],  # a key with two active rows
        GOLD_PRODUCTS,
    )
    staged = []
    for d in days:
        for k in rng.sample(range(1, 40), 15):
            staged.append(("t1", k, rng.choice([1, None]), 5.0, float(rng.choice([10, 11])), rng.choice(["a", "b", None]),
                           rng.choice("xy"), d))
    src = spark.createDataFrame(staged, STAGED)
    step = dim
    for d in days:
        step = scd.scd_apply(step, src.where(F.col("ingestion_date") == d), PRODUCT_SPEC, d).checkpoint()
    fast = replay_days(dim, src, PRODUCT_SPEC, "ingestion_date").select(*GOLD_PRODUCTS.fieldNames())
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, step.collect()), key=str)
