"""Every query that has reference SQL returns the same rows as DuckDB over sf0.01."""

import pytest

from tenantflow.plans import gold, gold_tables, operations, quality, registry, silver, telemetry
from tenantflow.plans.oracle import oracle_queries
from tests.compare import assert_same

PLANS = {}
for module in (gold, gold_tables, operations, quality, registry, silver, telemetry):
    for name in oracle_queries():
        if hasattr(module, name):
            PLANS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(PLANS[name](spark, sf001), sf001, oracle_queries()[name])
