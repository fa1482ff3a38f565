"""Physical plans: no Python in the hot path, no cartesian products, filters and columns pushed to the scan."""

import pytest

from strata.plans import cards, pipeline
from strata.sources.deliveries import read_all_raw


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda spark, f: cards.file_acceptance_report(spark, f),
])
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, small, build):
    plan = _plan(build(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_transaction_scan_prunes_columns_and_pushes_filters(spark, small):
    raw = read_all_raw(spark, small)
    silver = pipeline.silver_snapshot(spark, raw)
    plan = _plan(silver["movimento"].select("id_cartao"))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(nome_arquivo)" in plan
    assert "recebido_em" not in plan.split("movimento.parquet")[1].split("\n")[0]
