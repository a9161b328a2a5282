"""Physical plan checks: shuffles, Python stages and pushdown."""

from __future__ import annotations

from matchlens.operators import matches as M
from matchlens.operators import pricing as P
from matchlens.operators import ratings as R
from matchlens.schema import MATCH_EVENTS
from matchlens.sources.tables import read_table

from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_table_shuffles_once_with_pushdown(spark):
    events = spark.read.schema(MATCH_EVENTS).parquet(f"{data_dir('sf0.01')}/match_events.parquet")
    plan = _plan(M.match_dataset(events))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(minute), GreaterThan(minute,0)" in plan
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in plan


def test_only_the_rating_fold_runs_python(spark):
    events = spark.read.schema(MATCH_EVENTS).parquet(f"{data_dir('sf0.01')}/match_events.parquet")
    m = M.match_dataset(events)
    priced = P.price_matches(R.attach_ratings(m, R.elo_prematch_ratings(m)))
    plan = _plan(priced)
    assert plan.count("MapInPandas") == 1
    assert "EvalPython" not in plan


def test_reading_a_table_never_shuffles(spark):
    plan = _plan(read_table(spark, data_dir("sf0.01"), "match_events"))
    assert "Exchange" not in plan
