"""What one task or one streaming batch takes on: bounded, whatever the size of the files."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from matchlens.operators import events as E
from matchlens.plans.common import save_split
from matchlens.plans.streams import stream_match_stats_job, stream_rating_updates_job
from matchlens.schema import MATCH_EVENTS
from matchlens.sources.league_tables import write_league_table


def made_up_events(spark, n: int = 60):
    """Made-up goals of matches in two leagues; every row stands there twice."""
    at = datetime(2021, 9, 15, 18)
    rows = [
        (i // 6, "Home", "Away", "09/15/2021 17:32:01", "GOAL1", i, 5, ("ENG", "FRA")[i % 2], f"{i // 6}.csv", at) for i in range(n)
    ]
    return spark.createDataFrame(rows + rows, MATCH_EVENTS)


def file_writes(spark) -> list[str]:
    """The plans of the latest writes of files."""
    done = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [done.apply(i).physicalPlanDescription() for i in range(max(0, done.size() - 10), done.size())]
    return [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p]


@pytest.mark.parametrize("job", [stream_match_stats_job, stream_rating_updates_job])
def test_many_small_files_are_one_streaming_batch(spark, scratch_dir, job):
    source, state = os.path.join(scratch_dir, "match_events.parquet"), os.path.join(scratch_dir, "state")
    made_up_events(spark).repartition(8).write.parquet(source)
    assert job(spark, scratch_dir, state=state).count() == 20
    assert [f for f in os.listdir(os.path.join(state, "checkpoint", "commits")) if f.isdigit()] == ["0"]


def test_quarantine_is_written_without_sorting(spark, scratch_dir):
    clean, quarantined = save_split(E.tag_events(made_up_events(spark)), os.path.join(scratch_dir, "events"))
    assert "Sort" not in file_writes(spark)[-1]
    assert (clean.count(), quarantined.count()) == (120, 0)


def test_league_table_is_written_without_sorting(spark, scratch_dir):
    write_league_table(made_up_events(spark), os.path.join(scratch_dir, "table"))
    # The last write is the commit record.
    assert "Sort" not in file_writes(spark)[-2]
