"""Inputs at the edge of what the parsers accept."""

from __future__ import annotations

import datetime

import pytest
from matchlens.functions.timeparse import event_time_ntz
from matchlens.operators.events import feed_arrival_monitor
from matchlens.sources import parse_match_files
from pyspark.sql import functions as F


def test_wide_files_keep_every_known_column(spark):
    extra = [f"Extra{i}" for i in range(40)]
    header = ",".join(f'"{c}"' for c in [*extra, "RBallID", "HomeTeam", "AwayTeam", "Timestamp", "Incident", "Minute"])
    line = "," * 40 + '7,"A ""B"", C","D","01/05/2020 15:00:00",,3'
    files = spark.createDataFrame([("wide.csv", f"{header}\n{line}\n")], "file_name string, body string")
    row = parse_match_files(files).first()
    assert (row.match_id, row.home_team, row.away_team, row.incident, row.minute) == (7, 'A "B", C', "D", None, 3)


def test_event_time_rejects_a_trailing_newline(spark):
    df = spark.createDataFrame([("01/05/2020 15:00:00",), ("01/05/2020 15:00:00\n",)], "t string")
    assert [r[0] for r in df.select(event_time_ntz(F.col("t"))).collect()] == [datetime.datetime(2020, 1, 5, 15), None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_arrival_hours_are_utc_hours(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        events = spark.sql(
            "select 'ENG' league, 1L match_id, string(null) event_time, timestamp_seconds(1577872800 + 600) received_at"
        )
        assert feed_arrival_monitor(events).select(F.unix_seconds("hour")).first()[0] == 1577872800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
