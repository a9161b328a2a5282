"""Delivered match files: header alignment, merging, refreshing, auditing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from matchlens.operators import feeds as FD
from matchlens.schema import FEED_FILES, MATCH_EVENTS
from matchlens.sources import (
    MissingLeagueData,
    export_league_csv,
    merge_leagues,
    parse_match_files,
    scan_league_tables,
    scan_match_files,
    union_match_files,
)

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)

# Invented match files for the tests; teams and codes are made up.
STANDARD = '"RBallID","HomeTeam","AwayTeam","Timestamp","Incident","IncidentNumber","Minute"\n'
FILE_A = STANDARD + '7,"Alpha FC","Beta Town","01/05/2020 15:00:00","GOAL1",0,3\n7,"Alpha FC","Beta Town","01/05/2020 15:01:00","Says ""hi"", twice",1,4\n'
FILE_B = '"Minute","AwayTeam","Timestamp","Incident","RBallID","HomeTeam"\n5,"Beta Town","02/05/2020 15:00:00","CR2",8,"Gamma"\n,"Beta Town","","TI1\t",8,"Gamma"\n'
HEADER_ONLY = STANDARD


def _files(spark, rows):
    return spark.createDataFrame(rows, FEED_FILES)


def test_columns_align_by_header_name(spark):
    files = _files(spark, [("Cup_20200105_7_filtered.csv", "ENG", T0, FILE_A), ("Cup_20200205_8_filtered.csv", "ENG", T0, FILE_B)])
    rows = parse_match_files(files, keep=["league"]).orderBy("source_file", "incident").collect()
    assert len(rows) == 4
    b = [r for r in rows if r["match_id"] == 8]
    assert {r["incident"] for r in b} == {"CR2", "TI1\t"}
    cr = [r for r in b if r["incident"] == "CR2"][0]
    assert (cr["home_team"], cr["away_team"], cr["minute"], cr["incident_number"]) == ("Gamma", "Beta Town", 5, None)
    ti = [r for r in b if r["incident"] == "TI1\t"][0]
    assert ti["event_time"] is None and ti["minute"] is None
    quoted = [r for r in rows if r["match_id"] == 7 and r["incident_number"] == 1][0]
    assert quoted["incident"] == 'Says "hi", twice'


def test_non_integer_fails_the_job(spark):
    bad = STANDARD + '7,"A","B","01/05/2020 15:00:00","GOAL1",x1,3\n'
    files = _files(spark, [("Cup_1_filtered.csv", "ENG", T0, bad)])
    with pytest.raises(Exception):
        parse_match_files(files).collect()


def test_merge_keeps_latest_delivery_and_checks_leagues(spark, scratch_dir):
    later = T0 + dt.timedelta(days=2)
    files = _files(
        spark,
        [
            ("Cup_20200105_7_filtered.csv", "ENG", T0, FILE_A),
            ("Cup_20200105_7_filtered.csv", "ENG", later, HEADER_ONLY + FILE_A.split("\n", 2)[1] + "\n"),
            ("notes.txt", "ENG", T0, "not a match file"),
            ("Cup_20200205_8_filtered.csv", "FRA", T0, FILE_B),
        ],
    )
    merged = FD.merge_league_files(files, ["ENG", "FRA"])
    assert merged.where("league = 'ENG'").count() == 1
    assert merged.where("league = 'FRA'").count() == 2
    with pytest.raises(MissingLeagueData):
        FD.check_leagues_delivered(files, ["ENG", "SPA"])


def _event_tables(spark, folder, events, files):
    spark.createDataFrame(events, MATCH_EVENTS).write.parquet(os.path.join(folder, "match_events.parquet"))
    _files(spark, files).write.parquet(os.path.join(folder, "feed_files.parquet"))
    return folder


def test_folder_scan_reads_names_with_spaces_and_skips_notes(spark, scratch_dir):
    root = os.path.join(scratch_dir, "data")
    os.makedirs(os.path.join(root, "FRA"))
    with open(os.path.join(root, "FRA", "Ligue X_20200105_7_filtered.csv"), "w") as f:
        f.write(FILE_A)
    with open(os.path.join(root, "FRA", "Ligue X_20200205_8_filtered.csv"), "w") as f:
        f.write(FILE_B)
    with open(os.path.join(root, "FRA", "readme.txt"), "w") as f:
        f.write("not a match file")
    os.makedirs(os.path.join(root, "SPA"))
    df = scan_match_files(spark, root, ["FRA"])
    names = {r["source_file"] for r in df.collect()}
    assert names == {"Ligue X_20200105_7_filtered.csv", "Ligue X_20200205_8_filtered.csv"}
    assert df.count() == 4
    with pytest.raises(MissingLeagueData):
        scan_match_files(spark, root, ["FRA", "SPA"])
    out = os.path.join(scratch_dir, "export")
    export_league_csv(df, out, single_file=True)
    assert spark.read.option("header", True).csv(out).count() == 4


def test_feed_file_audit_counts(spark):
    files = _files(
        spark,
        [
            ("Cup_20200105_7_filtered.csv", "ENG", T0, FILE_A),
            ("Cup_20200105_7_filtered.csv", "ENG", T0, FILE_A),
            ("Cup_20200205_8_filtered.csv", "ENG", T0, FILE_B),
            ("Cup_20200305_9_filtered.csv", "ENG", T0, HEADER_ONLY),
            ("notes.txt", "ENG", T0, "x"),
        ],
    )
    events = spark.createDataFrame(
        [(9, "A", "B", None, None, 0, 0, "ENG", "Cup_20200305_9_filtered.csv", T0)], MATCH_EVENTS
    )
    r = FD.feed_file_audit(files, events).first().asDict()
    assert r == {
        "league": "ENG",
        "files": 5,
        "csv_files": 4,
        "other_files": 1,
        "redelivered": 2,
        "nonstandard_header": 1,
        "header_only": 1,
        "data_lines": 6,
    }


def test_league_table_round_trips(spark, scratch_dir):
    root = os.path.join(scratch_dir, "data")
    for league, name, body in (("FRA", "Ligue X_20200105_7_filtered.csv", FILE_A), ("SPA", "Liga Y_20200205_8_filtered.csv", FILE_B)):
        os.makedirs(os.path.join(root, league), exist_ok=True)
        with open(os.path.join(root, league, name), "w") as f:
            f.write(body)
    table = os.path.join(scratch_dir, "table")
    merge_leagues(spark, root, table, ["FRA", "SPA"])
    stored = scan_league_tables(spark, table)
    assert stored.count() == 4
    assert scan_league_tables(spark, table, ["SPA"]).count() == 2
    export = os.path.join(scratch_dir, "export")
    export_league_csv(stored, export)
    back = scan_league_tables(spark, export, fmt="csv")
    assert back.drop("source_file").exceptAll(stored.drop("source_file")).count() == 0
    assert back.count() == 4
    combined = os.path.join(scratch_dir, "combined")
    os.makedirs(combined)
    with open(os.path.join(combined, "FRA_combined.csv"), "w") as f:
        f.write(FILE_B)
    from_file = scan_league_tables(spark, combined, fmt="csv").collect()
    assert {r["league"] for r in from_file} == {"FRA"} and len(from_file) == 2
    assert {r["incident"] for r in from_file} == {"CR2", "TI1\t"}


def test_union_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "match_id bigint, incident string")
    b = spark.createDataFrame([("y", 5)], "incident string, minute int")
    rows = union_match_files([a, b]).orderBy("incident").collect()
    assert [tuple(r) for r in rows] == [(1, "x", None), (None, "y", 5)]


def test_csv_tables_with_other_column_orders_are_matched_by_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "combined leagues")
    os.makedirs(folder)
    for league, text in (("ENG", FILE_A), ("FRA", FILE_B), ("SPA", FILE_A.replace("Alpha FC", "Delta"))):
        with open(os.path.join(folder, f"{league}_combined.csv"), "w") as file:
            file.write(text)
    table = scan_league_tables(spark, folder, fmt="csv")
    found = {(r.league, r.match_id, r.home_team, r.away_team) for r in table.collect()}
    assert found == {("ENG", 7, "Alpha FC", "Beta Town"), ("FRA", 8, "Gamma", "Beta Town"), ("SPA", 7, "Delta", "Beta Town")}
    assert table.count() == 6
    assert scan_league_tables(spark, folder, ["FRA"], fmt="csv").count() == 2
