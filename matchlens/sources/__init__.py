"""Sources and sinks: input tables, delivered match files, league tables."""

from matchlens.sources.league_tables import (
    MissingLeagueData,
    export_league_csv,
    league_table_exists,
    merge_leagues,
    read_league_table,
    scan_league_tables,
    scan_match_files,
    union_match_files,
    write_league_table,
)
from matchlens.sources.match_files import (
    data_line_count,
    header_line,
    is_match_file,
    latest_deliveries,
    parse_match_files,
)
from matchlens.sources.tables import Tables, read_table, table_path

__all__ = [
    "MissingLeagueData",
    "Tables",
    "data_line_count",
    "export_league_csv",
    "header_line",
    "is_match_file",
    "latest_deliveries",
    "league_table_exists",
    "parse_match_files",
    "merge_leagues",
    "read_league_table",
    "read_table",
    "scan_league_tables",
    "scan_match_files",
    "union_match_files",
    "table_path",
    "write_league_table",
]
