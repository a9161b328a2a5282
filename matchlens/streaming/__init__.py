"""Streaming jobs: feed ingest, match statistics, closing odds and ratings."""
