"""License notices in texts, found by voting of word runs on their offset to known notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.tables import broadcast_if_small, read_corpus_table, stored

JOB = "licenses"
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as they are usually worded, and their labels.
NOTICES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]

#: Words in one run.
RUN_WORDS = 3
#: Words that may be missing or added inside a notice.
SLACK = 3
#: Share of a notice's words that a span must hold.
LEAST_SHARE = 0.8


def _words(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, in small letters."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), NOT_WORDS), lambda w: w != "")


def _with_runs(df: DataFrame) -> DataFrame:
    """Add ``runs``, the hash of every three consecutive ``words``."""
    n = F.greatest(F.size("words") - (RUN_WORDS - 1), F.lit(0))
    first = F.zip_with(F.slice("words", 1, n), F.slice("words", 2, n), lambda a, b: F.xxhash64(a, b))
    return df.withColumn("pairs", first).withColumn(
        "runs", F.zip_with("pairs", F.slice("words", RUN_WORDS, n), lambda pair, w: F.xxhash64(pair, w))
    )


def _phrase_places(phrase: str) -> Column:
    """Numbers of the ``words`` at which the phrase starts."""
    first, *rest = phrase.split()

    def start(word: Column, i: Column) -> Column:
        found = word == first
        for k, other in enumerate(rest, 1):
            found = found & (F.get("words", i + k) == other)
        return F.when(found, i)

    none = F.array().cast("array<int>")
    places = F.filter(F.transform("words", start), lambda i: i.isNotNull())
    return F.when(F.array_contains("words", first), places).otherwise(none)


def notice_spans(documents: DataFrame, id_col: str, text_col: str, notices: list[tuple[str, str]]) -> DataFrame:
    """Candidate spans (holder, spans: notice, first word, end word) of notices in documents.

    Every run of three words is joined with the notices' runs.  Runs of one
    copy share the difference between their places in the text and in the
    notice; votes are counted per difference, and differences that lie close
    together, as after an added word, are merged into one span.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)], "notice int, text string")
    known = _with_runs(known.select("notice", _words(F.col("text")).alias("words")))
    known = known.select("notice", F.posexplode("runs").alias("notice_place", "notice_run"))
    rows = _with_runs(documents.select(F.col(id_col).alias("holder"), _words(F.col(text_col)).alias("words")))
    rows = rows.select("holder", F.posexplode("runs").alias("place", "run"))
    # The notices are the fixed list above or the caller's; a few hundred runs.
    votes = rows.join(F.broadcast(known), F.col("run") == F.col("notice_run"))
    diagonals = votes.groupBy("holder", "notice", (F.col("place") - F.col("notice_place")).alias("diagonal")).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    of_notice = Window.partitionBy("holder", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(of_notice) > SLACK
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(of_notice))
        .groupBy("holder", "notice", "span")
        .agg(F.min("first").alias("first"), (F.max("last") + RUN_WORDS).alias("end"))
    )
    return spans.groupBy("holder").agg(F.collect_list(F.struct("notice", "first", "end")).alias("spans"))


def scan_licenses(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: list[tuple[str, str]] = NOTICES,
    phrases: dict[str, str] = PHRASES,
) -> DataFrame:
    """License phrases and notices of every document.

    A notice counts if its span in the text holds 80 % of its words.  Returns
    (id, n_words, phrases: label and place of every phrase, notices: label,
    first word, end word and share of every notice found).  A null or empty
    text has none.  Rows without an id are searched for phrases only; rows
    that share an id share their spans.
    """
    spans = stored(notice_spans(documents, id_col, text_col, notices), JOB)
    labels = F.array(*(F.lit(label) for label, _ in notices))
    contents = F.array(*(F.array_distinct(_words(F.lit(text))) for _, text in notices))

    def checked(span: Column) -> Column:
        wanted = F.get("contents", span["notice"])
        found = F.array_intersect(wanted, F.slice("words", span["first"] + 1, span["end"] - span["first"]))
        return F.struct(
            F.get("labels", span["notice"]).alias("label"), span["first"].alias("first"), span["end"].alias("end"),
            (F.size(found) / F.size(wanted)).alias("share"),
        )

    def labelled(phrase: str, label: str) -> Column:
        return F.transform(_phrase_places(phrase), lambda i: F.struct(F.lit(label).alias("label"), i.alias("place")))

    rows = documents.select(F.col(id_col), _words(F.col(text_col)).alias("words"))
    return (
        rows.join(broadcast_if_small(spans), F.col(id_col) == F.col("holder"), "left")
        .withColumn("labels", labels)
        .withColumn("contents", contents)
        .select(
            id_col,
            F.size("words").cast("long").alias("n_words"),
            F.concat(*(labelled(*p) for p in phrases.items())).alias("phrases"),
            F.filter(
                F.transform(F.coalesce("spans", F.array().cast("array<struct<notice:int,first:int,end:int>>")), checked),
                lambda s: s["share"] >= LEAST_SHARE,
            ).alias("notices"),
        )
    )


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    found = scan_licenses(read_corpus_table(spark, tables_dir, "documents"))
    base = F.array_sort(F.array_distinct(F.col("phrases.label")))
    every = F.array_sort(F.array_distinct(F.concat("phrases.label", "notices.label")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.place").cast("long").alias("first_word"),
        F.array_max("phrases.place").cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
