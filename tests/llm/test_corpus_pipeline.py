"""The pipeline from raw documents to packed sequences, and its filtering stages, on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from matchlens.llm.decontamination import drop_contaminated
from matchlens.llm.line_dedup import drop_repeated_lines
from matchlens.llm.near_dedup import drop_near_duplicates
from matchlens.llm.quality import drop_low_quality

#: Columns with names that the stages use themselves.
CLASHING = ["id", "_id", "text_key", "removed", "row", "node", "component", "kept", "hits", "items", "n_words"]
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghijklmnoprstuvw", k=RNG.randint(3, 9))) for _ in range(3000)]


def prose(lines: int = 6) -> str:
    return "\n".join(" ".join(RNG.choices(WORDS, k=12)) + "." for _ in range(lines))


def table(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), *CLASHING) for i, t in texts], SCHEMA)


def rows(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in df.collect())


def test_pipeline_packs_each_wanted_document_once(spark, scratch_dir):
    good = [(i, prose()) for i in range(1, 13)]
    item = " ".join(RNG.choices(WORDS, k=15))
    own_lines, few_lines = prose(3), prose(1)
    texts = [
        *good,
        good[0],
        (2, "too short"),
        (20, good[0][1]),
        (21, good[1][1] + "\n" + own_lines),
        (22, good[2][1] + "\n" + few_lines),
        (23, prose() + "\n" + item),
        (24, "same words again and again " * 50),
        (25, None),
        (26, ""),
    ]
    table(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("made-up", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p.doc_id for p in pieces} == {*range(1, 13), 21}
    placed = sorted((p.doc_id, p.start, p.length, p.doc_tokens) for p in pieces)
    for doc_id in {p.doc_id for p in pieces}:
        mine = [p for p in placed if p[0] == doc_id]
        assert sum(p[2] for p in mine) == mine[0][3]


def test_line_stage_keeps_documents_with_enough_words_left(spark):
    shared, own = prose(4), prose(2)
    docs = table(spark, [(1, shared), (2, shared + "\n" + own), (3, shared + "\n" + prose(1))])
    kept = corpus_pipeline.line_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.text, r.n_chars) for r in kept.orderBy("doc_id").collect()] == [(1, shared, len(shared)), (2, own, len(own))]


def test_near_duplicates_and_repeated_rows_go(spark):
    text = prose(20)
    changed = text.replace(text.split()[7], "changed", 1)
    other = prose()
    docs = table(spark, [(5, text), (9, changed), (9, changed), (4, other), (4, other), (None, text), (7, None), (8, "")])
    assert rows(drop_near_duplicates(docs)) == sorted([(False, 5, text), (False, 4, other), (True, 0, text), (False, 7, ""), (False, 8, "")])


def test_rows_with_one_id_are_judged_by_their_own_texts(spark):
    good, bad = prose(), "click here " * 100
    docs = table(spark, [(1, good), (1, bad), (None, good), (None, "short"), (2, None)])
    assert rows(drop_low_quality(docs)) == sorted([(False, 1, good), (True, 0, good)])


@pytest.mark.parametrize("stage", [drop_low_quality, drop_repeated_lines, drop_near_duplicates, None])
def test_stages_take_an_empty_table(spark, stage):
    docs = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert (stage(docs) if stage else drop_contaminated(docs, benchmark)).collect() == []
