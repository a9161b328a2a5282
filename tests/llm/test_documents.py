"""Document operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from matchlens.llm.decontamination import benchmark_overlap, drop_contaminated
from matchlens.llm.kernels import character_shingles
from matchlens.llm.licenses import scan_licenses
from matchlens.llm.line_dedup import drop_repeated_lines
from matchlens.llm.near_dedup import near_duplicate_components
from matchlens.llm.packing import pack_documents, tokenizer_files
from matchlens.llm.private_data import find_private_data, personal_spans, sanitized
from matchlens.llm.quality import score_quality
from matchlens.llm.similar import Forest, Similarity, connect_alike
from matchlens.llm.tokens import PieceEncoder
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, node string, id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random prose, altered copies, exact copies, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(6)) for _ in range(12)]
    for text in texts[:6]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "other"
        texts += [text, " ".join(changed)]
    texts += [None, "", " \n\t", "one", "One", "two words", "é" * 3000, "a b " * 2000]
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def components(sets: dict, percent: int) -> dict:
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    found = near_duplicate_components(documents, shingle_words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, 85)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_one_line_of_each_group_stays(documents, rows):
    found = {r.doc_id: r for r in drop_repeated_lines(documents).collect()}
    assert set(found) == {r[0] for r in rows} and found[0].node == "x"
    assert found[0].text == rows[0][1]
    assert found[12].text == ""  # an exact copy of the first text
    assert found[24].text is None and found[26].text == " \n\t"
    assert found[27].text == "one" and found[28].text == ""
    kept = [line for r in found.values() for line in (r.text or "").split("\n") if line.strip()]
    assert len(kept) == len(set(kept))


def test_line_with_one_changed_character_goes(spark):
    line = "The keeper held a late shot from outside the area."
    texts = [line, line.replace("late", "lace"), line.replace("held", "hold"), "The winger sent a long pass over the whole defence."]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r.text for r in found.collect()] == [line, "", "", texts[3]]


def test_near_copies_are_found_in_buckets_of_many_lines(spark):
    """Made-up lines of shared phrases and a near copy of each; a line between them must not hide a copy."""
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    phrases = ["".join(rng.choices(letters, k=16)) for _ in range(40)]
    lines = ["".join(rng.sample(phrases, 10)) for _ in range(3000)]
    lines += [line[:-12] + "".join(rng.choices(letters, k=12)) for line in lines]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = drop_repeated_lines(documents).where("text != ''").collect()
    assert sorted(r.doc_id for r in found) == list(range(3000))


def test_links_of_a_bucket_connect_what_all_pairs_connect():
    """Made-up sketches of some groups of near copies, in buckets of up to 250 members."""
    rng = np.random.default_rng(1)
    alike = Similarity(character_shingles, 4, 80, bands=13, rows=4)
    for flipped in range(22):
        keys = np.sort(rng.integers(0, 1 + flipped % 5, 250)).astype(np.uint64)
        levels = rng.integers(0, 1 + alike.reach, 250).astype(np.uint8)
        levels = levels[np.lexsort((levels, keys))]
        sketches = rng.integers(0, 2**48, (6, 3)).astype(np.uint64)[rng.integers(0, 6, 250)].T.copy()
        for _ in range(flipped):
            sketches ^= np.uint64(1) << rng.integers(0, 48, 250).astype(np.uint64)
        a, b = np.triu_indices(250, 1)
        near = (keys[a] == keys[b]) & alike.alike(sketches[:, a], sketches[:, b])
        every = Forest(250)
        every.add(np.stack([a[near], b[near]]))
        assert (every.roots == connect_alike(keys, levels, sketches, alike)).all()


def test_packed_pieces_rebuild_every_document(documents, rows):
    tokenizer, ranks = tokenizer_files(os.environ["TOKENIZER_DIR"])
    encode = Tokenizer.from_file(tokenizer).encode
    pieces = pack_documents(documents, tokenizer, ranks, length=256).collect()
    for i, text, *_ in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own[:-1])]))
        assert zlib.crc32(b"".join(bytes(p.tokens) for p in own)) == zlib.crc32(ids.tobytes())
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256


def test_shared_runs_and_short_items_are_found(spark, documents, rows):
    passage = " ".join(rows[0][1].split()[5:15])
    items = spark.createDataFrame([("a", passage.upper()), ("b", "Two words!"), ("c", None), ("d", "?"), ("b", None), ("a", "")], "item_id string, text string")
    found = {r.doc_id: r for r in benchmark_overlap(documents, items).collect()}
    assert [tuple(h) for h in found[0]["hits"]] == [(5, 15)] and found[0]["items"] == ["a"]
    assert [tuple(h) for h in found[29]["hits"]] == [(0, 2)] and found[29]["items"] == ["b"]
    assert {i for i, r in found.items() if r["hits"]} <= {0, 12, 13, 29}


def test_documents_with_a_whole_short_item_are_dropped(spark):
    items = spark.createDataFrame([("a", "Who won the cup in May?"), ("b", "Who won it?"), ("c", "the late game")], "item_id string, text string")
    texts = ["Quiz: who won the cup in May? Nobody.", "Who won the cup in June?", "Who won it? The late game.", None]
    kept = drop_contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_quality_measures_and_verdict(spark):
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)) + "."
    shouting = prose.upper().replace(" ", "!! ")
    texts = [prose.replace("word", f"w{chr(97 + i)}") for i in range(20)] + [shouting, "a b c d e f g h " * 9, "few words", None]
    found = score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True] * 20 + [False] * 4
    assert (found[21].n_words, found[21].n_repeat_words, found[21].base_failed) == (72, 72, True)
    assert found[23].n_words == 0 and found[23].word_chars == 0


def test_license_phrases_and_notices(spark):
    texts = ["x MIT license, mit License", "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation files", None]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(p["label"], p["place"]) for p in found[0]["phrases"]] == [("mit", 1), ("mit", 3)]
    assert [n["label"] for n in found[1]["notices"]] == ["mit"] and found[1]["phrases"] == []
    assert found[2].n_words == 0


def test_personal_spans_match_plain_patterns():
    rng = random.Random(3)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(rng.choice("a@.b%+-1 é") for _ in range(30))
        assert [s[1:] for s in personal_spans(text) if s[0] == "email"] == [m.span() for m in plain.finditer(text)]
    # A well-known test card number, not a real one.
    assert personal_spans("4111 1111 1111 1111, 300.1.1.1") == [("card", 0, 19)]


def test_terms_that_give_a_value_away_are_marked(spark):
    # Made-up people and addresses.
    texts = [f"{'x' * i} foo{i} Zorro wrote bar{i} to a.b@c.example about thing{i}" for i in range(6)] + ["Zorro alone", None]
    df = find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.out for r in df.select("doc_id", sanitized("text", "spans").alias("out")).collect()}
    assert found[6] == "[term] alone" and "[email]" in found[0] and found[7] == ""


def test_copies_do_not_hide_or_make_revealing_terms(spark):
    # Made-up people and addresses.
    texts = [f"foo{i} Zorro wrote bar{i} to a.b@c.example about thing{i}" for i in range(10)]
    texts += [texts[0]] * 2 + ["Zorro alone"] * 12 + ["Yara wrote to y@c.example"] * 5
    df = find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = [r.out for r in df.orderBy("doc_id").select(sanitized("text", "spans").alias("out")).collect()]
    assert found[12:24] == ["[term] alone"] * 12
    assert all("Zorro" not in text for text in found) and found[24].startswith("Yara ")


def test_sentences_end_in_texts_of_any_script():
    """Made-up text with a euro sign and Chinese, whose sentences end where those of plain text do."""
    encoder = PieceEncoder(*[open(f, "rb").read() for f in tokenizer_files()])
    text = "It costs 5 € today. Really?\n你好。再见！ The end"
    ids, ends = encoder.encode([text])[0]
    parts = [encoder.tokenizer.decode(p.tolist()) for p in np.split(ids, ends)]
    assert parts == ["It costs 5 € today.", " Really?\n", "你好。", "再见！", " The end"]
