"""Periodic runs, repeated passages and ranked search against brute-force versions on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from matchlens.llm.lexical_search import ranked_search
from matchlens.llm.periodic_runs import periodic_runs
from matchlens.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, id string, holder string, rank long"


def table(spark, texts):
    """Made-up texts under increasing ids, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def all_runs(words, least, times):
    found = set()
    for p in range(1, len(words) // times + 1):
        i = p
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - p]:
                j += 1
            smaller = (q for q in range(1, p) if all(words[k] == words[k - q] for k in range(i - p + q, j)))
            if j > i and j - i + p >= max(least, times * p) and next(smaller, None) is None:
                found.add((i - p, j - i + p, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("least", "times"), [(24, 3), (8, 2)])
def test_runs_match_every_period_tried(spark, least, times):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 500, "Aa aa " * 20, "é é " * 30]
    for _ in range(150):
        words = [str(rng.randrange(rng.choice([2, 3, 9]))) for _ in range(rng.randrange(1, 120))]
        start, period = rng.randrange(len(words)), rng.randrange(1, 15)
        words = [words[min(i, start + (i - start) % period)] if i >= start else words[i] for i in range(len(words))]
        texts.append("\t".join(words))
    for row in periodic_runs(table(spark, texts), least, times).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = all_runs(words, least, times)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_passages_match_a_look_at_every_position(spark):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared, notice = prose(400), prose(90)
    texts = [None, "", "short", "ab" * 300, shared, shared, prose(200) + shared[50:300] + prose(50), "é" * 300]
    texts += [prose(60) + notice + prose(40) for _ in range(8)]
    texts += [shared[:k] + "#" + shared[k:] for k in (1, 99, 150, 200)]
    found = {r.doc_id: r for r in drop_repeated_passages(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        assert bytes(found[i].kept) == bytes(b for at, b in enumerate(data) if at not in gone)
        assert {at for s in found[i].removed for at in range(s.start, s.end)} == gone
        assert all(a.end < b.start for a, b in zip(found[i].removed, found[i].removed[1:], strict=False))


def test_search_scores_every_document(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "Tie"]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 200]))) for _ in range(700)]
    texts += [None, "", "...", *texts[:30]]
    items = [("a", " ".join(words[:20])), ("b", "w1 W1 w2"), ("b", "w1 W1 w2"), ("c", "unknown"), ("d", None), ("e", "tie TIE É")]
    asked = spark.createDataFrame(items, "item_id string, text string")
    found = {}
    for r in ranked_search(table(spark, texts), asked).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))

    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [Counter(terms(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    documents, total, held = sum(n > 0 for n in sizes), sum(sizes), Counter(t for c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in enumerate(counts):
            share = 75 + 25 * sizes[i] * documents // total
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * share))
                for t in terms(text) if t in c
            )
            scores += [(-score, i)] if score else []
        assert sorted(found.get(item, [])) == [(k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:20])]


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, ["a"]).where("doc_id < 0")
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert periodic_runs(empty).count() == drop_repeated_passages(empty).count() == ranked_search(empty, items).count() == 0
    assert ranked_search(table(spark, ["b"]), items.where("false")).count() == 0
