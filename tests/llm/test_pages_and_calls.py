"""Pages, URLs, tool calls and the component search on small made-up tables."""

from __future__ import annotations

import time
from itertools import product

import pytest
from matchlens.llm.components import connected_components
from matchlens.llm.html_text import extract_main_text, main_text, minimum_cut
from matchlens.llm.tool_calls import link_tool_calls
from matchlens.llm.url_filter import RULES, filter_urls


def test_components_of_a_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "test")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 109)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "test").count() == 0


def test_minimum_cut_has_the_least_cost():
    odds, edges = [3.0, -1.0, 0.5, -4.0, 1.5], [(0, 1, 2.0), (1, 2, 1.0), (2, 3, 1.5), (3, 4, 1.0), (1, 4, 0.5)]

    def cost(labels):
        given_up = sum(abs(o) for o, content in zip(odds, labels, strict=True) if (o > 0) != content)
        return given_up + sum(w for a, b, w in edges if labels[a] != labels[b])

    assert cost(minimum_cut(odds, edges)) == min(map(cost, product([False, True], repeat=5)))


def test_article_text_without_surroundings(spark):
    page = (
        "<title>T</title><nav><a href=/>Menu</a></nav><div class='cookie-notice'>We use cookies.</div><article><h1>Head</h1>"
        "<p>A &lt;b&gt; text<br>\n next<p>Short.<div class=ad>Buy</div></article><footer>F</footer><script>x='</p>'</script>"
    )
    pages = spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", None)], "page_id long, html string, text string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == ["Head\nA <b> text next\nShort.", "", ""]


def test_head_may_lack_its_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style>\n"
    for body in ("<body><article><p>Text.</article>", "<article><p>Text.</article>", "</head><body><article><p>Text.</article>"):
        assert main_text(head + body) == "Text."
    long = "Text without any element around it, as long as a sentence of an article usually is, or longer."
    assert main_text(head + long) == long


ARTICLE = "<article><h1>Head</h1><p>Text.</p></article>"


@pytest.mark.parametrize(("page", "text"), [
    (f"<div class='site no-sidebar'>{ARTICLE}</div>", "Head\nText."),
    (f"<form>{ARTICLE}<input></form>", "Head\nText."),
    ("<article><section class='social-policy'><p>Policy.</p></section></article>", "Policy."),
    ("<article><p class='notice'>N<h2>Next</h2><p>Text.</article>", "Next\nText."),
    ("<article><ul><li>a<li class='ad'>b<li>c</ul></article>", "a\nc"),
    ("<nav><a>x</a></nav><div><h1>Short</h1><p>One.</p><p>Two.</p></div><footer><p>f</p></footer>", "Short\nOne.\nTwo."),
    (f"{ARTICLE}<section id='comments'><article><p>A reader's view.</p></article></section>", "Head\nText."),
    (f"{ARTICLE}<ol class='comment-list'><li>A reader's view.</ol>", "Head\nText."),
])
def test_surroundings_end_where_the_article_starts(page, text):
    assert main_text(page) == text


def test_long_pages_take_time_in_proportion():
    start = time.monotonic()
    assert main_text("<article><ul>" + "<li>item" * 50_000 + "</ul></article>").count("item") == 50_000
    assert time.monotonic() - start < 30


def test_host_with_very_many_labels_gets_its_verdict(spark):
    host = "a." * 20_000
    pages = spark.createDataFrame([(f"http://{host}bad.net/x", "own"), (f"http://{host}good.net/x", "own")], "url string, host string")
    found = filter_urls(pages, RULES, spark.createDataFrame([("bad.net",)], "host string")).collect()
    assert sorted((r.host[-8:], r.verdict) for r in found) == [(".bad.net", "block"), ("good.net", "allow")]


def test_longest_rule_then_host_list(spark):
    urls = {
        "https://a.Example.org/es/1?x": ("example.org/es/", "block"), "http://example.org/en/2": ("org/", "allow"),
        "http://x.com/de/": ("com/de/", "block"), "http://bad.net/a": (None, "block"), "http://good.net": (None, "allow"),
        "http://bad.net": (None, "block"), "http://a.bad.net?x=1": (None, "block"), "http://notbad.net": (None, "allow"),
        "no url": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = filter_urls(pages, RULES, spark.createDataFrame([("bad.net",), ("unseen.net",)], "host string"))
    assert {r.url: (r.rule, r.verdict) for r in found.collect()} == urls


def test_calls_are_ordered_checked_and_linked(spark):
    # Made-up tool calls: b uses a, c and d use each other.
    calls = [
        (1, 1, "a", "t", '{"b": 1, "a": {"z": 1, "y": 2}}'), (1, 1, "b", "t", '{"a": "$a"}'), (1, 2, "c", "t", '{"a": "$d"}'),
        (1, 2, "d", "t", '{"a": "$c"}'), (1, 3, "e", "u", "x"), (1, 4, "g", "t", '{"b": "x", "q": 2}'), (None, 1, "a", "t", "{}"),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn int, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 3, "a", "late"), (1, 2, "a", "first"), (1, 0, "b", "early")], "conv_id long, turn int, call_id string, content string")
    schemas = spark.createDataFrame([("t", "a", "object", True), ("t", "b", "number", False)], "tool string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {i: r.level for i, r in found.items()} == {"a": 0, "b": 1, "c": None, "d": None, "e": 0, "g": 0}
    assert found["a"].json == '{"arguments":{"a":{"y":2,"z":1},"b":1},"id":"a","name":"t","result":"first"}'
    assert not found["b"].answered and found["e"]["errors"] == ["arguments are no object", "unknown tool"]
    assert found["g"]["errors"] == ["missing parameter a", "unknown parameter q", "wrong type of b"]
