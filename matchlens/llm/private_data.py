"""Personal data in texts, and terms that give it away."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.tables import broadcast_if_small, read_corpus_table, stored
from matchlens.session import ship_package

JOB = "private_data"
KINDS = ["email", "ip", "card", "phone"]

LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
EMAIL_HERE = re.compile(LOCAL)
# A match can only start where a run of its first characters does; looking there alone keeps long runs linear.
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + LOCAL)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Words on either side of a personal value that are looked at as its context.
CONTEXT_WORDS = 8
#: Different contexts in which a term must stand by the same value.
LEAST_CONTEXTS = 3
#: Probability of the value, given the term, from which the term gives it away.
DISCLOSURE = 0.5
LEAST_CHARACTERS = 3
WORD = re.compile(r"[^\W_]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[re.Match]:
    at = 0
    while match := (EMAIL_HERE.match(text, at) if at else None) or EMAIL.search(text, at):
        yield match
        at = match.end()


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every email address, IP address, payment card and phone number."""
    spans = []
    if "@" in text:
        spans += [("email", *m.span()) for m in emails(text)]
    if DIGIT.search(text):
        if text.count(".") >= 3:
            spans += [
                ("ip", *m.span()) for m in IP.finditer(text)
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))
            ]
        for m in CARD.finditer(text):
            digits = NOT_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


def contexts(text: str) -> Iterator[tuple[str, str, int]]:
    """For every personal value: the value, a term near it, and a hash of the words around it."""
    spans = personal_spans(text)
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == "email" else NOT_DIGITS.sub("" if kind != "ip" else ".", text[start:end])
        near = []
        for lo, hi, side in ((max(0, start - 40 * CONTEXT_WORDS), start, slice(-CONTEXT_WORDS, None)), (end, end + 40 * CONTEXT_WORDS, slice(CONTEXT_WORDS))):
            words = [m for m in WORD.finditer(text, lo, min(hi, len(text))) if not any(a < m.end() and m.start() < b for _, a, b in spans)]
            near += [m[0].lower() for m in words[side]]
        around = xxhash.xxh3_64_intdigest(" ".join(near)) >> 1
        for term in {w for w in near if len(w) >= LEAST_CHARACTERS}:
            yield f"{kind}:{value}", term, around


def distinct_words(text: str = "text") -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def document_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Which of ``terms`` (term), all of them rare, each document (id, text) holds: (id, term)."""
    return documents.select("id", F.explode(distinct_words()).alias("word")).join(
        broadcast_if_small(terms), F.col("word") == F.col("term")
    ).select("id", "term")


def texts_per_word(documents: DataFrame) -> DataFrame:
    """In how many different texts (id: hash, text) every word stands: (word, n).

    A text that occurs k times counts as one k-th each time.
    """
    copies = documents.groupBy(F.col("id").alias("copied")).agg(F.count("*").alias("times")).where("times > 1")
    counted = documents.join(broadcast_if_small(stored(copies, JOB)), F.col("id") == F.col("copied"), "left")
    share = F.lit(1.0) / F.coalesce("times", F.lit(1))
    words = counted.select(share.alias("share"), F.explode(distinct_words()).alias("word"))
    return words.groupBy("word").agg(F.round(F.sum("share")).alias("n"))


def revealing_terms(documents: DataFrame) -> DataFrame:
    """Terms that give a personal value away: (term, value, probability).

    Over all documents (id, text), counts the different contexts in which a
    term stands near a value, and the different texts that hold the term
    elsewhere only.  A term reveals a value if there are three or more such
    contexts and they are at least half of both together.  Each context and
    each text counts once, so copies neither prove nor disprove anything.
    """
    documents = documents.where("text is not null").select(F.xxhash64("text").alias("id"), "text")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *found) for i, text in enumerate(batch["text"]) for found in contexts(text.as_py())]
            at, values, terms, around = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.record_batch({
                "id": batch["id"].take(pa.array(at, pa.int64())), "value": pa.array(values, pa.string()),
                "term": pa.array(terms, pa.string()), "around": pa.array(around, pa.int64()),
            })

    near = documents.mapInArrow(pairs, "id long, value string, term string, around long")
    near = stored(
        near.groupBy("value", "term").agg(F.count_distinct("around").alias("contexts"), F.count_distinct("id").alias("together"))
        .where(F.col("contexts") >= LEAST_CONTEXTS),
        JOB,
    )
    # Counted for all words first: common ones stand near many values, and joining their places would multiply rows.
    held = texts_per_word(documents)
    elsewhere = F.greatest(F.col("n") - F.col("together"), F.lit(0))
    return (
        near.join(held, F.col("term") == F.col("word"))
        .select("term", "value", (F.col("contexts") / (F.col("contexts") + elsewhere)).alias("probability"))
        .where(F.col("probability") >= DISCLOSURE)
    )


def find_private_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document and the terms that reveal some.

    Returns (id, text, spans: kind, start and end in characters), spans by kind
    and then by start.  Kinds are email, ip, card, phone and term; a revealing
    term is marked wherever it stands, as it gives the value away without it.
    A null text counts as empty.  Rows without an id have no term spans.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    revealing = stored(revealing_terms(texts).select("term").distinct(), JOB)
    in_documents = document_terms(texts, revealing).groupBy(F.col("id").alias("holder")).agg(F.collect_set("term").alias("terms"))
    rows = texts.join(broadcast_if_small(stored(in_documents, JOB)), F.col("id") == F.col("holder"), "left")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, terms in zip(batch["text"].to_pylist(), batch["terms"].to_pylist(), strict=True):
                spans = personal_spans(text)
                if terms:
                    wanted, taken = set(terms), list(spans)
                    spans += [
                        ("term", *m.span()) for m in WORD.finditer(text)
                        if m[0].lower() in wanted and not any(a < m.end() and m.start() < b for _, a, b in taken)
                    ]
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            kinds = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
            yield pa.record_batch({"id": batch["id"], "text": batch["text"], "spans": pa.array(found, kinds)})

    id_type = texts.schema["id"].dataType.simpleString()
    marked = rows.select("id", "text", "terms").mapInArrow(
        mark, f"id {id_type}, text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    return marked.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "spans")


def sanitized(text: str | Column, spans: str | Column) -> Column:
    """The text with every span replaced by its kind in brackets, as in ``[email]``."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    def part(lo: Column, hi: Column) -> Column:
        return F.substring(text, (lo + 1).cast("int"), F.greatest(hi - lo, F.lit(0)).cast("int"))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    done = F.aggregate(
        ordered,
        F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda s, x: F.struct(
            F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(s["out"], part(s["at"], x["start"]), F.lit("["), x["kind"], F.lit("]"))).alias("out"),
            F.greatest(s["at"], x["end"]).alias("at"),
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], part(done["at"], F.length(text).cast("long"))))


def private_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_private_data(read_corpus_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(of_kind, KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
