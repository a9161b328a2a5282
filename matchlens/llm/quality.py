"""Document quality by weak supervision: rules vote, and their votes are weighed by estimated accuracy."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.tables import broadcast_if_small, read_corpus_table, stored

JOB = "quality"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A text with fewer words is rejected outright.
LEAST_WORDS = 20
#: Words that stand in a window of this many words found twice in a text count as repeated.
WINDOW = 8
GOOD, BAD, ABSTAIN = "good", "bad", "abstain"
#: Beginning of the estimation: share of good documents, and how often a rule casts each vote on good and on bad ones.
START_GOOD = 0.8
START_CHANCES = {GOOD: (0.60, 0.20), BAD: (0.02, 0.30), ABSTAIN: (0.38, 0.50)}
#: Documents of each class that the beginning counts for, so that a small table doesn't overturn it.
START_WEIGHT = 50.0

#: Measures of one text, by name.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def votes() -> dict[str, Column]:
    """What each rule says about a measured text: good, bad or abstain.

    Most rules know one kind of bad text and abstain on all others.
    """

    def rule(bad: str, good: str = "false") -> Column:
        return F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)

    return {
        "prose": rule("100 * n_plain_words < 80 * n_words", "100 * n_plain_words >= 95 * n_words"),
        "symbols": rule("100 * n_symbols > 3 * word_chars"),
        "capitals": rule("100 * n_capitals > 30 * word_chars"),
        "exclamations": rule("10 * n_exclamations > n_words"),
        "repetition": rule("100 * n_repeat_words > 15 * n_words", "n_repeat_words = 0"),
        "stutter": rule("n_words >= 20 and 100 * n_word_pairs < 50 * n_words"),
        "lines": rule("10 * n_dup_lines > 3 * n_lines"),
        "word_length": rule("word_chars < 2 * n_words or word_chars > 15 * n_words"),
        "length": rule("n_words < 20", "n_words >= 50"),
    }


def _pairs(values: str, step: int) -> Column:
    """Hashes of twice as long windows, from hashes of windows that start ``step`` words apart."""
    n = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, step + 1, n), lambda a, b: F.xxhash64(a, b))


def _covered_words() -> Column:
    """Words in the windows whose hash in ``h8`` occurs more than once."""
    placed = F.sort_array(F.transform("h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size("h8") - 1
    first = F.zip_with(
        F.slice(placed, 1, n), F.slice(placed, 2, n), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    repeated = F.sort_array(F.array_distinct(F.flatten(F.filter(first, lambda x: x.isNotNull()))))
    # A window covers its words up to the start of the next repeated window.
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"), i.alias("last")),
    )
    return covered["words"]


def measured(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row as a struct ``row``, with the measures of its text beside it.

    The steps are separate selections because each array is used more than
    once.  A null text is measured like an empty one: all zeros.
    """
    text = F.coalesce(F.col(f"row.{text_col}").cast("string"), F.lit(""))
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    return (
        documents.select(F.struct("*").alias("row"))
        .select("row", text.alias("text"))
        .select(
            "row",
            "text",
            F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
            F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
        )
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            without(r"[A-Z]+").alias("n_capitals"),
            without(r"!+").alias("n_exclamations"),
            F.size(F.filter("words", lambda w: w.rlike(r"^[\p{L}\p{N}]+[\p{L}\p{N}'’-]*[.,;:?]?$"))).alias("n_plain_words"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("h1"),
        )
        .withColumn("h2", _pairs("h1", 1))
        .withColumn("n_word_pairs", F.size(F.array_distinct("h2")))
        .withColumn("h4", _pairs("h2", 2))
        .withColumn("h8", _pairs("h4", 4))
        .withColumn(
            "n_repeat_words",
            F.when(F.size(F.array_distinct("h8")) == F.size("h8"), 0).otherwise(_covered_words()).cast("long"),
        )
        .drop("h1", "h2", "h4", "h8")
    )


@dataclass(frozen=True)
class VoteModel:
    """Log-odds that a document is good: a prior, and what each vote of each rule adds."""

    prior: float
    weights: dict[str, dict[str, float]]

    def probability(self) -> Column:
        """Posterior probability that the measured row is good."""
        odds = F.lit(self.prior)
        for name, vote in votes().items():
            for cast, weight in self.weights[name].items():
                odds = odds + F.when(vote == cast, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(rows: DataFrame, rounds: int = 100) -> VoteModel:
    """Estimate from how the rules agree how often each errs, without labels.

    Spark counts the distinct combinations of votes over all rows; there are at
    most three to the power of the number of rules, however many rows.
    Expectation-maximisation on the counts alternates between the probability
    that a combination is good and the rules' chances of each vote on good and
    on bad documents.  An empty table leaves the starting values.
    """
    names = list(votes())
    counts = rows.select(*(v.alias(n) for n, v in votes().items())).groupBy(*names).count().collect()
    patterns = [({n: row[n] for n in names}, row["count"]) for row in counts]
    total = sum(n for _, n in patterns)

    def log_odds(good_share: float, chances: dict) -> tuple[float, dict]:
        weights = {n: {vote: math.log(g / b) for vote, (g, b) in chances[n].items()} for n in names}
        return math.log(good_share / (1 - good_share)), weights

    prior, weights = log_odds(START_GOOD, dict.fromkeys(names, START_CHANCES))
    for _ in range(rounds if total else 0):
        good = [1 / (1 + math.exp(-prior - sum(weights[n][p[n]] for n in names))) for p, _ in patterns]
        n_good = sum(g * n for g, (_, n) in zip(good, patterns, strict=True))
        chances = {}
        for name in names:
            tally = {vote: [START_WEIGHT * c for c in chance] for vote, chance in START_CHANCES.items()}
            for g, (p, n) in zip(good, patterns, strict=True):
                tally[p[name]][0] += n * g
                tally[p[name]][1] += n * (1 - g)
            chances[name] = {
                v: (a / (n_good + START_WEIGHT), b / (total - n_good + START_WEIGHT)) for v, (a, b) in tally.items()
            }
        prior, weights = log_odds((n_good + 1) / (total + 2), chances)
    return VoteModel(prior, weights)


def judged(rows: DataFrame, model: VoteModel) -> DataFrame:
    """Add base_failed, the probability of being good, and kept to measured rows."""
    failed = (F.col("n_words") < LEAST_WORDS) | F.expr("100 * n_repeat_words > 30 * n_words")
    return (
        rows.withColumn("base_failed", failed)
        .withColumn("good_probability", model.probability())
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
    )


def score_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, quality probability and verdict of every document.

    A document fails outright with fewer than 20 words or with more than 30 %
    of its words in repeated windows; the others are kept if the weighed votes
    make them more likely good than bad.  Null and empty texts have no words
    and fail.  Repeated rows and rows without an id are judged each.
    """
    rows = measured(documents.select(id_col, text_col), text_col)
    rows = stored(rows.select(F.col(f"row.{id_col}").alias(id_col), *(c for c in rows.columns if c != "row")), JOB)
    return judged(rows, fit_votes(rows))


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """The documents that :func:`score_quality` keeps; rows that share an id are judged by their own texts."""
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    scored = score_quality(documents.select(key.alias("doc_id"), "text"))
    rejected = stored(scored.where("not kept").select("doc_id.*").distinct(), JOB)
    same = documents["doc_id"].eqNullSafe(rejected["id"]) & (F.xxhash64(documents["text"]) == rejected["text_key"])
    return documents.join(broadcast_if_small(rejected), same, "left_anti")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    scored = score_quality(read_corpus_table(spark, tables_dir, "documents"))
    return scored.select("doc_id", *MEASURES, "base_failed", "kept", "good_probability")
