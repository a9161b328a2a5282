"""Bookmaker odds: validation, closing prices and comparisons with the model.

Quote copies (the same quote_id sent twice) are identical rows, so every
operator that only takes maxima, minima or distinct counts is immune to
them and needs no de-duplication shuffle; only the quarantine, which lists
quotes, removes copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import ntz_as_utc, seconds_between, trim_space
from matchlens.operators.pricing import probability_of
from matchlens.operators.running import running_max
from matchlens.schema import MATCH_KEY
from matchlens.settings import SAFE_BET_THRESHOLD

QUOTE_COLUMNS = ["quote_id", "bookmaker", "league", "match_id", "outcome", "odds", "quoted_at", "received_at"]
BOOK_KEY = ["league", "match_id", "bookmaker", "outcome"]


def normalize_outcome(outcome: Column) -> Column:
    """H/HOME, D/DRAW, A/AWAY after trimming and upper-casing; anything else null."""
    u = F.upper(trim_space(outcome))
    return (
        F.when(u.isin("H", "HOME"), F.lit("H"))
        .when(u.isin("D", "DRAW"), F.lit("D"))
        .when(u.isin("A", "AWAY"), F.lit("A"))
    )


def usable_quotes(quotes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quotes with a readable outcome and odds above 1, with the outcome normalized; the match need not be known.

    ``keep`` names columns to carry along.
    """
    read = quotes.withColumn("outcome", normalize_outcome(F.col("outcome")))
    return read.where(F.col("outcome").isNotNull() & (F.col("odds") > 1.0)).select(*QUOTE_COLUMNS[:-1], *keep)


def match_kickoffs(matches: DataFrame) -> DataFrame:
    """Kick-off instant per (league, match_id): the earliest kick-off of its match rows, read as UTC."""
    return matches.groupBy("league", "match_id").agg(ntz_as_utc(F.min("kickoff_ts")).alias("kickoff"))


def _checked(quotes: DataFrame, kickoffs: DataFrame) -> DataFrame:
    q = quotes.withColumn("_outcome", normalize_outcome(F.col("outcome")))
    q = q.join(kickoffs, ["league", "match_id"], "left")
    reason = (
        F.when(F.col("_outcome").isNull(), F.lit("bad_outcome"))
        .when(F.col("odds").isNull() | (F.col("odds") <= 1.0), F.lit("bad_odds"))
        .when(F.col("kickoff").isNull(), F.lit("unknown_match"))
        .when(F.col("quoted_at") > F.col("kickoff"), F.lit("after_kickoff"))
    )
    return q.withColumn("reason", reason)


def tag_quotes(quotes: DataFrame, matches: DataFrame) -> DataFrame:
    """Every distinct quote with ``reason``: its first failing check, null when usable."""
    checked = _checked(quotes.dropDuplicates(["quote_id"]), match_kickoffs(matches))
    return checked.select(*QUOTE_COLUMNS, "reason")


def validate_odds(quotes: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct quotes that fail a check, with the first failing one as ``reason``."""
    return tag_quotes(quotes, matches).where(F.col("reason").isNotNull())


def valid_quotes(quotes: DataFrame, matches: DataFrame) -> DataFrame:
    """Usable quotes with the outcome normalized (copies not removed)."""
    return quotes_before_kickoff(quotes, match_kickoffs(matches))


def quotes_before_kickoff(quotes: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """The same for known kick-offs (league, match_id, kickoff)."""
    checked = _checked(quotes, kickoffs)
    return checked.where(F.col("reason").isNull()).select(
        "quote_id", "bookmaker", "league", "match_id", F.col("_outcome").alias("outcome"), "odds", "quoted_at"
    )


def closing_odds_from_valid(valid: DataFrame) -> DataFrame:
    """Last valid price per (league, match, bookmaker, outcome); ties to the larger quote_id."""
    last = valid.groupBy(*BOOK_KEY).agg(F.max(F.struct("quoted_at", "quote_id", "odds")).alias("_q"))
    return last.select(
        *BOOK_KEY,
        F.col("_q.odds").alias("book_odds"),
        F.col("_q.quoted_at").alias("quoted_at"),
        F.col("_q.quote_id").alias("quote_id"),
    )


def closing_odds(quotes: DataFrame, matches: DataFrame) -> DataFrame:
    """Each bookmaker's last valid pre-kick-off price per match and outcome."""
    return closing_odds_from_valid(valid_quotes(quotes, matches))


def best_odds(closing: DataFrame) -> DataFrame:
    """Highest closing price per match and outcome (ties to the smallest bookmaker name)."""
    best = closing.groupBy("league", "match_id", "outcome").agg(
        F.min(F.struct((-F.col("book_odds")).alias("neg"), F.col("bookmaker"))).alias("_b"),
        F.count(F.lit(1)).alias("bookmakers"),
    )
    return best.select(
        "league",
        "match_id",
        "outcome",
        (-F.col("_b.neg")).alias("book_odds"),
        F.col("_b.bookmaker").alias("bookmaker"),
        "bookmakers",
    )


def _three_way(closing: DataFrame) -> DataFrame:
    wide = closing.groupBy("league", "match_id", "bookmaker").agg(
        F.max(F.when(F.col("outcome") == "H", F.col("book_odds"))).alias("_h"),
        F.max(F.when(F.col("outcome") == "D", F.col("book_odds"))).alias("_d"),
        F.max(F.when(F.col("outcome") == "A", F.col("book_odds"))).alias("_a"),
    )
    return wide.where(F.col("_h").isNotNull() & F.col("_d").isNotNull() & F.col("_a").isNotNull())


def bookmaker_margin(closing: DataFrame) -> DataFrame:
    """Overround of each bookmaker's closing three-way book."""
    w = _three_way(closing)
    s = F.lit(1.0) / F.col("_h") + F.lit(1.0) / F.col("_d") + F.lit(1.0) / F.col("_a")
    return w.select("league", "match_id", "bookmaker", (s - F.lit(1.0)).alias("overround"))


def market_probabilities(closing: DataFrame) -> DataFrame:
    """Bookmaker-implied probabilities with the margin removed."""
    w = _three_way(closing).withColumn(
        "_s", F.lit(1.0) / F.col("_h") + F.lit(1.0) / F.col("_d") + F.lit(1.0) / F.col("_a")
    )
    return w.select(
        "league",
        "match_id",
        "bookmaker",
        ((F.lit(1.0) / F.col("_h")) / F.col("_s")).alias("p_home"),
        ((F.lit(1.0) / F.col("_d")) / F.col("_s")).alias("p_draw"),
        ((F.lit(1.0) / F.col("_a")) / F.col("_s")).alias("p_away"),
    )


def odds_movement(quotes: DataFrame, matches: DataFrame) -> DataFrame:
    """Opening against closing price per bookmaker, match and outcome, in one aggregation."""
    valid = valid_quotes(quotes, matches)
    moved = valid.groupBy(*BOOK_KEY).agg(
        F.min(F.struct("quoted_at", "quote_id", "odds")).alias("_open"),
        F.max(F.struct("quoted_at", "quote_id", "odds")).alias("_close"),
        F.count_distinct("quote_id").alias("snapshots"),
    )
    return moved.select(
        *BOOK_KEY,
        F.col("_open.odds").alias("opening_odds"),
        F.col("_close.odds").alias("closing_odds"),
        "snapshots",
        (F.col("_close.odds") / F.col("_open.odds") - F.lit(1.0)).alias("change"),
    )


COMPARE_COLUMNS = [*MATCH_KEY, "bookmaker", "outcome", "model_p", "model_odds", "book_odds", "edge"]


def compare_odds_detail(priced: DataFrame, closing: DataFrame) -> DataFrame:
    """Model against bookmaker per outcome; carries kick-off and result for settlement."""
    pairs = priced.select(*MATCH_KEY, "kickoff_ts", "result", "p_home", "p_draw", "p_away").join(
        closing.select("league", "match_id", "bookmaker", "outcome", "book_odds"), ["league", "match_id"]
    )
    model_p = probability_of(F.col("outcome"))
    out = pairs.withColumn("model_p", model_p).where(F.col("model_p") > 0)
    return out.select(
        *MATCH_KEY,
        "bookmaker",
        "outcome",
        "model_p",
        (F.lit(1.0) / F.col("model_p")).alias("model_odds"),
        "book_odds",
        (F.col("model_p") * F.col("book_odds") - F.lit(1.0)).alias("edge"),
        "kickoff_ts",
        "result",
    )


def compare_odds(priced: DataFrame, closing: DataFrame) -> DataFrame:
    """Model odds beside each bookmaker's closing odds with the model's edge."""
    return compare_odds_detail(priced, closing).select(*COMPARE_COLUMNS)


def safe_bets_detail(compared: DataFrame, threshold: float = SAFE_BET_THRESHOLD) -> DataFrame:
    """Compared outcomes passing either reading of the betting rule, tagged with ``rule``.

    ``value`` (the prose): model_p * book_odds >= threshold.
    ``literal`` (the formula): model_odds >= threshold * book_odds.
    """
    t = F.lit(threshold)
    rules = F.filter(
        F.array(
            F.when(F.col("model_p") * F.col("book_odds") >= t, F.lit("value")),
            F.when(F.col("model_odds") >= t * F.col("book_odds"), F.lit("literal")),
        ),
        lambda r: r.isNotNull(),
    )
    return compared.withColumn("rule", F.explode(rules))


def safe_bets(compared: DataFrame, threshold: float = SAFE_BET_THRESHOLD) -> DataFrame:
    out = safe_bets_detail(compared, threshold)
    return out.select(*MATCH_KEY, "bookmaker", "outcome", "rule", "model_p", "model_odds", "book_odds", "edge")


def quotes_at_placement(bets: DataFrame, quotes: DataFrame) -> DataFrame:
    """For every bet, the latest usable quote of its bookmaker, match and outcome when it was placed.

    Bets and quotes are put in one order of time, and each bet takes the
    greatest quote up to it.  The running maximum works by day, so a match that
    most quotes are for is spread over tasks.  Adds ``quoted`` (quoted_at,
    quote_id, odds), null where there was no quote; ties go to the larger id.
    """
    offered = usable_quotes(quotes).select(
        *BOOK_KEY, F.col("quoted_at").alias("_at"), F.lit(0).alias("_kind"),
        F.struct("quoted_at", "quote_id", "odds").alias("_quote"),
    )
    placed = bets.select(*BOOK_KEY, F.col("placed_at").alias("_at"), F.lit(1).alias("_kind"), F.struct("*").alias("_bet"))
    together = offered.unionByName(placed, allowMissingColumns=True)
    day = F.date_trunc("day", F.col("_at"))
    found = running_max(together, BOOK_KEY, [F.col("_at"), F.col("_kind")], day, "_quote", "quoted")
    return found.where("_kind = 1").select("_bet.*", "quoted")


def audit_bet_prices(bets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every ledger bet beside the price that was quoted when it was placed, with double submissions marked.

    Bets that agree in everything but their id and the time within a second
    are one submission; all but the smallest id name that one.
    """
    same = Window.partitionBy(
        *[c for c in bets.columns if c not in ("bet_id", "placed_at")], F.date_trunc("second", F.col("placed_at"))
    )
    marked = bets.withColumn("_first", F.min("bet_id").over(same))
    audited = quotes_at_placement(marked, quotes)
    return audited.select(
        "bet_id", "account", "placed_at", "odds_taken",
        F.col("quoted.quote_id").alias("quote_id"), F.col("quoted.quoted_at").alias("quoted_at"),
        F.col("quoted.odds").alias("quoted_odds"), (F.col("odds_taken") / F.col("quoted.odds") - 1.0).alias("slippage"),
        F.nullif("_first", "bet_id").alias("double_of"),
    )


def approx_quote_latency(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay quantiles per bookmaker over distinct quotes."""
    distinct = quotes.dropDuplicates(["quote_id"])
    delay = seconds_between(F.col("quoted_at"), F.col("received_at"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return distinct.groupBy("bookmaker").agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q")).select(
        "bookmaker",
        "quotes",
        F.col("_q")[0].alias("q50"),
        F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"),
    )


THRESHOLDS = (1.00, 1.05, 1.10, 1.15, 1.20, 1.25, 1.30)


def value_threshold_curve(compared: DataFrame, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Return of unit-stake value bets per league as the betting threshold varies.

    Each compared outcome is tried against every threshold of the (short,
    fixed) list in the same pass; a bet counts where model_p * book_odds
    reaches the threshold.  Shows what the 1.10 rule costs or earns against
    stricter and looser ones.
    """
    tried = compared.select(
        "league",
        (F.col("model_p") * F.col("book_odds")).alias("_value"),
        (F.col("outcome") == F.col("result")).alias("_won"),
        "book_odds",
        F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"),
    ).where(F.col("_value") >= F.col("threshold"))
    profit = F.when(F.col("_won"), F.col("book_odds") - F.lit(1.0)).otherwise(F.lit(-1.0))
    return tried.groupBy("league", "threshold").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if("_won").alias("wins"),
        F.avg(F.col("_won").cast("double")).alias("hit_rate"),
        F.sum(profit).alias("profit"),
        F.avg(profit).alias("roi"),
    )


def bookmaker_consensus(priced: DataFrame, closing: DataFrame) -> DataFrame:
    """Spread of the bookmakers' margin-free probabilities per outcome, beside the model's.

    One row per priced match row and outcome with at least one bookmaker
    pricing all three outcomes: how many books, their mean, spread and range
    of implied probability, the model probability and the gap between them.
    """
    implied = market_probabilities(closing)
    per_outcome = implied.select(
        "league",
        "match_id",
        F.inline(
            F.array(
                F.struct(F.lit("H").alias("outcome"), F.col("p_home").alias("p")),
                F.struct(F.lit("D").alias("outcome"), F.col("p_draw").alias("p")),
                F.struct(F.lit("A").alias("outcome"), F.col("p_away").alias("p")),
            )
        ),
    )
    market = per_outcome.groupBy("league", "match_id", "outcome").agg(
        F.count(F.lit(1)).alias("bookmakers"),
        F.avg("p").alias("market_p"),
        F.stddev_samp("p").alias("market_p_std"),
        F.min("p").alias("market_p_min"),
        F.max("p").alias("market_p_max"),
    )
    rows = priced.select(*MATCH_KEY, "p_home", "p_draw", "p_away").join(market, ["league", "match_id"])
    model_p = probability_of(F.col("outcome"))
    return rows.select(
        *MATCH_KEY,
        "outcome",
        "bookmakers",
        "market_p",
        "market_p_std",
        "market_p_min",
        "market_p_max",
        model_p.alias("model_p"),
        (model_p - F.col("market_p")).alias("gap"),
    )
