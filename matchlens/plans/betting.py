"""Jobs over bookmaker odds, safe bets and the bet ledger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import betting as B
from matchlens.operators import feeds as FD
from matchlens.operators import learning as L
from matchlens.operators import odds as O
from matchlens.operators import pending as PD
from matchlens.operators.arbitrage import arbitrage_windows
from matchlens.operators.matches import match_dataset
from matchlens.operators.ratings import ORDER_KICKOFF, elo_prematch_ratings
from matchlens.operators.stress import stress_test_accounts
from matchlens.plans.common import new_run, open_tables, save, save_split, stored_priced
from matchlens.schema import EVENT_COLUMNS
from matchlens.settings import SAFE_BET_THRESHOLD
from matchlens.sources.league_tables import league_table_exists, read_league_table, write_league_table
from matchlens.workspace import state_folder


def validate_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean and the quarantined quotes in one pass; return the quarantine."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "validate_odds")
    matches = save(match_dataset(t.match_events), os.path.join(folder, "matches"))
    _, quarantined = save_split(O.tag_quotes(t.odds_quotes, matches), os.path.join(folder, "quotes"))
    return quarantined


def _closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return O.closing_odds(t.odds_quotes, match_dataset(t.match_events))


def closing_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _closing(spark, tables_dir)


def best_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.best_odds(_closing(spark, tables_dir))


def bookmaker_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.bookmaker_margin(_closing(spark, tables_dir))


def market_probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.market_probabilities(_closing(spark, tables_dir))


def odds_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return O.odds_movement(t.odds_quotes, match_dataset(t.match_events))


def approx_quote_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.approx_quote_latency(open_tables(spark, tables_dir).odds_quotes)


def _compared(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, DataFrame, str]:
    """Priced matches (stored) and the detailed model-versus-book comparison."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, job)
    matches, priced = stored_priced(spark, t.match_events, folder)
    closing = O.closing_odds(t.odds_quotes, matches)
    return priced, O.compare_odds_detail(priced, closing), folder


def compare_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, compared, _ = _compared(spark, tables_dir, "compare_odds")
    return compared.select(*O.COMPARE_COLUMNS)


def safe_bets_job(spark: SparkSession, tables_dir: str, threshold: float = SAFE_BET_THRESHOLD) -> DataFrame:
    _, compared, _ = _compared(spark, tables_dir, "safe_bets")
    return O.safe_bets(compared, threshold)


def settle_safe_bets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, compared, _ = _compared(spark, tables_dir, "settle_safe_bets")
    return B.settle_safe_bets(O.safe_bets_detail(compared))


def bet_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle the safe bets and write the performance report table."""
    _, compared, folder = _compared(spark, tables_dir, "bet_performance")
    settled = save(B.settle_safe_bets(O.safe_bets_detail(compared)), os.path.join(folder, "settled_safe_bets"))
    return save(B.bet_performance(settled), os.path.join(folder, "performance_report"))


def performance_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    priced, compared, folder = _compared(spark, tables_dir, "performance_consistency")
    settled = save(B.settle_safe_bets(O.safe_bets_detail(compared)), os.path.join(folder, "settled_safe_bets"))
    return B.performance_consistency(priced, settled)


def _settled_ledger(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, job)
    settled = B.settle_ledger_bets(t.bet_ledger, match_dataset(t.match_events))
    return save(settled, os.path.join(folder, "settled_ledger"))


def settle_ledger_bets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every ledger bet and write the settled ledger."""
    return _settled_ledger(spark, tables_dir, "settle_ledger_bets")


def account_bankroll_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.account_bankroll(_settled_ledger(spark, tables_dir, "account_bankroll"))


def roi_by_bookmaker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.roi_by_bookmaker(_settled_ledger(spark, tables_dir, "roi_by_bookmaker"))


def value_threshold_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return and hit rate of value bets per league over a range of thresholds."""
    _, compared, _ = _compared(spark, tables_dir, "value_threshold_curve")
    return O.value_threshold_curve(compared)


def bookmaker_consensus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookmakers' implied probabilities per outcome against the rating model."""
    t = open_tables(spark, tables_dir)
    matches, priced = stored_priced(spark, t.match_events, new_run(spark, "bookmaker_consensus"))
    return O.bookmaker_consensus(priced, O.closing_odds(t.odds_quotes, matches))


def closing_line_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds taken on every ledger bet against the best closing odds of its outcome."""
    t = open_tables(spark, tables_dir)
    matches = match_dataset(t.match_events)
    settled = B.settle_ledger_bets(t.bet_ledger, matches)
    best = O.best_odds(O.closing_odds(t.odds_quotes, matches))
    return B.closing_line_value(settled, best)


def price_pending_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price every match that has not started, at the latest odds."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "price_pending_matches")
    summary = save(PD.summarize_events(t.match_events), os.path.join(folder, "summary"))
    rated = save(
        PD.rate_pending_matches(PD.played_matches(summary), PD.pending_matches(summary)), os.path.join(folder, "rated")
    )
    return PD.price_pending_matches(rated, t.odds_quotes)


def backtest_ensemble_bets_job(spark: SparkSession, tables_dir: str, threshold: float = SAFE_BET_THRESHOLD) -> DataFrame:
    """Bet on the combined predictions of models trained on earlier seasons, and write a report per season."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "backtest_ensemble_bets")
    matches = save(match_dataset(t.match_events), os.path.join(folder, "matches"))
    features = save(
        L.match_features(matches, elo_prematch_ratings(matches, ORDER_KICKOFF)), os.path.join(folder, "features")
    )
    combined = L.ensemble_predictions(L.fold_predictions(features, os.path.join(folder, "predictions")))
    best = O.best_odds(O.closing_odds(t.odds_quotes, matches))
    settled = save(B.bet_on_predictions(combined, best, matches, threshold), os.path.join(folder, "settled_bets"))
    save(B.season_report(settled), os.path.join(folder, "season_report"))
    return settled


def audit_bet_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger bet beside the price quoted when it was placed."""
    t = open_tables(spark, tables_dir)
    return O.audit_bet_prices(t.bet_ledger, t.odds_quotes)


def arbitrage_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods before kick-off in which best odds on all outcomes guaranteed a profit."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "arbitrage_windows")
    kickoffs = save(O.match_kickoffs(match_dataset(t.match_events)), os.path.join(folder, "kickoffs"))
    valid = save(O.quotes_before_kickoff(t.odds_quotes, kickoffs), os.path.join(folder, "valid_quotes"))
    return arbitrage_windows(valid, kickoffs)


def stress_test_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swings of every account's profit and drawdown over random redraws of its bets."""
    return stress_test_accounts(_settled_ledger(spark, tables_dir, "stress_test_accounts"))


def resettle_corrected_bets_job(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Settle anew the bets on re-delivered matches, bring the stored ledger up to date, and return the changes.

    Only matches that a delivery touches are reduced and settled again, once
    from the old and once from the refreshed events.  ``ledger`` is the stored
    settled ledger, by default one for these tables in the workspace; the first
    run writes it whole, and each run replaces the leagues with changed bets.
    """
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "resettle_corrected_bets")
    touched = save(FD.redelivered_matches(t.match_events, t.feed_files), os.path.join(folder, "touched_matches"))
    events = save(t.match_events.join(touched, ["league", "match_id"], "left_semi").select(*EVENT_COLUMNS), os.path.join(folder, "touched_events"))
    bets = t.bet_ledger.join(touched, ["league", "match_id"], "left_semi")
    old = save(B.settle_ledger_bets(bets, match_dataset(events)), os.path.join(folder, "old"))
    new = save(B.settle_ledger_bets(bets, match_dataset(FD.refreshed_events(events, t.feed_files))), os.path.join(folder, "new"))
    changes = save(B.settlement_changes(old, new), os.path.join(folder, "changes"))

    ledger = ledger or os.path.join(state_folder(spark, "resettle_corrected_bets", tables_dir), "settled_ledger")
    if not league_table_exists(spark, ledger):
        write_league_table(B.settle_ledger_bets(t.bet_ledger, match_dataset(t.match_events)), ledger)
    leagues = [r["league"] for r in changes.select("league").distinct().collect()]
    if leagues:
        stored = read_league_table(spark, ledger).where(F.col("league").isin(leagues))
        corrected = new.join(changes.select("bet_id"), "bet_id", "left_semi")
        kept = stored.join(changes.select("bet_id"), "bet_id", "left_anti")
        write_league_table(kept.unionByName(corrected), ledger, leagues)
    return changes
