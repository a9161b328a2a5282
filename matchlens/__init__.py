"""matchlens: football match feed analytics on Spark.

Event logs become match statistics, pre-match Elo ratings, outcome
probabilities and fair odds, compared with bookmaker prices and settled
against placed bets.  Every operator is a DataFrame function that handles
all leagues at once.
"""

__version__ = "0.1.0"
