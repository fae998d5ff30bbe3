"""Sigmoid, logit and log loss expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, exp, greatest, least, lit, log, when

# Clip probabilities to [epsilon, 1 - epsilon] to keep their logarithms finite.
_EPSILON = 1e-6


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability strictly between 0 and 1."""
    return _clip_probability(1 / (1 + exp(-log_odds)))


def logit(probability: Column) -> Column:
    """Convert a probability to log-odds, clipping it to keep the result finite."""
    return -log(1 / _clip_probability(probability) - 1)


def log_loss(probability: Column, label: Column) -> Column:
    """Return an aggregate expression for the mean log loss of ``probability`` against the boolean ``label``."""
    return -avg(
        log(_clip_probability(when(label, probability).otherwise(1 - probability)))
    )


def _clip_probability(probability: Column) -> Column:
    return greatest(lit(_EPSILON), least(lit(1 - _EPSILON), probability))
