"""Arithmetic on log-odds, probabilities and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def flag(churn_probability: Column, threshold: float) -> Column:
    """Return 1 if the probability is at or above the threshold, else 0."""
    return (churn_probability >= threshold).cast("int")


def log_loss(log_odds: Column, label: Column) -> Column:
    """Return the negative log-likelihood of the label, numerically stable for extreme scores."""
    neg_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return total(F.when(condition, F.col(column)))
