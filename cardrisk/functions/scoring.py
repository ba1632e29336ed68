"""Scoring rules: the fraud decision, risk levels, prediction records.

A scorer is anything that yields a fraud probability column. Two kinds exist:
the fixed stand-in below, a plain expression with exactly known output, and a
fitted model (see ``cardrisk.operators.model``). Everything downstream of the
probability -- decision, risk level, rounding -- is shared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.functions.features import band

#: A transaction is predicted fraud when its probability is strictly above this.
DECISION_THRESHOLD = 0.5
#: Risk level edges on the unrounded probability, and the level names.
RISK_EDGES = (0.3, 0.7)
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
#: Decimal places of the published fraud probability.
PROBABILITY_PLACES = 4


def stand_in_margin(amount: Column, hour: Column) -> Column:
    """Log-odds of the fixed stand-in scorer.

    ``-3 + (amount > 500 ? 2.5 : -0.5) + (hour <= 5 ? 2 : 0) + (amount >= 800 ? 0.75 : 0)``
    """
    return (F.lit(-3.0)
            + F.when(amount > F.lit(500.0), F.lit(2.5)).otherwise(F.lit(-0.5))
            + F.when(hour <= F.lit(5), F.lit(2.0)).otherwise(F.lit(0.0))
            + F.when(amount >= F.lit(800.0), F.lit(0.75)).otherwise(F.lit(0.0)))


def stand_in_probability(amount: Column, hour: Column) -> Column:
    """Fraud probability of the stand-in scorer: the logistic of its margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-stand_in_margin(amount, hour)))


def fraud_decision(p: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """True when ``p > threshold`` (strictly)."""
    return p > F.lit(threshold)


def risk_level(p: Column) -> Column:
    """``LOW`` below 0.3, ``MEDIUM`` below 0.7, else ``HIGH``; use the unrounded p."""
    return band(p, RISK_EDGES, RISK_LEVELS)


def result_label(decision: Column) -> Column:
    """``fraud`` for a positive decision, ``legit`` otherwise."""
    return F.when(decision, F.lit("fraud")).otherwise(F.lit("legit"))


def prediction_values(p: Column, threshold: float = DECISION_THRESHOLD) -> dict[str, Column]:
    """``is_fraud``, ``fraud_probability`` and ``risk_level`` expressions, by name.

    Decision and level use the unrounded probability; only the published
    probability is rounded.
    """
    return {"is_fraud": fraud_decision(p, threshold),
            "fraud_probability": F.round(p, PROBABILITY_PLACES),
            "risk_level": risk_level(p)}


def prediction_columns(p: Column, threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """The prediction record columns of :func:`prediction_values`, aliased."""
    return [c.alias(name) for name, c in prediction_values(p, threshold).items()]


def money(amount: Column) -> Column:
    """An amount as exact cents, for sums that must not drift."""
    return amount.cast("decimal(18,2)")


def cents(amount: Column) -> Column:
    """An amount as exact cents; null where it is not finite or has no exact place."""
    return F.when(is_finite(amount), amount.try_cast("decimal(28,2)"))


def money_sum(amount: Column) -> Column:
    """Exact sum of amounts in cents; 0 when there is nothing to add."""
    return F.coalesce(F.sum(amount.cast("decimal(28,2)")), F.lit(0).cast("decimal(38,2)")).cast("decimal(18,2)")


def is_finite(x: Column) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))
