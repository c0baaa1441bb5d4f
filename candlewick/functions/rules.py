"""Decision rules and report labels as column expressions.

All comparisons happen in double arithmetic: ``0.58 * 100`` is
``57.99999999999999`` in doubles, so a probability of exactly 0.58 is HOLD.
Every rule returns NULL on NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the decision rules.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0
MIN_CONFIDENCE = 58.0
TREND_THRESHOLD = 0.02


def rsi_zone(rsi: Column, high: float = RSI_OVERBOUGHT, low: float = RSI_OVERSOLD) -> Column:
    """'overbought' above ``high``, 'oversold' below ``low``, else 'neutral'."""
    return (
        F.when(rsi.isNull(), F.lit(None).cast("string"))
        .when(rsi > high, F.lit("overbought"))
        .when(rsi < low, F.lit("oversold"))
        .otherwise(F.lit("neutral"))
    )


def confidence(prob_down: Column, prob_up: Column) -> Column:
    """Larger class probability times 100, in doubles."""
    return F.greatest(prob_down, prob_up) * F.lit(100.0)


def signal(conf: Column, prob_up: Column, min_confidence: float = MIN_CONFIDENCE) -> Column:
    """HOLD below the confidence floor, else BUY if up is more likely, else SELL."""
    return (
        F.when(conf.isNull() | prob_up.isNull(), F.lit(None).cast("string"))
        .when(conf < min_confidence, F.lit("HOLD"))
        .when(prob_up > 0.5, F.lit("BUY"))
        .otherwise(F.lit("SELL"))
    )


def trend_advice(trend: Column, threshold: float = TREND_THRESHOLD) -> Column:
    """BUY above ``threshold``, SELL below ``-threshold``, else WAIT.

    Independent of the model signal, so the two may disagree.
    """
    return (
        F.when(trend.isNull(), F.lit(None).cast("string"))
        .when(trend > threshold, F.lit("BUY"))
        .when(trend < -threshold, F.lit("SELL"))
        .otherwise(F.lit("WAIT"))
    )


def direction(change_pct: Column) -> Column:
    """'up' for a change of 0 or more, 'down' below 0, NULL for NULL."""
    return (
        F.when(change_pct.isNull(), F.lit(None).cast("string"))
        .when(change_pct >= 0, F.lit("up"))
        .otherwise(F.lit("down"))
    )


def _fixed(value: Column, places: int) -> Column:
    """Fixed decimals with half-even rounding of the exact binary value, no
    thousands separator."""
    return F.regexp_replace(F.format_number(value, places), ",", "")


def price_label(price: Column) -> Column:
    """'$' then the price with comma thousands and 2 decimals, whatever the currency."""
    return F.when(price.isNotNull(), F.concat(F.lit("$"), F.format_number(price, 2)))


def change_label(change_pct: Column) -> Column:
    """Arrow for the sign, then the absolute change with 2 decimals and '%'."""
    arrow = F.when(change_pct >= 0, F.lit("▲ ")).otherwise(F.lit("▼ "))
    return F.when(
        change_pct.isNotNull(), F.concat(arrow, _fixed(F.abs(change_pct), 2), F.lit("%"))
    )


def confidence_label(conf: Column) -> Column:
    """Confidence with 1 decimal and '%'."""
    return F.when(conf.isNotNull(), F.concat(_fixed(conf, 1), F.lit("%")))


def signed_pct_label(pct: Column) -> Column:
    """2 decimals and '%', a minus sign only when negative."""
    return F.when(pct.isNotNull(), F.concat(_fixed(pct, 2), F.lit("%")))
