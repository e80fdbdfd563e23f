"""Transaction feature expressions shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, try_divide, when

from swipewatch.functions.numeric import clip, ratio_or_zero, rounded

NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
MAX_VELOCITY = 120.0
MAX_AMOUNT_RATIO = 50.0


def is_night(hour_of_day: Column) -> Column:
    """Compute ``weekend_flag``, which marks night hours despite its legacy name."""
    return hour_of_day.isin(*NIGHT_HOURS)


def velocity_score(gap_seconds: Column) -> Column:
    """Convert a gap to transactions per hour, capped at ``MAX_VELOCITY``. A zero or null gap returns the cap."""
    return least(try_divide(lit(3600.0), gap_seconds), lit(MAX_VELOCITY))


def amount_zscore(amount: Column, mean: float | None, std: float | None) -> Column:
    return rounded((amount - lit(mean)) / lit(std))


def amount_ratio(
    amount: Column, baseline_amount: Column, global_mean: float | None
) -> Column:
    """Return the clipped ratio of the amount to the account's baseline, or to the global mean if that is zero or null."""
    divisor = when(baseline_amount != 0, baseline_amount).otherwise(lit(global_mean))
    return clip(ratio_or_zero(amount, divisor), 0.0, MAX_AMOUNT_RATIO)


def combined_risk(ratio: Column, velocity: Column, region_risk: Column) -> Column:
    """Compute a heuristic risk score as a weighted sum of amount ratio, velocity and region risk."""
    return 0.45 * ratio + 0.035 * velocity + 2 * region_risk
