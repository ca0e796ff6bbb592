"""Percentage, rounding and mean expressions for reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

_NOISE_DECIMALS = 10


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part * 100.0, total)


def percent_of_total(count_col: str, decimals: int) -> Column:
    """Return each row's percentage of the column total. Single partition: small results only."""
    return F.round(
        percent(F.col(count_col), F.sum(count_col).over(Window.partitionBy())), decimals
    )


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round half up, even when floating-point summation error leaves a value just below a tie."""
    return F.round(F.round(value, _NOISE_DECIMALS), decimals)


def mean_score(decimals: int) -> Column:
    """Return the rounded mean quality score used for every `score_moyen` column."""
    return round_half_up(F.avg("score_qualite"), decimals)
