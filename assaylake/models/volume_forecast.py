"""Forecast the daily number of analyses per service.

Daily volume is modelled as the service's recent level times a weekday factor and a month factor.
The factors are shared by all services, since small ones have too few active days to fit their own.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.calendar import sampling_day
from assaylake.operators.distributions import count_values
from assaylake.operators.sizing import materialize

HALF_LIFE_DAYS = 180

# Pseudo-count that shrinks each factor towards 1, as if this many results showed no seasonality.
_PRIOR_RESULT_COUNT = 500


def _recency_weight(start: date) -> Column:
    """Return a day's exponential decay weight in the level estimate; null from `start` onward."""
    age_days = F.datediff(F.lit(start), "jour")
    return F.when(age_days > 0, F.pow(0.5, age_days / HALF_LIFE_DAYS))


def _compute_day_factors(history: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each forecast day's multiplier for a service's weighted historical volume.

    The windows run over one row per calendar day, including days without results.
    """
    days = history.agg(F.sequence(F.min("jour"), F.lit(end)).alias("days"))
    totals = history.groupBy("jour").agg(F.sum("n").alias("n"))
    calendar = days.select(F.explode("days").alias("jour")).join(totals, "jour", "left")

    volume = F.when(F.col("jour") < start, F.zeroifnull("n"))
    mean_volume = F.avg(volume).over(Window.partitionBy())

    def compute_factor(period: Column) -> Column:
        period_window = Window.partitionBy(period)
        observed = F.zeroifnull(F.sum(volume).over(period_window))
        expected = F.count(volume).over(period_window) * mean_volume
        return (observed + _PRIOR_RESULT_COUNT) / (expected + _PRIOR_RESULT_COUNT)

    seasonal = calendar.withColumn(
        "season", compute_factor(F.dayofweek("jour")) * compute_factor(F.month("jour"))
    )
    exposure = F.sum(F.col("season") * _recency_weight(start)).over(
        Window.partitionBy()
    )
    factors = seasonal.select("jour", (F.col("season") / exposure).alias("factor"))
    return factors.filter(F.col("jour") >= start)


def forecast_volumes(results: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast `days` days from `start` for every service with earlier results.

    Results on or after `start` do not affect `volume_prevu`; they are reported as `volume_reel`.
    """
    end = start + timedelta(days=days - 1)
    daily_counts = materialize(
        count_values(results, "service", sampling_day().alias("jour"))
    ).frame
    history = daily_counts.filter(F.col("jour") < start)
    levels = history.groupBy("service").agg(
        F.sum(F.col("n") * _recency_weight(start)).alias("level")
    )
    return (
        levels.withColumn("jour", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(_compute_day_factors(history, start, end), "jour")
        .join(daily_counts, ["service", "jour"], "left")
        .selectExpr(
            "service",
            "jour",
            "zeroifnull(n) AS volume_reel",
            "level * factor AS volume_prevu",
        )
    )
