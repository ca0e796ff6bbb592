"""Model backtests: train before a cutoff, then return later predictions with the ground truth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.calendar import timestamp_ntz_literal
from assaylake.models.label_matcher import match_labels
from assaylake.models.missing_service import has_service, suggest_services
from assaylake.models.volume_forecast import forecast_volumes
from assaylake.sources.tables import read_history, read_table


def learned_label_matcher(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Train on technicians' label reviews before `cutoff` and predict later review outcomes."""
    reviews = read_table(spark, data_dir, "label_reviews")
    is_training = F.col("revu_le") < timestamp_ntz_literal(cutoff)
    return match_labels(
        reviews.filter(is_training), reviews.filter(~is_training).drop("revu_le")
    )


def learned_missing_service(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the service for samples missing one and, as a holdout, loads from `cutoff` onward."""
    results = read_history(spark, data_dir)
    is_training = has_service() & (F.col("charge_le") < timestamp_ntz_literal(cutoff))
    return suggest_services(results.filter(is_training), results.filter(~is_training))


def learned_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1), days: int = 28
) -> DataFrame:
    """Forecast daily analysis volume per service for laboratory capacity planning."""
    return forecast_volumes(read_history(spark, data_dir), cutoff, days)
