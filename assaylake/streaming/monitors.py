"""Streaming daily counters. State grows with the number of days, not the number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.cleaning.fields import is_non_numeric_result, is_valid, parse_fields
from assaylake.cleaning.services import service_name
from assaylake.functions.arithmetic import percent
from assaylake.functions.calendar import sampling_day
from assaylake.sources.stores import UpsertedTable
from assaylake.streaming.job import StreamJob

LATE_AFTER_HOURS = 48


def _upsert_counters(
    counters: DataFrame, keys: Sequence[str], out_dir: str
) -> StreamJob:
    """Upsert each batch's changed rows. They hold running totals, so replays are idempotent."""
    spark = counters.sparkSession
    schema = ", ".join(map(" ".join, counters.dtypes))
    table = UpsertedTable(
        spark, f"{out_dir}/counters", schema, keys, partition="year(jour)"
    )
    writer = counters.writeStream.outputMode("update")
    return StreamJob(
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        out_dir,
        table.read,
    )


def monitor_daily_service_activity(raw: DataFrame, out_dir: str) -> StreamJob:
    """Count valid results, and how many of them arrived late, per sampling day and service."""
    valid = parse_fields(raw).filter(is_valid())
    is_late = F.expr(f"recu_le > date_prelevement + INTERVAL {LATE_AFTER_HOURS} HOURS")
    counters = valid.groupBy(
        sampling_day().alias("jour"), service_name().alias("service")
    ).agg(
        F.count("*").alias("nb_resultats"),
        F.count_if(is_late).alias("nb_tardifs"),
        F.max("recu_le").alias("derniere_reception"),
    )
    return _upsert_counters(counters, ["jour", "service"], out_dir)


def monitor_intake_quality(raw: DataFrame, out_dir: str) -> StreamJob:
    """Count data quality issues in the raw rows per arrival day."""
    by_day = parse_fields(raw).groupBy(F.col("recu_le").cast("date").alias("jour"))
    counters = by_day.agg(
        F.count("*").alias("nb_lignes"),
        F.count_if(~is_valid()).alias("nb_invalides"),
        F.count_if(is_non_numeric_result()).alias("nb_valeurs_textuelles"),
        F.count_if(F.isnull("age")).alias("nb_ages_inconnus"),
        F.count_if(F.isnull("service")).alias("nb_services_absents"),
        F.count_if(F.expr("date_prelevement > recu_le")).alias("nb_dates_futures"),
    )
    valid_pct = percent(F.expr("nb_lignes - nb_invalides"), F.col("nb_lignes"))
    return _upsert_counters(
        counters.withColumn("pct_valides", valid_pct), ["jour"], out_dir
    )
