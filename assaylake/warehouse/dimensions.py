"""Full and incremental builds of the test, service and date dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.calendar import calendar_columns, sampling_day
from assaylake.operators.ordering import with_row_numbers


def _assign_surrogate_keys(
    members: DataFrame,
    name: str,
    id_name: str,
    order_by: Sequence[str],
    known: DataFrame | None,
) -> DataFrame:
    members = members.filter(F.isnotnull(name))
    max_id = 0
    if known is not None:
        members = members.join(known, name, "left_anti")
        max_id = known.agg(F.max(id_name)).first()[0] or 0
    numbered = with_row_numbers(members, order_by, id_name, after=max_id)
    return numbered.withColumn(id_name, F.col(id_name).cast("int"))


def label_members(
    results: DataFrame,
    name: str,
    id_name: str,
    appearance: str = "charge_le",
    known: DataFrame | None = None,
) -> DataFrame:
    """Assign surrogate keys to the distinct values of the column `name`.

    Keys are ordered by earliest `appearance`, with ties broken by `name`. Members already in the
    `known` dimension are excluded, and new keys start after its maximum key.
    """
    members = results.groupBy(name).agg(F.min(appearance).alias("first_seen"))
    numbered = _assign_surrogate_keys(
        members, name, id_name, ["first_seen", name], known
    )
    return numbered.select(id_name, name)


def date_members(results: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Build date dimension rows for sampling days not in `known`, assigning keys in date order."""
    days = results.select(sampling_day().alias("day")).distinct()
    days = days.withColumn("date_full", F.col("day").cast("string"))
    numbered = _assign_surrogate_keys(days, "date_full", "id_date", ["day"], known)
    calendar = calendar_columns(F.col("day"))
    return numbered.withColumns(calendar).select("id_date", *calendar)
