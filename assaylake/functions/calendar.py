"""Calendar attributes that are independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names as displayed on the dashboard.
MONTH_NAMES = (
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal; dates map to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def sampling_day() -> Column:
    """Return the sampling date of a result."""
    return F.col("date_prelevement").cast("date")


def sampling_periods(*names: str) -> list[Column]:
    """Return the requested sampling date parts (`annee`, `trimestre`, `mois`), aliased by name."""
    extractors = {"annee": F.year, "trimestre": F.quarter, "mois": F.month}
    return [extractors[name]("date_prelevement").alias(name) for name in names]


def in_year(column: str, year: int) -> Column:
    """Build a year filter as a range on the raw column, allowing Parquet predicate pushdown."""
    timestamp = F.col(column)
    return (timestamp >= timestamp_ntz_literal(date(year, 1, 1))) & (
        timestamp < timestamp_ntz_literal(date(year + 1, 1, 1))
    )


def month_name(month: Column | str) -> Column:
    """Return the French name for a month number (1 to 12)."""
    return F.try_element_at(F.lit(list(MONTH_NAMES)), month)


def calendar_columns(day: Column) -> dict[str, Column]:
    """Build the date dimension columns. `semaine` is the ISO week, `annee` the calendar year."""
    return {
        "date_full": day.cast("string"),
        "annee": F.year(day),
        "mois": F.month(day),
        "nom_mois": month_name(F.month(day)),
        "trimestre": F.quarter(day),
        "semaine": F.weekofyear(day),
        "jour": F.dayofmonth(day),
    }
