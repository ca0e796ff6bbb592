"""Normalisation of requesting service names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import stripped
from assaylake.operators.distributions import count_values

# Default name for a missing service, and the accented variant that staff enter.
MISSING_SERVICE = "NON RENSEIGNE"
_MISSING_SERVICE_ACCENTED = "NON RENSEIGNÉ"


def service_name() -> Column:
    """Trim and uppercase `service`. Nulls get the default; whitespace-only values become ''."""
    name = F.replace(
        F.upper(stripped("service")),
        F.lit(_MISSING_SERVICE_ACCENTED),
        F.lit(MISSING_SERVICE),
    )
    return F.coalesce(name, F.lit(MISSING_SERVICE))


def summarize_service_spellings(df: DataFrame) -> DataFrame:
    """Count the rows, null values and distinct raw spellings for each normalised service."""
    spellings_df = count_values(df, "service").withColumn("written", F.col("service"))
    return spellings_df.groupBy(service_name().alias("service")).agg(
        F.sum("n").alias("nb_lignes"),
        F.expr("sum(if(written IS NULL, n, 0)) AS nb_manquants"),
        F.count("written").alias("nb_graphies"),
    )
