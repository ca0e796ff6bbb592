"""Patient demographics reports. Sex and age are resolved per patient across all their results.

Results are pre-aggregated to a few rows per patient before joining those attributes, to avoid
join skew from patients with many results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.calendar import month_name
from assaylake.operators.distributions import count_values
from assaylake.warehouse.patients import (
    build_patient_dimension,
    resolve_patient_sexes,
    with_age_band,
)
from assaylake.warehouse.views import with_catalogue


def count_patients_by(patients: DataFrame, group_col: str) -> DataFrame:
    """Count patients and their analyses by `group_col`. Expects one input row per patient."""
    counts = patients.groupBy(group_col).agg(
        F.count("*").alias("nb_patients"), F.sum("nb_analyses").alias("nb_analyses")
    )
    return counts.orderBy(F.desc("nb_patients"), group_col)


def by_sex(results: DataFrame) -> DataFrame:
    """Count patients and analyses by sex."""
    return count_patients_by(resolve_patient_sexes(results), "sexe")


def count_by_age_band(
    results: DataFrame, month: str | None = None, service: str | None = None
) -> DataFrame:
    """Count patients and analyses by age band, optionally filtered by month ('Mars') or service."""
    filtered = results
    if month is not None:
        filtered = filtered.filter(month_name(F.month("date_prelevement")) == month)
    if service is not None:
        filtered = filtered.filter(F.col("service") == service)
    per_patient = filtered.groupBy("id_patient").agg(F.count("*").alias("nb_analyses"))
    return count_patients_by(with_age_band(per_patient, results), "tranche_age")


def get_top_service_age_bands(results: DataFrame, limit: int = 20) -> DataFrame:
    """Return the (service, age band) pairs with the most patients."""
    patient_services = with_age_band(
        results.select("id_patient", "service").distinct(), results
    )
    counts = patient_services.groupBy("service", "tranche_age").agg(
        F.count("*").alias("nb_patients")
    )
    return counts.orderBy(F.desc("nb_patients"), "service", "tranche_age").limit(limit)


def count_by_category_and_sex(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count analyses for male and female patients in each test category."""
    categorised = with_catalogue(results, catalogue)
    patient_sexes = resolve_patient_sexes(results).filter("sexe IN ('M', 'F')")
    return (
        count_values(categorised, "id_patient", "categorie")
        .join(patient_sexes, "id_patient")
        .groupBy("categorie", "sexe")
        .agg(F.sum("n").alias("nb_analyses"))
        .orderBy("categorie", "sexe")
    )


def summarize_population(results: DataFrame) -> DataFrame:
    """Return male and female patient counts and the mean age, counting each patient once."""
    return build_patient_dimension(results).selectExpr(
        "count_if(sexe = 'M') AS nb_patients_hommes",
        "count_if(sexe = 'F') AS nb_patients_femmes",
        "round(avg(age), 1) AS age_moyen",
    )
