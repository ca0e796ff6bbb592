"""Anomaly reports that compare results with per-test thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import clinical
from assaylake.functions.arithmetic import mean_score, percent, percent_of_total
from assaylake.functions.calendar import sampling_day
from assaylake.functions.clinical import has_status, is_severe
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import measure_size
from assaylake.sources.tables import RESULT_SALT_COLUMNS
from assaylake.warehouse.thresholds import grade_results, grade_value_counts
from assaylake.warehouse.views import with_catalogue


def _count_results_where(condition: Column) -> Column:
    """Sum the result counts of the `grade_value_counts` rows that match a condition."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _abs_z_score_desc() -> Column:
    return F.abs("z_score").desc()


def compute_status_distribution(
    results: DataFrame, catalogue: DataFrame | None = None, decimals: int = 1
) -> DataFrame:
    """Count results per clinical status in business order, optionally for catalogued tests only."""
    if catalogue is not None:
        results = lookup(
            results,
            measure_size(catalogue),
            "nom_test",
            "left_semi",
            RESULT_SALT_COLUMNS,
        )
    status_counts = (
        grade_value_counts(results)
        .groupBy("statut_clinique")
        .agg(F.sum("n").alias("nb_cas"))
    )
    return status_counts.select(
        "statut_clinique",
        clinical.status_rank().alias("rang"),
        "nb_cas",
        percent_of_total("nb_cas", decimals).alias("pct"),
    ).orderBy("rang")


def compute_rates_by_category(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count severe, borderline and normal results per category, highest anomaly rate first."""
    categories = measure_size(catalogue.select("nom_test", "categorie"))
    catalogued = lookup(
        results, categories, "nom_test", "left_semi", scatter=RESULT_SALT_COLUMNS
    )
    severe_count = _count_results_where(is_severe())
    is_borderline = has_status(clinical.BORDERLINE_LOW, clinical.BORDERLINE_HIGH)
    return (
        lookup(
            grade_value_counts(catalogued),
            categories,
            "nom_test",
            scatter=RESULT_SALT_COLUMNS,
        )
        .groupBy("categorie")
        .agg(
            severe_count.alias("anomalies_severes"),
            _count_results_where(is_borderline).alias("limites"),
            _count_results_where(has_status(clinical.NORMAL)).alias("normal"),
            F.round(percent(severe_count, F.sum("n")), 1).alias("taux_anomalie_pct"),
        )
        .orderBy(F.desc("taux_anomalie_pct"), "categorie")
    )


def compute_quality_by_category(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute volume, mean quality score and severe count per category, highest score first."""
    return (
        with_catalogue(grade_results(results), catalogue, census=results)
        .groupBy("categorie")
        .agg(
            F.count("*").alias("nb_analyses"),
            mean_score(2).alias("score_moyen"),
            F.count_if(is_severe()).alias("nb_anomalies"),
        )
        .orderBy(F.desc("score_moyen"), "categorie")
    )


def compute_rates_by_service(results: DataFrame) -> DataFrame:
    """Compute severe and normal rates per service, using thresholds shared by all services."""
    total_count = F.count("*")
    severe_count = F.count_if(is_severe())
    normal_count = F.count_if(has_status(clinical.NORMAL))
    by_service = grade_results(results).groupBy("service")
    return by_service.agg(
        total_count.alias("nb_analyses"),
        severe_count.alias("nb_anomalies"),
        F.count_if(has_status(clinical.SEVERE_HIGH)).alias("nb_anomalies_hautes"),
        F.count_if(has_status(clinical.SEVERE_LOW)).alias("nb_anomalies_basses"),
        normal_count.alias("nb_normaux"),
        percent(severe_count, total_count).alias("taux_anomalie_pct"),
        percent(normal_count, total_count).alias("taux_normal_pct"),
    )


def get_most_anomalous_tests(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return the tests with the most severe results."""
    severe = grade_value_counts(results).filter(is_severe())
    per_test = severe.groupBy("nom_test").agg(F.sum("n").alias("nb_anomalies"))
    return per_test.orderBy(F.desc("nb_anomalies"), "nom_test").limit(limit)


def get_extreme_values(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return the severe results with the largest absolute z-scores."""
    severe = grade_results(results).filter(is_severe())
    with_date = severe.withColumn("date_full", sampling_day().cast("string"))
    sort_keys = _abs_z_score_desc(), "id_patient", "nom_test", "date_full", "valeur"
    output_cols = (
        "id_patient",
        "nom_test",
        "valeur",
        "z_score",
        "statut_clinique",
        "date_full",
    )
    top_results = with_date.select(*output_cols).orderBy(*sort_keys).limit(limit)
    return top_results.withColumn("valeur", F.round("valeur", 2))


def get_severe_results(
    results: DataFrame, test_name: str, limit: int | None = None
) -> DataFrame:
    """Return one test's severe results by descending absolute z-score, with an optional limit."""
    severe = grade_results(results.filter(F.col("nom_test") == test_name)).filter(
        is_severe()
    )
    projected = severe.select("nom_test", "valeur", "statut_clinique", "z_score")
    ordered = projected.orderBy(_abs_z_score_desc(), "valeur")
    return ordered if limit is None else ordered.limit(limit)


def get_z_score_outliers(
    results: DataFrame, z_threshold: float = 3, limit: int = 20
) -> DataFrame:
    """Return the top results by absolute z-score above `z_threshold`, regardless of status."""
    outliers = grade_results(results).filter(F.abs("z_score") > z_threshold)
    projected = outliers.select(
        "nom_test", "valeur", "z_score", "statut_clinique", "service"
    )
    return projected.orderBy(
        _abs_z_score_desc(), "nom_test", "valeur", "service"
    ).limit(limit)
