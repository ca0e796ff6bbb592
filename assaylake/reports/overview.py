"""Top-level KPIs and executive report metrics."""

from datetime import date
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.cleaning.services import MISSING_SERVICE
from assaylake.functions.arithmetic import mean_score, percent, round_half_up
from assaylake.functions.calendar import month_name, sampling_periods
from assaylake.functions.clinical import age_band, is_severe
from assaylake.operators.sizing import materialize
from assaylake.reports import anomalies, demographics
from assaylake.session import run_concurrently
from assaylake.warehouse.patients import build_patient_dimension, resolve_patient_sexes
from assaylake.warehouse.thresholds import grade_results
from assaylake.warehouse.views import SCORE_CLASSES, with_catalogue

TOP_SERVICES = 5


def compute_kpi_cards(results: DataFrame, as_of: date) -> DataFrame:
    """Compute the dashboard KPIs as a single row, using `as_of` to determine the current month."""
    is_current_month = F.trunc("date_prelevement", "month") == date(
        as_of.year, as_of.month, 1
    )
    kpis = results.withColumn("this_month", is_current_month).agg(
        F.count_distinct("id_patient").alias("nb_patients"),
        F.count("*").alias("nb_analyses"),
        F.count_distinct("nom_test").alias("nb_tests"),
        F.count_distinct("service").alias("nb_services"),
        F.count_if("this_month").alias("analyses_ce_mois"),
        mean_score(1).alias("score_moyen"),
        F.min("score_qualite").alias("score_min"),
        F.max("score_qualite").alias("score_max"),
        F.count_if(F.expr(SCORE_CLASSES["parfait"])).alias("nb_score_parfait"),
    )
    return kpis.selectExpr(
        "*", "cast(score_moyen AS decimal(4, 1)) || ' / 100' AS score_texte"
    )


def build_measure_cube(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate the main measures for every combination of year, service, category and sex.

    A null dimension means "all". Results are pre-aggregated to one row per patient and cube cell.
    Each patient has one sex, so distinct patient counts are additive across sexes and only half of
    the grouping sets need a distinct count.
    """
    dimensions = ("annee", "service", "categorie")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("nb_analyses", "nb_anomalies", "scores")
    ]
    enriched = with_catalogue(grade_results(results), catalogue, census=results)
    per_patient = enriched.groupBy(
        "id_patient", *sampling_periods("annee"), "service", "categorie"
    ).agg(
        F.count("*").alias("nb_analyses"),
        F.count_if(is_severe()).alias("nb_anomalies"),
        F.sum("score_qualite").alias("scores"),
    )
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    per_sex = (
        per_patient.join(
            resolve_patient_sexes(results).drop("nb_analyses"), "id_patient"
        )
        .groupingSets([[*subset, "sexe"] for subset in subsets], *dimensions, "sexe")
        .agg(*sum_exprs, F.count_distinct("id_patient").alias("nb_patients"))
    )
    cube = (
        per_sex.withColumn("sexe", F.explode(F.array("sexe", F.lit(None))))
        .groupBy(*dimensions, "sexe")
        .agg(*sum_exprs, F.sum("nb_patients").alias("nb_patients"))
    )
    avg_score = round_half_up(F.col("scores") / F.col("nb_analyses"), 1).alias(
        "score_moyen"
    )
    return cube.select(
        *dimensions, "sexe", "nb_analyses", "nb_patients", "nb_anomalies", avg_score
    )


def _unpivot_section(section_name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report to long format, with its first column as label and the rest as measures."""
    label_col, *measure_cols = report.columns
    unpivoted = report.unpivot(label_col, measure_cols, "mesure", "valeur")
    return unpivoted.selectExpr(
        f"'{section_name}' AS section",
        f"{label_col} AS libelle",
        "mesure",
        "double(valeur) AS valeur",
    )


def _aggregate_volumes(results: DataFrame) -> DataFrame:
    """Count rows and sum quality scores per test, per service and per month in a single scan."""
    dimensions = ("nom_test", "service", "mois")
    with_month = results.select(
        "nom_test", "service", *sampling_periods("mois"), "score_qualite"
    )
    return with_month.groupingSets([[dim] for dim in dimensions], *dimensions).agg(
        F.coalesce(*[F.when(F.grouping(dim) == 0, dim) for dim in dimensions]).alias(
            "axis"
        ),
        F.count("*").alias("volume"),
        F.sum("score_qualite").alias("scores"),
    )


def compute_executive_metrics(results: DataFrame) -> DataFrame:
    """Return the six executive report sections as `section`, `libelle`, `mesure` and `valeur`."""
    patients, statuses, volumes = run_concurrently(
        results.sparkSession,
        lambda: materialize(
            build_patient_dimension(results).withColumn("tranche_age", age_band())
        ),
        lambda: anomalies.compute_status_distribution(results),
        lambda: materialize(_aggregate_volumes(results)).frame,
    )
    totals = (
        volumes.filter("axis = 'nom_test'")
        .agg(
            F.lit("total").alias("libelle"),
            F.lit(patients.rows).alias("nb_patients"),
            F.sum("volume").alias("nb_analyses"),
            round_half_up(F.sum("scores") / F.sum("volume"), 1).alias(
                "score_qualite_moyen"
            ),
            F.count("nom_test").alias("nb_tests_distincts"),
        )
        .filter("nb_analyses > 0")
    )
    services = volumes.filter("axis = 'service'").select("service", "volume")
    months = volumes.filter("axis = 'mois'").select(
        month_name("mois").alias("nom_mois"), "volume"
    )
    age_bands = demographics.count_patients_by(patients.frame, "tranche_age")
    sections = {
        "global": totals,
        "statut": statuses.selectExpr("statut_clinique", "nb_cas AS nb", "pct"),
        "sexe": demographics.count_patients_by(patients.frame, "sexe"),
        "service": services.orderBy(F.desc("volume"), "service").limit(TOP_SERVICES),
        "mois": months,
        "tranche_age": age_bands.drop("nb_analyses"),
    }
    return reduce(
        DataFrame.union,
        [_unpivot_section(name, report) for name, report in sections.items()],
    )


def compute_recommendation_metrics(
    results: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return `volume` and `pct` per recommendation topic (`sujet`), or no rows for empty input."""
    volumes = materialize(_aggregate_volumes(results)).frame
    months = volumes.filter("axis = 'mois'")
    volumes_by_topic = {
        "hors_catalogue": volumes.filter("axis = 'nom_test'").join(
            catalogue, "nom_test", "anti"
        ),
        "service_non_renseigne": volumes.filter(F.col("service") == MISSING_SERVICE),
        "mois_plein": months.orderBy(F.desc("volume"), "mois").limit(1),
        "mois_creux": months.orderBy("volume", "mois").limit(1),
    }
    total = F.lit(months.agg(F.sum("volume")).first()[0] or 0)
    volume = F.coalesce(F.sum("volume"), F.lit(0))
    metrics = [
        topic_volumes.agg(
            F.lit(topic).alias("sujet"),
            month_name(F.min("mois")).alias("nom_mois"),
            volume.alias("volume"),
            round_half_up(percent(volume, total), 1).alias("pct"),
        )
        for topic, topic_volumes in volumes_by_topic.items()
    ]
    return reduce(DataFrame.union, metrics).filter(total > 0)
