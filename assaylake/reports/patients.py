"""Patient profiles and timelines for the dashboard's patient page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.arithmetic import mean_score
from assaylake.functions.calendar import sampling_day
from assaylake.functions.clinical import is_severe
from assaylake.warehouse.thresholds import grade_results


def build_profiles(results: DataFrame) -> DataFrame:
    """Aggregate activity, severe result count and mean quality score per patient."""
    graded = grade_results(results).withColumns(
        {"jour": sampling_day(), "severe": is_severe()}
    )
    return graded.groupBy("id_patient").agg(
        F.count("*").alias("nb_analyses"),
        F.count_distinct("nom_test").alias("nb_tests"),
        F.count_distinct("service").alias("nb_services"),
        F.count_distinct("jour").alias("nb_jours"),
        F.min("jour").alias("premier_jour"),
        F.max("jour").alias("dernier_jour"),
        F.count_if("severe").alias("nb_anomalies"),
        mean_score(1).alias("score_moyen"),
    )


def build_timelines(results: DataFrame) -> DataFrame:
    """Compute daily means per patient and test, with thresholds and the prior sampling day's mean.

    The window runs over daily aggregates rather than individual results, so partition size is
    bounded by the number of days, even for patients with many results.
    """
    grouped = grade_results(results).groupBy(
        "id_patient", "nom_test", sampling_day().alias("jour")
    )
    daily = grouped.agg(
        F.count("*").alias("nb_mesures"),
        F.count_if(is_severe()).alias("nb_anomalies"),
        F.avg("valeur").alias("valeur_moyenne"),
        F.first("p5").alias("seuil_anomalie_bas"),
        F.first("p95").alias("seuil_anomalie_haut"),
    )
    history_window = Window.partitionBy("id_patient", "nom_test").orderBy("jour")
    return daily.withColumns(
        {
            "valeur_precedente": F.lag("valeur_moyenne").over(history_window),
            "ecart_jours": F.datediff("jour", F.lag("jour").over(history_window)),
        }
    )
