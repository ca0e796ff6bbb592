"""The views that the dashboard reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.arithmetic import mean_score, percent
from assaylake.functions.calendar import calendar_columns, sampling_day
from assaylake.functions.clinical import age_band
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import (
    SizedFrame,
    measure_size,
    materialize,
    repartition_small_scan,
)
from assaylake.session import run_concurrently
from assaylake.sources.catalogue import ARBITRARY_UNIT
from assaylake.sources.tables import RESULT_SALT_COLUMNS
from assaylake.warehouse.patients import build_patient_dimension
from assaylake.warehouse.thresholds import compute_exact_thresholds, grade

# Dashboard labels for catalogued and uncatalogued tests.
CATALOGUED = "Dans catalogue"
UNCATALOGUED = "Hors catalogue"
_UNCATALOGUED_DEFAULTS = {
    "categorie": "Autres analyses",
    "unite": ARBITRARY_UNIT,
    "couverture_catalogue": UNCATALOGUED,
}

# Maps threshold columns to their dashboard column names.
THRESHOLD_NAMES = {
    "p5": "seuil_anomalie_bas",
    "p10": "seuil_limite_bas",
    "p90": "seuil_limite_haut",
    "p95": "seuil_anomalie_haut",
    "mediane": "mediane_test",
    "moyenne": "moyenne_test",
}
BASE_COLUMNS = (
    "id_patient",
    "valeur",
    "score_qualite",
    "nom_test",
    "service",
    "date_full",
    "annee",
    "mois",
    "nom_mois",
    "trimestre",
    "semaine",
    "sexe",
    "age",
    "tranche_age",
)
DASHBOARD_COLUMNS = (
    "id_patient",
    "valeur",
    "score_qualite",
    "nom_test",
    "sexe",
    "age",
    "service",
    "date_full",
    "annee",
    "mois",
    "nom_mois",
    "trimestre",
    "semaine",
    "tranche_age",
    "categorie",
    "unite",
    *THRESHOLD_NAMES.values(),
    "ecart_type",
    "statut_clinique",
    "couverture_catalogue",
    "z_score",
)

# The SQL predicate for each quality score class.
SCORE_CLASSES = {
    "parfait": "score_qualite = 100",
    "bon": "score_qualite >= 80 AND score_qualite < 100",
    "faible": "score_qualite < 80",
}


def _select_catalogue_attributes(catalogue: DataFrame) -> DataFrame:
    coverage = F.lit(CATALOGUED).alias("couverture_catalogue")
    return catalogue.select("nom_test", "categorie", "unite", coverage)


def with_catalogue(
    df: DataFrame, catalogue: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add `categorie`, `unite` and `couverture_catalogue`. `census` is passed to `lookup`."""
    attributes = measure_size(_select_catalogue_attributes(catalogue))
    return lookup(
        df, attributes, "nom_test", scatter=RESULT_SALT_COLUMNS, census=census
    ).fillna(_UNCATALOGUED_DEFAULTS)


def shown_of_patients(patients: DataFrame) -> DataFrame:
    """Select the patient attributes used by the views, and each patient's fact count as `count`."""
    return patients.selectExpr("id_patient", "sexe", "age", "nb_analyses AS count")


def with_patient(facts: DataFrame, patients: DataFrame | SizedFrame) -> DataFrame:
    """Add `sexe`, `age` and `tranche_age` from the patient dimension."""
    attributes = materialize(patients).derive(shown_of_patients)
    joined = lookup(
        facts,
        attributes,
        "id_patient",
        scatter=RESULT_SALT_COLUMNS,
        counts=attributes.frame,
    )
    return joined.drop("count").withColumn("tranche_age", age_band())


def base_view(results: DataFrame) -> DataFrame:
    """Build V_DASHBOARD_BASE directly from cleaned results, avoiding the surrogate key joins."""
    patients = build_patient_dimension(results).select(
        "id_patient", "sexe", "age", "nb_analyses"
    )
    joined = with_patient(
        repartition_small_scan(results.drop("sexe", "age"), "date_prelevement"),
        patients,
    )
    return joined.withColumns(calendar_columns(sampling_day())).select(*BASE_COLUMNS)


def build_test_attributes(catalogue: DataFrame, thresholds: DataFrame) -> SizedFrame:
    """Combine each test's thresholds and catalogue attributes, so results need only one join."""
    return materialize(
        thresholds.join(_select_catalogue_attributes(catalogue), "nom_test", "left")
    )


def build_dashboard_view(base_df: DataFrame, test_attributes: SizedFrame) -> DataFrame:
    """Build V_DASHBOARD from the base view and the output of `build_test_attributes`."""
    graded = grade(base_df, test_attributes).fillna(_UNCATALOGUED_DEFAULTS)
    return graded.withColumnsRenamed(THRESHOLD_NAMES).select(*DASHBOARD_COLUMNS)


def dashboard_view(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build V_DASHBOARD directly from cleaned results, without a stored star schema."""
    base_df, test_attributes = run_concurrently(
        results.sparkSession,
        lambda: base_view(results),
        lambda: build_test_attributes(catalogue, compute_exact_thresholds(results)),
    )
    return build_dashboard_view(base_df, test_attributes)


def quality_view(facts: DataFrame) -> DataFrame:
    """Build V_DATA_QUALITY, a one-row summary of quality scores and completeness for all facts."""
    total = F.count("*")
    class_counts = {
        name: F.count_if(F.expr(predicate)) for name, predicate in SCORE_CLASSES.items()
    }
    return facts.agg(
        mean_score(2).alias("score_moyen"),
        F.round(F.min("score_qualite"), 2).alias("score_min"),
        F.round(F.max("score_qualite"), 2).alias("score_max"),
        total.alias("total_faits"),
        F.round(percent(F.count("valeur"), total), 1).alias("pct_valeur_renseignee"),
        F.round(percent(F.count("score_qualite"), total), 1).alias(
            "pct_score_renseigne"
        ),
        *[count.alias(f"nb_score_{name}") for name, count in class_counts.items()],
        *[
            F.round(percent(count, total), 1).alias(f"pct_{name}")
            for name, count in class_counts.items()
        ],
    )
