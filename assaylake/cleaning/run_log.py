"""Run metrics and lineage logging for the nine cleaning steps."""

from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from assaylake.cleaning.labels import MATCH_THRESHOLD
from assaylake.sources import files
from assaylake.sources.run_logs import LINEAGE_PREFIX, REPORT_PREFIX


@dataclass(frozen=True)
class RunCounters:
    """Input and output row counts for a run, plus ten cleaning metrics."""

    lignes_entree: int
    valeurs_textuelles_tracees: int
    age_impute_par_mediane: int
    lignes_invalides_supprimees: int
    score_qualite_moyen: float | None
    dates_futures_detectees: int
    doublons_supprimes: int
    libelles_normalises: int
    services_manquants: int
    patients_pseudonymises: int
    nouveaux_patients_ce_run: int
    lignes_sortie: int


class CleaningStep(NamedTuple):
    """A cleaning step: `counter` names its affected-row metric and `details` is a format string."""

    name: str
    rule: str
    counter: str | None
    details: str
    removes_rows: bool = False


# Step names must stay stable: the dashboard's lineage page sorts and filters by them.
CLEANING_STEPS = (
    CleaningStep(
        "01_renommage_colonnes",
        "Les sept champs de l'export prennent leur nom métier",
        None,
        "{lignes_entree} lignes lues",
    ),
    CleaningStep(
        "02_conversion_types",
        "Âges, résultats et dates sont typés ; un texte illisible devient nul",
        "valeurs_textuelles_tracees",
        "{valeurs_textuelles_tracees} résultats écrits ne sont pas des nombres",
    ),
    CleaningStep(
        "03_imputation_age",
        "Un âge inconnu reçoit la médiane de son sexe, à défaut celle de tous",
        "age_impute_par_mediane",
        "{age_impute_par_mediane} âges étaient inconnus, "
        "dont {by_global_median} remplis par la médiane globale",
    ),
    CleaningStep(
        "04_suppression_invalides",
        "Une ligne doit avoir un patient, un test, un résultat chiffré et une date",
        "lignes_invalides_supprimees",
        "{lignes_invalides_supprimees} lignes écartées",
        removes_rows=True,
    ),
    CleaningStep(
        "05_score_qualite",
        "Vingt points par champ rempli, vingt de moins pour une date à venir",
        "dates_futures_detectees",
        "{dates_futures_detectees} dates à venir ; note moyenne de {score_qualite_moyen}",
    ),
    CleaningStep(
        "06_deduplication",
        "À patient, libellé, date et valeur égaux, la première ligne reste seule",
        "doublons_supprimes",
        "{doublons_supprimes} répétitions écartées",
        removes_rows=True,
    ),
    CleaningStep(
        "07_normalisation_libelles",
        f"Un libellé prend le nom du catalogue dès une similarité de {MATCH_THRESHOLD}",
        "libelles_normalises",
        "{libelles_normalises} lignes ont changé de nom, casse mise à part",
    ),
    CleaningStep(
        "08_uniformisation_services",
        "Les services passent en majuscules ; un service absent reçoit un nom par défaut",
        "services_manquants",
        "{services_manquants} lignes restent sans service connu",
    ),
    CleaningStep(
        "09_pseudonymisation_rgpd",
        "Chaque numéro de patient cède la place à un pseudonyme unique et durable",
        "patients_pseudonymises",
        "{patients_pseudonymises} patients, dont {nouveaux_patients_ce_run} inconnus jusqu'ici",
    ),
)


def build_step_lineage(
    counters: RunCounters, global_median_count: int, started_at: datetime
) -> list[dict]:
    """Build one lineage record per step, using each step's output count as the next one's input."""
    metrics = asdict(counters)
    row_count = counters.lignes_entree
    records = []
    for step in CLEANING_STEPS:
        affected_count = metrics.get(step.counter, 0)
        input_count = row_count
        row_count = row_count - affected_count if step.removes_rows else row_count
        records.append(
            {
                "etape": step.name,
                "regle": step.rule,
                "lignes_entree": input_count,
                "lignes_sortie": row_count,
                "lignes_impactees": affected_count,
                "details": step.details.format(
                    **metrics, by_global_median=global_median_count
                ),
                "timestamp": started_at.isoformat(timespec="microseconds"),
            }
        )
    return records


def _next_available_run_id(
    spark: SparkSession, log_dir: str, timestamp: datetime
) -> str:
    """Derive a run ID from the start time, advancing one second at a time until it is unique."""
    while files.exists(
        spark, f"{log_dir}/{REPORT_PREFIX}{timestamp:%Y%m%d_%H%M%S}.json"
    ):
        timestamp += timedelta(seconds=1)
    return f"{timestamp:%Y%m%d_%H%M%S}"


def write_run_logs(
    spark: SparkSession,
    log_dir: str,
    counters: RunCounters,
    global_median_count: int,
    started_at: datetime,
) -> str:
    """Write the run's report and lineage to the log directory and return the run ID."""
    run_id = _next_available_run_id(spark, log_dir, started_at)
    steps = build_step_lineage(counters, global_median_count, started_at)
    metrics = asdict(counters)
    report = {
        "timestamp": started_at.isoformat(timespec="microseconds"),
        "lignes_entree": metrics.pop("lignes_entree"),
        "lignes_sortie": metrics.pop("lignes_sortie"),
        "actions": metrics,
        "lineage": steps,
    }
    files.write_json(spark, f"{log_dir}/{REPORT_PREFIX}{run_id}.json", report)
    lineage = {"run_id": run_id, "etapes": steps}
    files.write_json(spark, f"{log_dir}/{LINEAGE_PREFIX}{run_id}.json", lineage)
    return run_id
