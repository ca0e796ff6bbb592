"""The cleaning job: transform raw export rows into pseudonymised results and write the run logs.

Three concurrent, column-pruned scans compute the values that depend on the whole export: median
ages, the label-to-test mapping and row counts per patient. One full scan then cleans and writes the
rows, using a single shuffle by patient for both deduplication and the pseudonym join. Counters are
collected in the final stage of a job, where retried tasks are counted only once.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assaylake.cleaning.ages import AgeMedians, compute_age_medians, impute_ages
from assaylake.cleaning.duplicates import deduplicate_measurements
from assaylake.cleaning.fields import (
    find_invalid_rows,
    is_non_numeric_result,
    is_valid,
    rename_raw_fields,
    parse_fields,
)
from assaylake.cleaning.labels import build_label_mapping, rename_tests
from assaylake.cleaning.pseudonyms import PseudonymMap
from assaylake.cleaning.run_log import RunCounters, write_run_logs
from assaylake.cleaning.scoring import score_columns, score_rows
from assaylake.cleaning.services import MISSING_SERVICE, service_name
from assaylake.functions.calendar import timestamp_ntz_literal
from assaylake.operators.joins import Step, lookup_gathered
from assaylake.operators.sizing import SizedFrame, materialize, temporary_pins
from assaylake.session import run_concurrently
from assaylake.sources.csv_exports import write_csv
from assaylake.sources.stores import BatchedTable, read_complete_table, replacing
from assaylake.sources.tables import SCHEMAS

CLEANED_TYPES = {
    "ligne_id": "bigint",
    "id_patient": "string",
    "sexe": "string",
    "age": "double",
    "nom_test": "string",
    "valeur": "double",
    "service": "string",
    "date_prelevement": "timestamp_ntz",
    "valeur_originale": "string",
    "score_qualite": "double",
}

# Keep sample-level columns adjacent so that their repeated values compress as one run in a shuffle.
_SAMPLE_FIELDS = ("id_source", "sexe", "age", "service", "date_prelevement")
_RESULT_FIELDS = ("ligne_id", "valeur", "valeur_originale", "nom_test")


@dataclass(frozen=True)
class CleaningRun:
    """A completed cleaning run. Its logs are named after `run_id`."""

    run_id: str
    counters: RunCounters


def get_log_dir(out_dir: str) -> str:
    """Return the report and lineage directory for runs that write to `out_dir`."""
    return f"{out_dir}/logs"


def read_cleaned(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the cleaned results of the latest run."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in CLEANED_TYPES.items()
    )
    return read_complete_table(
        spark, f"{out_dir}/results", schema, "the cleaned results"
    )


def archive(cleaned: DataFrame, data_dir: str, loaded_at: datetime) -> None:
    """Append cleaned results to `lab_history` in `data_dir`. Idempotent per `loaded_at`."""
    spark = cleaned.sparkSession
    path = f"{data_dir}/lab_history.parquet"
    batch_df = cleaned.drop("ligne_id").withColumn(
        "charge_le", timestamp_ntz_literal(loaded_at)
    )
    BatchedTable(spark, path, SCHEMAS["lab_history"]).write(
        f"{loaded_at:%Y%m%d_%H%M%S}", batch_df
    )


def write_quarantine(raw: DataFrame, path: str) -> int:
    """Overwrite the quarantine table with the IDs and flags of invalid rows; return the row count."""
    observation = Observation()
    invalid_df = find_invalid_rows(parse_fields(raw))
    replacing(invalid_df.observe(observation, F.count("*").alias("rows")), path).save()
    return observation.get["rows"]


def _total(column: Column | str, name: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(name)


def _register_patients(
    parsed_df: DataFrame, pseudonyms: PseudonymMap
) -> tuple[SizedFrame, dict[str, int]]:
    """Update the pseudonym map; return entries for patients with valid rows, and input counters."""
    counters = {
        "lignes_entree": F.count("*"),
        "valeurs_textuelles_tracees": F.count_if(is_non_numeric_result()),
        "age_impute_par_mediane": F.count_if(F.isnull("age")),
        "lignes_invalides_supprimees": F.count_if(~is_valid()),
    }
    per_patient = parsed_df.groupBy(
        F.when(is_valid(), F.col("id_source")).alias("id_source")
    ).agg(*[counter.alias(name) for name, counter in counters.items()])
    observation = Observation()
    totals = [_total(name, name) for name in counters]
    observed = per_patient.observe(
        observation, *totals, F.count("id_source").alias("patients_pseudonymises")
    )
    patients = materialize(
        observed.selectExpr("id_source", "lignes_entree AS count").dropna()
    ).frame
    new_patient_metrics = {"nouveaux_patients_ce_run": pseudonyms.admit(patients)}
    return (
        materialize(patients.join(pseudonyms.entries(), "id_source")),
        observation.get | new_patient_metrics,
    )


def _outcome_counters() -> list[Column]:
    """Return counters over deduplicated rows. Valid-row metrics also include dropped duplicates."""
    occurrences = F.col("nb_doublons") + 1
    return [
        F.round(F.sum("score_of_copies") / F.sum(occurrences), 1).alias(
            "score_qualite_moyen"
        ),
        _total(F.when(F.col("date_future"), occurrences), "dates_futures_detectees"),
        _total("nb_doublons", "doublons_supprimes"),
        F.count_if("modifie").alias("libelles_normalises"),
        F.count_if(F.col("service") == MISSING_SERVICE).alias("services_manquants"),
        F.count("*").alias("lignes_sortie"),
    ]


def _apply_cleaning_steps(
    parsed_df: DataFrame,
    age_medians: AgeMedians,
    labels: SizedFrame,
    patients: SizedFrame,
    as_of: date,
) -> DataFrame:
    valid_df = impute_ages(parsed_df.filter(is_valid()), age_medians).select(
        *_SAMPLE_FIELDS, *_RESULT_FIELDS
    )
    # The score is derived from other columns, so it is not carried through the shuffle or the sort.
    score_sum = F.sum(score_columns(as_of)["score_qualite"]).alias("score_of_copies")

    def deduplicate(label_transform: Step) -> DataFrame:
        return lookup_gathered(
            valid_df,
            patients,
            "id_source",
            lambda df: deduplicate_measurements(label_transform(df), score_sum),
            scatter=["ligne_id"],
        )

    return score_rows(rename_tests(deduplicate, labels), as_of).withColumn(
        "service", service_name()
    )


def clean_results(
    raw: DataFrame,
    catalogue: DataFrame,
    pseudonyms: PseudonymMap,
    out_dir: str,
    as_of: date,
    with_csv: bool = False,
) -> CleaningRun:
    """Clean an export, overwrite the cleaned table under `out_dir` and add the run logs there.

    `raw` has `ligne_id` and the seven string columns, under their export or business names. The
    pseudonym map is validated and saved before any results, so a rerun produces the same rows and
    pseudonyms.
    """
    spark = raw.sparkSession
    started_at = datetime.now()
    renamed_df = rename_raw_fields(raw)
    parsed_df = parse_fields(raw)
    with temporary_pins(spark):
        (patients, input_counters), age_medians, labels = run_concurrently(
            spark,
            lambda: _register_patients(parsed_df, pseudonyms),
            lambda: compute_age_medians(renamed_df),
            lambda: build_label_mapping(renamed_df, catalogue),
        )
        observation = Observation()
        cleaned = _apply_cleaning_steps(parsed_df, age_medians, labels, patients, as_of)
        output_df = cleaned.observe(observation, *_outcome_counters()).select(
            *CLEANED_TYPES
        )
        replacing(output_df, f"{out_dir}/results").save()
    if with_csv:
        write_csv(read_cleaned(spark, out_dir), f"{out_dir}/results_csv")

    counters = RunCounters(**input_counters, **observation.get)
    imputed_by_global_median = (
        0 if age_medians.overall is None else age_medians.uncovered
    )
    run_id = write_run_logs(
        spark, get_log_dir(out_dir), counters, imputed_by_global_median, started_at
    )
    return CleaningRun(run_id, counters)
