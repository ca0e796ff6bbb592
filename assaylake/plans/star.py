"""Full and incremental loads of cleaned results into the star schema."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from assaylake.errors import EmptyWarehouseError
from assaylake.functions.calendar import sampling_day
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import SizedFrame
from assaylake.plans.patients import PATIENT_COUNTS, upsert_patients
from assaylake.session import run_concurrently
from assaylake.sources.run_logs import get_latest_lineage
from assaylake.sources.tables import RESULT_SALT_COLUMNS
from assaylake.warehouse.dimensions import date_members, label_members
from assaylake.warehouse.patients import report_sex_conflicts
from assaylake.warehouse.store import (
    FACT_TABLE,
    MIN_COVERAGE_PCT,
    PATIENT_TABLE,
    WarehouseTransaction,
    LoadReport,
    Warehouse,
)

log = logging.getLogger(__name__)

FULL_LOAD = "initial"
STATUS_CHANGES = "changements_statut"

_LOADED_TABLES = (
    FACT_TABLE,
    "dim_test",
    "dim_service",
    "dim_date",
    PATIENT_TABLE,
    PATIENT_COUNTS,
    STATUS_CHANGES,
)
_NATURAL_KEYS = ("id_patient", "nom_test", "service", "date_prelevement")
_FACT_KEYS = ("id_patient", "id_test", "id_service", "id_date")


def _store_facts(
    txn: WarehouseTransaction, results: DataFrame, appearance: str
) -> LoadReport:
    def update_dimension(
        table: str, build_members: Callable[..., DataFrame], *args: str
    ) -> SizedFrame:
        existing_df = txn.read(table) if txn.has(table) else None
        txn.append(table, build_members(results, *args, existing_df))
        return txn.sized(table)

    dimensions = run_concurrently(
        txn.spark,
        partial(
            update_dimension,
            "dim_test",
            label_members,
            "nom_test",
            "id_test",
            appearance,
        ),
        partial(
            update_dimension,
            "dim_service",
            label_members,
            "service",
            "id_service",
            appearance,
        ),
        partial(update_dimension, "dim_date", date_members),
    )
    with_keys = with_date = results.withColumn(
        "date_full", sampling_day().cast("string")
    )
    for dimension, join_key in zip(
        dimensions, ("nom_test", "service", "date_full"), strict=True
    ):
        with_keys = lookup(
            with_keys,
            dimension,
            join_key,
            scatter=RESULT_SALT_COLUMNS,
            census=with_date,
        )

    observation = Observation()
    is_orphan = F.expr(" OR ".join(f"{key} IS NULL" for key in _FACT_KEYS))
    observed = with_keys.observe(
        observation,
        F.count("*").alias("results"),
        F.count_if(is_orphan).alias("orphans"),
    )
    facts = observed.filter(~is_orphan).select(
        *_FACT_KEYS, "valeur", "score_qualite", "annee"
    )
    txn.append(FACT_TABLE, facts)
    return LoadReport(**observation.get)


def build_star_schema(
    warehouse: Warehouse, results: DataFrame, appearance: str = "charge_le"
) -> LoadReport:
    """Rebuild the four dimensions and the facts, and publish V_DASHBOARD_BASE and V_DATA_QUALITY.

    Tests and services get surrogate keys in order of their minimum `appearance`. Existing tables are
    unchanged until the job commits. Raises EmptyWarehouseError if the fact table would be empty.
    """
    if results.dropna(subset=_NATURAL_KEYS).isEmpty():
        raise EmptyWarehouseError(
            "No result has a patient, a test, a service and a date."
        )
    with warehouse.revision() as txn:
        txn.start_over(*_LOADED_TABLES)
        report = merge_load(txn, FULL_LOAD, results, appearance)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("v_dashboard_base", "v_data_quality"),
        lambda: report_sex_conflicts(warehouse.read(PATIENT_TABLE)),
    )
    log.info(
        "Warehouse built from %d results, less %d orphans.",
        report.results,
        report.orphans,
    )
    return report


def merge_load(
    warehouse: Warehouse,
    load_name: str,
    results: DataFrame,
    appearance: str = "charge_le",
) -> LoadReport:
    """Merge a named load into the warehouse exactly once, preserving existing surrogate keys.

    A committed load is skipped. An interrupted load is not visible until it is retried and commits.
    """
    if existing_report := warehouse.loads().get(load_name):
        return existing_report
    with warehouse.revision() as txn:
        report, _ = run_concurrently(
            warehouse.spark,
            lambda: _store_facts(txn, results, appearance),
            lambda: upsert_patients(txn, results),
        )
        txn.record_load(load_name, report)
    if report.coverage_pct < MIN_COVERAGE_PCT:
        log.warning(
            "Only %.1f%% of load %s became facts.", report.coverage_pct, load_name
        )
    return report


def load_lineage(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Overwrite the lineage table with the latest run in `logs`; publish and return V_LINEAGE."""
    with warehouse.revision() as txn:
        txn.replace("etl_lineage", get_latest_lineage(logs))
    warehouse.publish("v_lineage")
    return warehouse.lineage_view()
