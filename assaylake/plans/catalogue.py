"""The catalogue job: compute thresholds from the fact table, then build the dashboard view."""

import logging

from pyspark.sql import DataFrame

from assaylake.operators.distributions import count_values
from assaylake.operators.joins import lookup, most_frequent
from assaylake.operators.sizing import SizedFrame, materialize
from assaylake.session import get_broadcast_limit, run_concurrently
from assaylake.warehouse import views
from assaylake.warehouse.store import (
    DASHBOARD_VIEW,
    FACT_TABLE,
    WarehouseTransaction,
    Warehouse,
)
from assaylake.warehouse.thresholds import compute_thresholds_from_counts

log = logging.getLogger(__name__)

CATALOGUE_TABLE = "catalogue_tests"
THRESHOLDS_TABLE = "seuils_statistiques"


def _build_dashboard_parts(
    txn: WarehouseTransaction, tests: SizedFrame
) -> list[DataFrame]:
    """Build V_DASHBOARD, splitting off facts for rare tests if `tests` is too large to broadcast.

    Misspelt tests are numerous but have few results, so only those results are shuffled as wide rows.
    """
    facts = txn.read(FACT_TABLE)
    dim_test = txn.sized("dim_test")
    rare_parts = []
    if tests.bytes > get_broadcast_limit(txn.spark) > 0:
        frequent_tests = most_frequent(tests.frame, "nom_test", "nb_mesures")
        dim_test = materialize(
            lookup(dim_test.frame, frequent_tests, "nom_test", "left_semi")
        )
        rare_facts = lookup(facts, dim_test, "id_test", "left_anti")
        rare_parts.append(
            views.build_dashboard_view(txn.base_view(rare_facts), tests).hint(
                "rebalance", "annee", "mois"
            )
        )
        facts = lookup(facts, dim_test, "id_test", "left_semi")
        tests = materialize(
            lookup(tests.frame, frequent_tests, "nom_test", "left_semi")
        )
    return [
        views.build_dashboard_view(txn.base_view_by_month(facts, dim_test), tests),
        *rare_parts,
    ]


def store_dashboard(txn: WarehouseTransaction, catalogue: DataFrame) -> None:
    """Overwrite the catalogue, the thresholds and V_DASHBOARD.

    The view's joins are materialized here so that queries on it never have to shuffle the facts.
    """
    value_counts = lookup(
        count_values(txn.read(FACT_TABLE), "id_test", "valeur"),
        txn.sized("dim_test"),
        "id_test",
    )
    run_concurrently(
        txn.spark,
        lambda: txn.replace(
            THRESHOLDS_TABLE, compute_thresholds_from_counts(value_counts)
        ),
        lambda: txn.replace(CATALOGUE_TABLE, catalogue),
    )
    tests = views.build_test_attributes(
        txn.read(CATALOGUE_TABLE), txn.read(THRESHOLDS_TABLE)
    )
    txn.replace(DASHBOARD_VIEW, *_build_dashboard_parts(txn, tests))


def build_dashboard(warehouse: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Classify all facts against recomputed thresholds, then publish and return V_DASHBOARD."""
    if not warehouse.spark.catalog.tableExists("V_DASHBOARD_BASE"):
        log.warning(
            "V_DASHBOARD_BASE is not published in this session; using the stored tables."
        )
    with warehouse.revision() as txn:
        store_dashboard(txn, catalogue)
    warehouse.publish(DASHBOARD_VIEW)
    return warehouse.dashboard_view()
