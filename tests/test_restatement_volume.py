"""Test how many rows a load's restatement report shuffles. Lab results are synthetic."""

from assaylake.plans.catalogue import build_dashboard
from assaylake.plans.restatement import NEW_RESULT, restate
from assaylake.plans.star import STATUS_CHANGES, build_star_schema
from assaylake.session import AUTO_BROADCAST_THRESHOLD_KEY, BROADCAST_LIMIT_KEY
from assaylake.sources.stores import BatchedTable, replacing
from assaylake.sources.tables import SCHEMAS, create_local_dataframe
from assaylake.warehouse.store import Warehouse
from tests.support import settings, measure_shuffle


def test_counting_status_changes_shuffles_results_once(spark, tmp_path, monkeypatch):
    results = spark.range(4_000).selectExpr(
        "id AS ligne_id",
        "'PAT_' || id DIV 20 AS id_patient",
        "'F' AS sexe",
        "40D AS age",
        "'Test ' || if(id < 60, id, id % 20) AS nom_test",
        "double(id % 37) AS valeur",
        "'URGENCE' AS service",
        "timestamp_ntz '2024-03-01' AS date_prelevement",
        "string(id % 37) AS valeur_originale",
        "100D AS score_qualite",
    )
    catalogue = create_local_dataframe(
        spark, SCHEMAS["test_catalogue"], [("Test 1", "Sang", "g/L", 1)]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    original_write = BatchedTable.write
    shuffle_counts = []
    build_star_schema(warehouse, results.filter("ligne_id < 3000"), "ligne_id")
    build_dashboard(warehouse, catalogue)
    replacing(results.filter("ligne_id >= 3000"), f"{tmp_path}/results").save()

    def instrumented_write(table, batch, rows):
        original_write(table, batch, rows)
        if table.path.endswith(STATUS_CHANGES):
            shuffle_counts.append(measure_shuffle(rows))

    monkeypatch.setattr(BatchedTable, "write", instrumented_write)
    with settings(
        spark, {AUTO_BROADCAST_THRESHOLD_KEY: -1, BROADCAST_LIMIT_KEY: "4kb"}
    ):
        changes = restate(warehouse, "export", str(tmp_path), catalogue).collect()
    assert sum(row.nb_analyses for row in changes) == 4_000
    assert (
        sum(row.nb_patients for row in changes if row.statut_avant == NEW_RESULT)
        == 1_000
    )
    assert 4_000 <= sum(shuffle_counts) < 6_000
