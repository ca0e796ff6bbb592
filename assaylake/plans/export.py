"""The export job: write the three views as CSV for the BI tool, then read back and reconcile."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assaylake.errors import ExportMismatchError
from assaylake.session import run_concurrently
from assaylake.sources.csv_exports import read_csv, read_header, write_csv
from assaylake.sources.tables import create_local_dataframe
from assaylake.warehouse.store import Warehouse

# Control total columns for each export: (distinct count column, sum column).
CONTROL_COLUMNS = {
    "v_dashboard": ("nom_test", "valeur"),
    "v_data_quality": ("total_faits", "total_faits"),
    "v_lineage": ("etape", "lignes_impactees"),
}
_SUMMARY_SCHEMA = "vue string, entete string, nb_lignes bigint, nb_distincts bigint, somme_controle double"


def _checksum_metrics(*columns: str) -> list[Column]:
    """Return aggregate expressions for the row count and an order-independent checksum."""
    return [
        F.count("*").alias("rows"),
        F.sum(F.hash(*columns).cast("decimal(10)")).alias("hashes"),
    ]


def _export(name: str, view: DataFrame, folder: str) -> tuple:
    spark = view.sparkSession
    path = f"{folder}/{name}"
    distinct_col, sum_col = CONTROL_COLUMNS[name]
    observation = Observation()
    write_csv(
        view.observe(observation, *_checksum_metrics(distinct_col, sum_col)), path
    )

    row_count, checksum, distinct_count, control_total = (
        read_csv(spark, path, view.schema)
        .agg(
            *_checksum_metrics(distinct_col, sum_col),
            F.count_distinct(distinct_col),
            F.sum(sum_col),
        )
        .first()
    )
    header = read_header(spark, path)
    if observation.get != {"rows": row_count, "hashes": checksum} or header != ",".join(
        view.columns
    ):
        raise ExportMismatchError(
            f"The files in {path} do not hold the rows of {name}."
        )
    return name, header, row_count, distinct_count, float(control_total or 0)


def export_views(
    dashboard: DataFrame, quality: DataFrame, lineage: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the three exports and return control totals for each, computed from its files."""
    spark = dashboard.sparkSession
    views = zip(CONTROL_COLUMNS, (dashboard, quality, lineage), strict=True)
    summary = run_concurrently(
        spark, *[partial(_export, name, view, folder) for name, view in views]
    )
    return create_local_dataframe(spark, _SUMMARY_SCHEMA, summary)


def export_warehouse(warehouse: Warehouse, folder: str) -> DataFrame:
    """Export the warehouse's dashboard, data quality and lineage views with `export_views`."""
    views = (
        warehouse.dashboard_view(),
        warehouse.quality_view(),
        warehouse.lineage_view(),
    )
    return export_views(*views, folder)
