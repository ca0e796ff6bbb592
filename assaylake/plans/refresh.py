"""The end-to-end refresh, from delivered files to BI exports, in five restartable stages."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assaylake.cleaning.pseudonyms import PseudonymMap
from assaylake.plans.catalogue import build_dashboard
from assaylake.plans.clean import clean_results, get_log_dir, read_cleaned
from assaylake.plans.export import export_warehouse
from assaylake.plans.ingest import ingest, read_records
from assaylake.plans.star import build_star_schema, load_lineage
from assaylake.session import run_concurrently
from assaylake.sources import files
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.run_logs import read_log_folder
from assaylake.warehouse.store import Warehouse

STAGES = ("ingest", "clean", "warehouse", "catalogue", "export")


@dataclass(frozen=True)
class RefreshPipeline:
    """A pipeline in which each stage reads only the previous stage's output under `folder`.

    Only the first stage calls `deliveries`, so restarting at a later stage needs no source files.
    """

    spark: SparkSession
    folder: str
    deliveries: Callable[[], Deliveries]
    catalogue: DataFrame
    pseudonyms: PseudonymMap
    as_of: date

    @property
    def warehouse(self) -> Warehouse:
        """The pipeline's target warehouse."""
        return Warehouse(self.spark, f"{self.folder}/warehouse")

    def run(self, first: str | None = None, last: str = STAGES[-1]) -> None:
        """Run the stages from `first` to `last`, inclusive.

        If `first` is omitted, resume an incomplete refresh where it stopped, or start from the
        beginning if the previous refresh completed.
        """
        progress_path = f"{self.folder}/next_stage.json"
        first = first or files.read_json(self.spark, progress_path, STAGES[0])
        jobs = (
            self._ingest,
            self._clean,
            self._warehouse,
            self._catalogue,
            self._export,
        )
        files.write_json(self.spark, progress_path, first)
        for index in range(STAGES.index(first), STAGES.index(last) + 1):
            jobs[index]()
            files.write_json(
                self.spark, progress_path, STAGES[(index + 1) % len(STAGES)]
            )

    def _ingest(self) -> None:
        ingest(self.deliveries(), f"{self.folder}/raw")

    def _clean(self) -> None:
        raw = read_records(self.spark, f"{self.folder}/raw")
        clean_results(
            raw, self.catalogue, self.pseudonyms, f"{self.folder}/cleaned", self.as_of
        )

    def _warehouse(self) -> None:
        results = read_cleaned(self.spark, f"{self.folder}/cleaned")
        logs = read_log_folder(self.spark, get_log_dir(f"{self.folder}/cleaned"))
        with self.warehouse.revision() as txn:
            run_concurrently(
                self.spark,
                lambda: build_star_schema(txn, results, appearance="ligne_id"),
                lambda: load_lineage(txn, logs),
            )
        self.warehouse.publish("v_dashboard_base", "v_data_quality", "v_lineage")

    def _catalogue(self) -> None:
        build_dashboard(self.warehouse, self.catalogue)

    def _export(self) -> None:
        export_warehouse(self.warehouse, f"{self.folder}/exports")
