"""Warehouse storage: Parquet tables under one folder, and the views over them.

Committed data is immutable. A job writes new folders, then replaces a small ledger that lists the
folders of every table. Commits are therefore atomic across tables: a failed job changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assaylake.errors import MissingInputError
from assaylake.functions.clinical import age_band
from assaylake.operators.joins import lookup, lookup_gathered
from assaylake.operators.ordering import sort_before_joins
from assaylake.operators.sizing import SizedFrame, size_metrics
from assaylake.sources import files
from assaylake.sources.run_logs import STEP_SCHEMA
from assaylake.sources.stores import BatchedTable
from assaylake.sources.tables import RESULT_SALT_COLUMNS, create_local_dataframe
from assaylake.warehouse import views

FACT_TABLE = "fact_labo"
PATIENT_TABLE = "dim_patient"
DASHBOARD_VIEW = "v_dashboard"

# A load logs a warning if the percentage of results matching every dimension is below this.
MIN_COVERAGE_PCT = 95

_PARTITION_COLUMNS = {FACT_TABLE: ("annee",), DASHBOARD_VIEW: ("annee", "mois")}

# Columns shared by a sample's facts are adjacent so that they compress as one run in a shuffle.
_SAMPLE_SORT_COLUMNS = (
    "id_patient",
    "id_service",
    "id_date",
    "score_qualite",
    "valeur",
    "id_test",
)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: input results, and orphans dropped for a missing dimension key."""

    results: int
    orphans: int

    @property
    def coverage_pct(self) -> float:
        """The percentage of input results loaded into the fact table."""
        return round(100 * (1 - self.orphans / max(self.results, 1)), 1)


class Warehouse:
    """A stored star schema at its latest committed revision. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def loads(self) -> dict[str, LoadReport]:
        """Return the report of each completed load, oldest first."""
        return {
            name: LoadReport(**report)
            for name, report in self._ledger()["loads"].items()
        }

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._ledger()["tables"]

    def sized(self, name: str) -> SizedFrame:
        """Read a table with its write-time size. Raise `MissingInputError` if it does not exist."""
        entry = self._ledger()["tables"].get(name)
        if entry is None:
            raise MissingInputError(
                f"No table {name} in {self.folder}: build the warehouse first."
            )
        batches = entry["batches"]
        df = (
            self._storage(name, entry["columns"])
            .read(batches)
            .select(*entry["columns"])
        )
        if name == PATIENT_TABLE and len(batches) > 1:
            # Deduplicate on read: updates are appended, and the latest has the most analyses.
            latest_record = F.max_by(F.struct(*df.columns), "nb_analyses").alias(
                "newest"
            )
            df = df.groupBy("id_patient").agg(latest_record).select("newest.*")
        return SizedFrame(
            df,
            *[
                sum(size[unit] for size in batches.values())
                for unit in ("rows", "bytes")
            ],
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Raise `MissingInputError` if it does not exist."""
        return self.sized(name).frame

    def superseded_folders(self) -> list[str]:
        """List unreferenced batch folders, safe to delete once no job or reader is running."""
        referenced = {
            (name, f"lot={batch_id}")
            for name, entry in self._ledger()["tables"].items()
            for batch_id in entry["batches"]
        }
        batch_paths = files.glob_paths(self.spark, self.folder, "*/lot=*")
        return [
            path
            for path in batch_paths
            if tuple(path.split("/")[-2:]) not in referenced
        ]

    @contextmanager
    def revision(self) -> Iterator[WarehouseTransaction]:
        """Open a transaction that commits if the block exits without an error."""
        ledger = self._ledger()
        ledger["revision"] += 1
        yield WarehouseTransaction(self, ledger)
        self._commit(ledger)

    def base_view(self, facts: DataFrame | None = None) -> DataFrame:
        """Build V_DASHBOARD_BASE from `facts`, defaulting to the whole fact table.

        `annee` comes from the facts, so filtering on it enables partition pruning.
        """
        facts = self.read(FACT_TABLE) if facts is None else facts
        joined = views.with_patient(facts, self.sized(PATIENT_TABLE))
        return self._labelled(joined, facts, self.sized("dim_test"))

    def base_view_by_month(self, facts: DataFrame, tests: SizedFrame) -> DataFrame:
        """Build `base_view` from the given facts and their dim_test rows, sorted for writing.

        Facts are sorted before labels are joined, because wide rows would spill to disk. Within a
        month they are sorted by test, so the test attributes compress well in the output files.
        """
        patients = views.shown_of_patients(self.read(PATIENT_TABLE))
        months = self.sized("dim_date").derive(
            lambda df: df.select("id_date", "annee", "mois")
        )
        joined = lookup_gathered(
            facts.select(*_SAMPLE_SORT_COLUMNS),
            patients,
            "id_patient",
            scatter=RESULT_SALT_COLUMNS,
        )
        with_month = lookup(
            joined, months, "id_date", scatter=RESULT_SALT_COLUMNS, census=facts
        )
        ordered = sort_before_joins(
            with_month, [*_PARTITION_COLUMNS[DASHBOARD_VIEW], "id_test", "valeur"]
        )
        return self._labelled(
            ordered.withColumn("tranche_age", age_band()), facts, tests
        )

    def _labelled(
        self, joined: DataFrame, facts: DataFrame, tests: SizedFrame
    ) -> DataFrame:
        existing_columns = [name for name in joined.columns if name != "id_date"]
        dates = self.sized("dim_date").derive(lambda df: df.drop(*existing_columns))
        dimensions = {
            "id_test": tests,
            "id_service": self.sized("dim_service"),
            "id_date": dates,
        }
        for join_key, dimension in dimensions.items():
            joined = lookup(
                joined, dimension, join_key, scatter=RESULT_SALT_COLUMNS, census=facts
            )
        return joined.select(*views.BASE_COLUMNS)

    def dashboard_view(self) -> DataFrame:
        """Read the last catalogue job's V_DASHBOARD, a flat table partitioned by year and month."""
        return self.read(DASHBOARD_VIEW)

    def quality_view(self) -> DataFrame:
        """Build V_DATA_QUALITY from the fact table."""
        return views.quality_view(self.read(FACT_TABLE))

    def lineage_view(self) -> DataFrame:
        """Return V_LINEAGE, which is empty until lineage has been loaded."""
        if not self.has("etl_lineage"):
            return create_local_dataframe(self.spark, f"run_id string, {STEP_SCHEMA}")
        return self.read("etl_lineage").orderBy("etape")

    def publish(self, *names: str) -> None:
        """Register the named tables and views (all by default) as temporary views for SQL."""
        view_builders = {
            "v_dashboard_base": self.base_view,
            "v_data_quality": self.quality_view,
            "v_lineage": self.lineage_view,
        }
        for name in names or [*view_builders, *self._ledger()["tables"]]:
            df = view_builders[name]() if name in view_builders else self.read(name)
            df.createOrReplaceTempView(name.upper())

    def _storage(self, name: str, columns: dict[str, str]) -> BatchedTable:
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns.items())
        return BatchedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            _PARTITION_COLUMNS.get(name, ()),
        )

    def _ledger(self) -> dict:
        empty_ledger = {"revision": 0, "loads": {}, "tables": {}}
        return files.read_json(self.spark, f"{self.folder}/ledger.json", empty_ledger)

    def _commit(self, ledger: dict) -> None:
        files.write_json(self.spark, f"{self.folder}/ledger.json", ledger)


class WarehouseTransaction(Warehouse):
    """A warehouse with uncommitted changes, invisible to others. Allows one write per table."""

    def __init__(self, warehouse: Warehouse, ledger: dict):
        super().__init__(warehouse.spark, warehouse.folder)
        self._changed = ledger

    def replace(self, name: str, df: DataFrame, *extra_dfs: DataFrame) -> None:
        """Overwrite a table. Each DataFrame is written as its own batch, keeping its sort order."""
        self._write(name, df, kept={})
        for index, extra_df in enumerate(extra_dfs, 1):
            self._write(
                name, extra_df, self._changed["tables"][name]["batches"], f"-{index}"
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._write(
            name, df, kept=self._changed["tables"].get(name, {}).get("batches", {})
        )

    def record_load(self, name: str, report: LoadReport) -> None:
        """Record a completed load in the ledger."""
        self._changed["loads"][name] = asdict(report)

    def start_over(self, *tables: str) -> None:
        """Clear the load history and remove the given tables from the ledger."""
        self._changed["loads"].clear()
        for name in tables:
            self._changed["tables"].pop(name, None)

    @contextmanager
    def revision(self) -> Iterator[WarehouseTransaction]:
        """Yield this transaction, so that nested jobs share its commit."""
        yield self

    def publish(self, *names: str) -> None:
        """Do nothing; the caller that opened the transaction registers views after the commit."""

    def _ledger(self) -> dict:
        return self._changed

    def _write(self, name: str, df: DataFrame, kept: dict, suffix: str = "") -> None:
        batch_id = f"{self._changed['revision']}{suffix}"
        columns = dict(df.dtypes)
        observation = Observation()
        if batch_id in kept:
            raise ValueError(f"The table {name} was already written in this revision.")
        self._storage(name, columns).write(
            batch_id, df.observe(observation, *size_metrics(df))
        )
        self._changed["tables"][name] = {
            "columns": columns,
            "batches": kept | {batch_id: observation.get},
        }
