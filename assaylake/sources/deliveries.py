"""Checking delivered files and reading their records, by one rule whatever their size or source.

The unit of work is a run: consecutive whole records of one file. A small file is a single run and
is checked within its own row. Only the runs of larger files are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.sizing import (
    prevent_filter_pushdown,
    materialize,
    repartition_small_scan,
)
from assaylake.sources import export_format

MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024
LINES_PER_CHUNK = 20_000

CHUNK_COLUMNS = ("fichier_id", "nom_fichier", "recu_le", "is_utf8", "run", "text")

# Turns an aggregate and a column into that aggregate over the runs of the row's file.
_FileAggregator = Callable[[Callable[[Column], Column], Column], Column]


@dataclass(frozen=True)
class ValidatedDeliveries:
    """Runs of `lines`, each with its file's verdict and the number of lines `earlier` in it."""

    runs: DataFrame

    @property
    def audit(self) -> DataFrame:
        """A row for every file."""
        return self.runs.filter("run = 0").selectExpr(
            "fichier_id",
            "nom_fichier",
            "recu_le",
            "if(is_utf8, 'utf-8', 'latin-1') AS encodage",
            "statut",
            "bigint(nb_enregistrements) AS nb_enregistrements",
            "bigint(nb_courts) AS nb_courts",
        )

    @property
    def records(self) -> DataFrame:
        """A row for every record of an accepted file."""
        accepted = prevent_filter_pushdown(self.runs, "statut").filter(
            export_format.is_accepted_status()
        )
        # A plain explode would get a filter for empty runs, which cuts every file once more.
        lines = F.posexplode_outer("lines").alias("index", "record")
        return (
            accepted.select("fichier_id", "positions", "earlier", lines)
            .withColumn("rang", F.col("earlier") + F.col("index"))
            .filter("rang > 0")
            .withColumn("fields", export_format.split_fields(F.col("record")))
            .select("fichier_id", "rang", *export_format.get_export_columns())
        )


@dataclass(frozen=True)
class Deliveries:
    """Decoded files in the `RUN_COLUMNS`: those left `whole`, and those `cut` into runs."""

    whole: DataFrame
    cut: DataFrame

    def checked(self) -> ValidatedDeliveries:
        """The files with their verdicts, for a single use."""
        return ValidatedDeliveries(
            _validate_whole_files(self.whole).unionByName(
                _validate_chunked_files(_split_lines(self.cut))
            )
        )

    def pinned(self) -> ValidatedDeliveries:
        """The same for several uses, with each file read and split once."""
        whole = materialize(_validate_whole_files(self.whole)).frame
        cut = materialize(_split_lines(self.cut))
        return ValidatedDeliveries(
            whole.unionByName(_validate_chunked_files(cut.frame)) if cut.rows else whole
        )


def decode_deliveries(
    files: DataFrame,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_run: int = LINES_PER_CHUNK,
) -> Deliveries:
    """The files that lie in the binary column `contenu`, as in `lab_files`."""
    is_large = F.zeroifnull(F.length("contenu")) > whole_file_bytes
    runs = F.posexplode_outer(export_format.split_chunks(F.col("text"), lines_per_run))
    cut = decode_whole_files(files.filter(is_large)).select(
        *CHUNK_COLUMNS[:-2], runs.alias("run", "text")
    )
    whole = decode_whole_files(
        repartition_small_scan(files.filter(~is_large), "fichier_id")
    )
    return Deliveries(whole, cut.repartition("fichier_id", "run"))


def decode_whole_files(files: DataFrame) -> DataFrame:
    """Decode each file's `contenu` as its one run."""
    content = F.col("contenu")
    encoded = files.withColumn("is_utf8", F.is_valid_utf8(content.cast("string")))
    text = export_format.decode_content(content, F.col("is_utf8"))
    return encoded.withColumns({"run": F.lit(0), "text": text}).select(*CHUNK_COLUMNS)


def _split_lines(runs: DataFrame) -> DataFrame:
    """Cut runs into their `n` `lines`; `shapes` counts those by their number of fields."""
    unmarked = export_format.strip_bom(F.col("text"))
    text = F.when(F.col("run") == 0, unmarked).otherwise(F.col("text"))
    split = runs.withColumn("lines", export_format.split_records(text)).drop("text")
    shape = "named_struct('width', width, 'n', size(widths) - size(array_remove(widths, width)))"
    return split.withColumn(
        "widths", F.transform("lines", export_format.count_fields)
    ).selectExpr(
        "* EXCEPT (widths)",
        "get(lines, 0) AS first_line",
        "size(lines) AS n",
        f"transform(array_distinct(widths), width -> {shape}) AS shapes",
    )


def _validate_chunks(
    runs: DataFrame, over_file: _FileAggregator, earlier: Column
) -> DataFrame:
    opening = F.when(F.isnotnull("first_line"), F.struct("run", "first_line"))
    headed = runs.withColumn("first_line", over_file(F.min, opening)["first_line"])
    headed = headed.withColumn(
        "header", export_format.split_fields(F.col("first_line"))
    )
    short = F.expr(
        "aggregate(shapes, 0, (sum, shape) -> sum + if(shape.width < size(header), shape.n, 0))"
    )
    measured = headed.withColumns(
        {
            "earlier": earlier.cast("bigint"),
            "nb_enregistrements": F.greatest(
                over_file(F.sum, F.col("n")) - 1, F.lit(0)
            ),
            "nb_courts": over_file(F.sum, short),
            "widest": over_file(F.max, F.array_max("shapes.width")),
        }
    )
    return export_format.with_validation_status(measured).drop(
        "first_line", "header", "n", "shapes", "widest"
    )


def _validate_whole_files(files: DataFrame) -> DataFrame:
    return _validate_chunks(
        _split_lines(files), lambda aggregate, value: value, earlier=F.lit(0)
    )


def _validate_chunked_files(runs: DataFrame) -> DataFrame:
    """Only a summary of each run meets those of the file's other runs."""
    file = Window.partitionBy("fichier_id")
    earlier = F.sum("n").over(file.orderBy("run")) - F.col("n")
    verdicts = _validate_chunks(
        runs.drop("lines"),
        lambda aggregate, value: aggregate(value).over(file),
        earlier,
    )
    return verdicts.join(
        runs.select("fichier_id", "run", "lines"), ["fichier_id", "run"]
    )
