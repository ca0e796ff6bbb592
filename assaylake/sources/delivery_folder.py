"""Read delivered files from a folder, including files too large for a single task."""

import io
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.errors import AssayLakeError
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import measure_size, materialize
from assaylake.sources import export_format, files
from assaylake.sources.deliveries import (
    CHUNK_COLUMNS,
    MAX_WHOLE_FILE_BYTES,
    Deliveries,
    decode_whole_files,
)
from assaylake.sources.tables import create_local_dataframe

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCAN_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
_LISTING_SCHEMA = "fichier_id long, path string, uri string, size long, millis long"


def read_delivery_folder(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> Deliveries:
    """Read all CSV files under a folder, or a single file, assigning file IDs in path order.

    Files up to `whole_file_bytes` use Spark's file source. Larger files, and those Spark treats as
    hidden (leading '_' or '.'), are read directly by the tasks in byte ranges of that size.
    """
    all_files = sorted(
        files.walk_files(
            spark, files.require_path(spark, folder, "the delivered exports")
        )
    )
    csv_files = [file for file in all_files if file[0].lower().endswith(".csv")]
    listing_rows = [(file_id, *file) for file_id, file in enumerate(csv_files, start=1)]
    listing = create_local_dataframe(spark, _LISTING_SCHEMA, listing_rows).selectExpr(
        "* EXCEPT (millis)",
        "substring_index(path, '/', -1) AS nom_fichier",
        "cast(timestamp_millis(millis) AS timestamp_ntz) AS recu_le",
    )
    empty_files = listing.filter("size = 0").withColumn("contenu", F.lit(b""))
    needs_range_read = (F.col("size") > whole_file_bytes) | F.col("path").rlike("/[._]")

    scan = spark.read.format("binaryFile").load(folder, **_SCAN_OPTIONS)
    contents = scan.filter(F.col("length").between(1, whole_file_bytes)).selectExpr(
        "path", "content AS contenu"
    )
    small_files = measure_size(listing.filter(~needs_range_read & (F.col("size") > 0)))
    scanned = lookup(contents, small_files, "path", "inner", ["path"], census=listing)
    if scanned.count() != small_files.rows:
        raise AssayLakeError(
            f"The files in {folder} changed while they were being listed."
        )
    whole = decode_whole_files(scanned.unionByName(empty_files))
    return Deliveries(
        whole,
        _read_file_chunks(
            listing.filter(needs_range_read & (F.col("size") > 0)), whole_file_bytes
        ),
    )


def _read_file_chunks(listing: DataFrame, range_bytes: int) -> DataFrame:
    """Read files in chunks without shuffling their contents.

    The first pass counts the quotes in each byte range. A range starts inside a quoted field if and
    only if an odd number of quotes precedes it. The second pass uses this to find record boundaries.
    """
    start_offsets = F.posexplode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    )
    ranges = listing.select("*", start_offsets.alias("run", "start"))
    ranges = measure_size(ranges.withColumn("end", F.col("start") + range_bytes))

    def with_content(ranges_df: DataFrame) -> DataFrame:
        schema = ranges_df.withColumn("content", F.lit(b"")).schema.toNullable()
        return ranges_df.repartition(max(ranges.rows, 1)).mapInArrow(
            _read_ranges, schema
        )

    file_window = Window.partitionBy("fichier_id")
    content = F.col("content")
    text = content.cast("string")
    quote_count = F.regexp_count(F.decode(content, "ISO-8859-1"), F.lit('"'))
    lines = with_content(ranges.frame.withColumn("quoted", F.lit(None).cast("boolean")))
    range_stats = lines.withColumns(
        {"quotes": quote_count, "is_utf8": F.is_valid_utf8(text)}
    )
    with_quote_state = range_stats.drop("content").withColumns(
        {
            "quoted": (
                F.sum("quotes").over(file_window.orderBy("run")) - F.col("quotes")
            )
            % 2
            == 1,
            "is_utf8": F.bool_and("is_utf8").over(file_window),
        }
    )
    chunks = with_content(
        materialize(with_quote_state).frame if ranges.rows else with_quote_state
    )
    decoded = export_format.decode_content(content, F.col("is_utf8"))
    return chunks.withColumn("text", decoded).select(*CHUNK_COLUMNS)


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, row in enumerate(batch.to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(
                row["uri"].replace("s3a://", "s3://", 1)
            )
            with io.BufferedReader(filesystem.open_input_file(path)) as stream:
                content = _read_records_in_range(
                    stream, row["start"], row["end"], row["quoted"]
                )
            yield batch.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def _read_records_in_range(
    stream: io.BufferedReader, start: int, end: int, starts_in_quotes: bool | None
) -> bytes:
    """Read the records that start in a byte range, or raw lines if `starts_in_quotes` is None."""

    def read_rest_of_record(in_quotes: bool) -> bytes:
        lines = []
        while in_quotes and (line := stream.readline()):
            lines.append(line)
            in_quotes = line.count(b'"') % 2 == 0
        return b"".join(lines)

    if start:
        stream.seek(start - 1)
        stream.readline()
    read_rest_of_record(bool(starts_in_quotes))
    if stream.tell() >= end:
        return b""
    content = stream.read(end - 1 - stream.tell()) + stream.readline()
    return content + read_rest_of_record(
        starts_in_quotes is not None and content.count(b'"') % 2 == 1
    )
