"""Tokenized corpus files that support random access to any token without decoding others.

A folder contains `codes/*.dac` in the `direct_codes` format and `manifest`, a Parquet table with
one row per file: its name, its `first` token offset in the corpus, and its document ids and
lengths. Readers only use files in the manifest, so failed or retried tasks expose no partial data.
"""

import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm import direct_codes, texts
from assaylake.llm.direct_codes import DirectCodesReader
from assaylake.llm.frames import arrow_schema, small_batches
from assaylake.llm.tokenizing import CachingEncoder
from assaylake.operators.ordering import with_running_totals
from assaylake.sources import files

TOKENS_PER_FILE = 2_000_000
# Large tasks keep the encoder's word cache hit rate high.
TEXT_BYTES_PER_TASK = 128 * 1024 * 1024

_ENCODE_BLOCK_BYTES = 2 * 1024 * 1024
_FILES_PER_TASK = 8
_FILE_SCHEMA = "part int, serial int, name string, tokens long, doc_ids array<long>, lengths array<long>"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
    split_on_words: bool = True,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids in ascending `doc_id` order.

    The folder must not already contain a manifest. Documents never span files, so `tokens_per_file`
    is approximate. Null or empty text produces only `end_id`. Every row is written: null ids sort
    last, and duplicate ids are ordered by text. Other columns are ignored, and empty input produces
    an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    codes_uri = files.qualify_path(spark, f"{folder}/codes")
    schema = arrow_schema(_FILE_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = _encode_batches(
            batches, CachingEncoder(tokenizer_definition, split_on_words), end_id
        )
        for file_index, batch in enumerate(_batch_by_file(encoded, tokens_per_file)):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.dac"
            ids = batch["ids"].flatten().to_numpy()
            filesystem, path = _resolve_filesystem(codes_uri)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(f"{path}/{name}") as stream:
                stream.write(direct_codes.encode(ids))
            pa.default_memory_pool().release_unused()
            doc_metadata = (
                batch["doc_id"].to_pylist(),
                batch["ids"].value_lengths().to_pylist(),
            )
            entry = partition_id, file_index, name, len(ids), *doc_metadata
            yield pa.record_batch([[value] for value in entry], schema)

    df = docs.select(F.col("doc_id").cast("long"), "text")
    text_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        text_bytes // TEXT_BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    sort_key = F.asc_nulls_last("doc_id")
    sorted_docs = df.repartitionByRange(num_partitions, sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    file_entries = sorted_docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        write_partition, _FILE_SCHEMA
    )
    with small_batches(spark):
        entries_with_totals = with_running_totals(
            file_entries, ["part", "serial"], ["tokens"]
        )
    manifest = entries_with_totals.selectExpr(
        "name", "tokens_running - tokens AS first", "tokens", "doc_ids", "lengths"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` token offset in the corpus and token `ids`.

    `ids` is an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
    """
    codes_uri = files.qualify_path(spark, f"{folder}/codes")

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with _open_input_file(codes_uri, entry["name"]) as file:
                ids = DirectCodesReader(file).decode()
            offsets = texts.lengths_to_offsets(entry["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(entry["doc_ids"], pa.int64()),
                    "start": entry["first"] + offsets[:-1],
                    "ids": _split_ids_by_document(
                        ids, offsets.astype(np.int32), packed
                    ),
                }
            )

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(manifest.count() // _FILES_PER_TASK + 1)
    ids_type = "binary" if packed else "array<int>"
    return repartitioned.mapInArrow(
        read_files, f"doc_id long, start long, ids {ids_type}"
    )


def read_token_at(spark: SparkSession, folder: str, position: int) -> int:
    """Return the token id at `position` in the corpus, reading a few bytes of one token file."""
    manifest = spark.read.parquet(f"{folder}/manifest").select(
        "name", "first", "tokens"
    )
    contains_position = (F.col("first") <= position) & (
        F.col("first") + F.col("tokens") > position
    )
    entry = manifest.filter(contains_position).first()
    if entry is None:
        raise IndexError(position)
    with _open_input_file(
        files.qualify_path(spark, f"{folder}/codes"), entry["name"]
    ) as file:
        return DirectCodesReader(file)[position - entry["first"]]


def _split_ids_by_document(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_input_file(folder_uri: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder_uri)
    return filesystem.open_input_file(f"{path}/{name}")


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for block in texts.iter_text_blocks(batches, _ENCODE_BLOCK_BYTES):
        ids = encoder.encode(block["text"])
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
        id_lists = pa.LargeListArray.from_arrays(
            ids.offsets + np.arange(len(ids) + 1), ids_with_eos
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "ids": id_lists})


def _batch_by_file(
    encoded: Iterable[pa.RecordBatch], tokens_per_file: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], tokens_per_file
    for block in encoded:
        while block.num_rows:
            running_totals = np.cumsum(block["ids"].value_lengths().to_numpy())
            num_rows = min(
                int(np.searchsorted(running_totals, remaining_tokens)) + 1,
                block.num_rows,
            )
            buffer.append(block[:num_rows])
            block = block[num_rows:]
            remaining_tokens = remaining_tokens - running_totals[num_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], tokens_per_file
    if buffer:
        yield pa.concat_batches(buffer)
