"""Corpus operators with their production settings, exposed as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, source, ...), `labels` (doc_id,
quality, toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.decontamination import find_leaks
from assaylake.llm.minhash import MinHashSimilarity
from assaylake.llm.mixing import plan_mix
from assaylake.llm.near_duplicates import near_duplicate_groups
from assaylake.llm.personal_data import BASIC_DETECTORS, find_personal_data
from assaylake.llm.quality import train_quality_model
from assaylake.llm.repeated_passages import remove_repeated_passages
from assaylake.llm.sharding import build_shard_manifest
from assaylake.llm.token_files import read_token_files, write_token_files
from assaylake.llm.toxicity import train_toxicity_model
from assaylake.llm.vector_search import top_inner_products
from assaylake.operators.sizing import prevent_filter_pushdown
from assaylake.session import create_workspace
from assaylake.sources import files

QUERY_STRIDE = 50
NUM_FOLDS = 5
QUALITY_CUTOFF = 0.3
NUM_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    path = files.require_path(spark, f"{data_dir}/{name}.parquet", f"the table {name}")
    return spark.read.parquet(path)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few row groups to keep the cores busy."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) > cores:
        return docs
    non_empty_partitions = docs.select(F.spark_partition_id()).distinct().count()
    return (
        docs if 2 * non_empty_partitions > cores else docs.repartition(cores, "doc_id")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th vector, quantised to 1/256."""

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the documents from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    model = train_quality_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards balanced by row count, co-locating identical texts."""
    return build_shard_manifest(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset and checksum.

    The tokenizer is loaded from the directory set in the TOKENIZER_DIR environment variable.
    """
    token_dir = out_dir or create_workspace(spark, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        tokenizer_path,
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, token_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% three-word shingle similarity; flag each group's lowest id as `kept`."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashSimilarity(words=3, percent=85)
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the basic PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    basic_kinds = [detector.kind for detector in BASIC_DETECTORS]
    detected = find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id", "spans"
    )
    return prevent_filter_pushdown(detected, "spans").select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ],
        F.sha2(format_spans(filter_spans(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with sources weighted 1, 2, 3, 1, ... in name order."""
    plan = plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether its predicted grade is toxic (> 0)."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.assess().alias("verdict"))
    return scored.selectExpr("doc_id", "verdict.severity", "verdict.grade > 0 AS toxic")


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats and digests after removing repeated substrings of 400+ bytes."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count and minimum edit distance."""
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("items"), F.min("edits").alias("edits")
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(leak_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "zeroifnull(items) AS n_items",
            "edits",
        )
    )
