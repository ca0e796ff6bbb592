"""Size-limited sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.frames import deduplicate_by_id
from assaylake.operators.sizing import materialize

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 32 * 1024 * 1024


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and labels by a seeded hash of `doc_id`, within the row and byte limits.

    Null labels and labels without a matching document are ignored. A document with several labels
    gets the highest. Null text is treated as empty.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    return _collect_sample(
        docs,
        _get_document_labels(docs, labels, label_col),
        sort_key,
        max_rows,
        max_bytes,
    )


def sample_balanced_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like `sample_labelled_texts`, but roughly balance positives and others until one runs out.

    The third array holds sample weights that restore the true class proportions. If all labelled
    documents fit within the limits, every weight is 1.
    """
    doc_labels = materialize(_get_document_labels(docs, labels, label_col))
    num_positive = doc_labels.frame.filter("label > 0").count()
    num_negative = doc_labels.rows - num_positive
    uniform = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    rank_in_class = uniform * F.when(F.col("label") > 0, num_positive).otherwise(
        num_negative
    )
    texts, targets = _collect_sample(
        docs, doc_labels.frame, rank_in_class, max_rows, max_bytes
    )
    classes = (targets > 0).astype(int)
    sample_weights = (
        np.array([num_negative, num_positive])[classes] / np.bincount(classes)[classes]
    )
    return texts, targets, sample_weights / sample_weights.min(initial=np.inf)


def _get_document_labels(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("long").alias("label")
    ).dropna()
    max_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return max_labels.join(docs.select("doc_id").distinct(), "doc_id")


def _collect_sample(
    docs: DataFrame,
    doc_labels: DataFrame,
    sort_key: Column,
    max_rows: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    sampled_labels = materialize(
        doc_labels.orderBy(sort_key, "doc_id").limit(max_rows)
    ).frame
    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    sample = deduplicate_by_id(
        materialize(texts.join(F.broadcast(sampled_labels), "doc_id")).frame
    )
    sizes = sample.select("doc_id", "label", F.octet_length("text").alias("size"))
    cumulative_bytes = F.sum("size").over(Window.orderBy(sort_key, "doc_id"))
    candidates = sizes.filter(F.col("size") <= max_bytes).withColumn(
        "so_far", cumulative_bytes
    )
    selected = F.broadcast(candidates.filter(F.col("so_far") <= max_bytes))
    table = sample.join(selected, "doc_id", "left_semi").toArrow().sort_by("doc_id")
    return table["text"].combine_chunks(), table["label"].to_numpy()
