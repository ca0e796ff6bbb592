"""Multinomial naive Bayes that keeps its counts in a DataFrame to scale to any number of classes.

Training and prediction rows have `clues`, an array of feature indices. Each feature adds a lift
(a log-score increment) to every class it was observed with. Each row is scored against all classes
as `prior + length * unseen` plus the sum of its lifts for that class.

Tiles of rows are cogrouped with blocks of classes, both of bounded size. Lifts are summed within
each cogroup, so shuffle size scales with the rows rather than with features times classes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.operators.joins import lookup
from assaylake.operators.ordering import with_row_numbers
from assaylake.operators.sizing import materialize

# These bound each task's score matrix. More classes or rows produce more blocks or tiles.
CLASSES_PER_BLOCK = 128
ROWS_PER_TILE = 25_000

# Lifts are fixed-point multiples of 1 / _SCALE, so sums and ties do not depend on summation order.
_SCALE = 100_000


def hash_feature(value: Column | str, num_features: int) -> Column:
    """Hash a value to a feature index below `num_features`."""
    return F.pmod(F.xxhash64(value), F.lit(num_features)).cast("int")


def _class_block_id() -> Column:
    return F.expr(f"int(number DIV {CLASSES_PER_BLOCK}) AS block")


def _explode_range(end: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max(end, 1) - 1)))


def _best_class_per_block(
    df: DataFrame, classes: DataFrame, keys: Sequence[str], num_features: int
) -> DataFrame:
    """Return the best `label`, its `score` and summed `odds` relative to it, per row and block."""

    def flatten(lists: pa.ChunkedArray) -> np.ndarray:
        return pc.list_flatten(lists).to_numpy()

    def get_parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
        return pc.list_parent_indices(lists.combine_chunks()).to_numpy()

    def score_tile(tile: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(tile) and len(block)):
            empty = pa.array([], pa.float64())
            return pa.table(
                [*tile.select(keys)[:0].columns, block["label"][:0], empty, empty],
                names,
            )
        block = block.sort_by("number")
        lifts = np.zeros((num_features, len(block)), np.int32)
        lifts[flatten(block["clues"]), get_parent_indices(block["clues"])] = flatten(
            block["lifts"]
        )

        lift_sums = np.zeros((len(tile), len(block)), np.int64)
        if "numbers" in tile.column_names:
            class_indices = flatten(tile["numbers"]) - block["number"][0].as_py()
            lift_sums[get_parent_indices(tile["numbers"]), class_indices] = flatten(
                tile["lifts"]
            )
        features = flatten(tile["clues"])
        lengths = pc.list_value_length(tile["clues"]).to_numpy()
        starts = np.cumsum(lengths) - lengths
        rows = np.arange(len(tile))
        for position in range(lengths.max()):
            rows = rows[lengths[rows] > position]
            lift_sums[rows] += lifts[features[starts[rows] + position]]

        scores = block["prior"].to_numpy() + np.outer(
            lengths, block["unseen"].to_numpy()
        )
        scores += lift_sums / _SCALE
        labels = block["label"].take(scores.argmax(axis=1))
        best_scores = scores.max(axis=1)
        odds = np.exp(scores - best_scores[:, None]).sum(axis=1)
        return pa.table([*tile.select(keys).columns, labels, best_scores, odds], names)

    schema = StructType(
        [*df.select(*keys).schema, classes.schema["label"]]
    ).toNullable()
    names = schema.add("score", "double").add("odds", "double").names
    cogrouped = df.groupBy("tile", "block").cogroup(classes.groupBy("tile", "block"))
    return cogrouped.applyInArrow(score_tile, schema)


class NaiveBayes:
    """Classifier fitted on materialized `examples` with `label`, features `clues` and weight `n`."""

    def __init__(self, examples: DataFrame, num_features: int, smoothing: float):
        self._examples = examples
        self._features = num_features
        self._smoothing = smoothing
        total_weight = examples.agg(F.sum("n")).first()[0] or 1
        log_prior = F.log(F.sum("n") / total_weight).alias("prior")
        unseen_log_prob = F.log(
            smoothing / (F.expr("sum(n * size(clues))") + smoothing * num_features)
        )
        classes = (
            examples.groupBy("label")
            .agg(log_prior, unseen_log_prob.alias("unseen"))
            .dropna()
        )
        self._classes = materialize(
            with_row_numbers(classes, ["label"], "number", after=-1)
        )

    def _lifts(self, df: DataFrame, key: str, lift: Column) -> DataFrame:
        counts = (
            df.filter(F.isnotnull(key)).groupBy(key, "label").agg(F.sum("n").alias("n"))
        )
        scaled = (lift.cast("decimal(8, 5)") * _SCALE).cast("int").alias("lift")
        return lookup(counts, self._classes, "label", "inner").select(
            key, "number", scaled
        )

    def votes(self, key: str, lift: Column) -> DataFrame:
        """Return class `numbers` and `lifts` per `voter`, a struct of `key` and the class block.

        `lift` may reference the count `n` and the log `prior`.
        """
        grouped = self._lifts(self._examples, key, lift).groupBy(key, _class_block_id())
        aggregated = grouped.agg(
            F.collect_list(F.struct("number", "lift")).alias("votes")
        )
        return aggregated.select(
            F.struct(key, "block"), "votes.number", "votes.lift"
        ).toDF("voter", "numbers", "lifts")

    def _classes_with_clues(self) -> DataFrame:
        """Return one row per class with its observed features (`clues`) and their `lifts`."""
        exploded = self._examples.select("label", "n", F.explode("clues").alias("clue"))
        lifts = self._lifts(exploded, "clue", F.log1p(F.col("n") / self._smoothing))
        feature_lifts = F.collect_list(F.struct("clue", "lift")).alias("votes")
        aggregated = lifts.groupBy("number").agg(feature_lifts)
        class_features = aggregated.selectExpr(
            "number", "votes.clue AS clues", "votes.lift AS lifts"
        )
        return self._classes.frame.join(class_features.hint("merge"), "number", "left")

    def predict(
        self, df: DataFrame, keys: Sequence[str], extra_lifts: DataFrame | None = None
    ) -> DataFrame:
        """Return the most likely `label` and its `posterior` for each row.

        `keys` must uniquely identify each row. `extra_lifts`, as returned by `votes`, is joined on
        the column it was computed for and added to the row's feature lifts.
        """
        valid = materialize(df.filter("clues IS NOT NULL"))
        num_tiles = valid.rows // ROWS_PER_TILE + 1
        num_blocks = (self._classes.rows - 1) // CLASSES_PER_BLOCK + 1
        replicated = valid.frame.withColumn("block", _explode_range(num_blocks))
        lift_cols = []
        if extra_lifts is not None:
            keyed = replicated.withColumn(
                "voter", F.struct(*extra_lifts.schema["voter"].dataType.names)
            )
            replicated = lookup(keyed, extra_lifts, "voter", scatter=keys)
            lift_cols = ["numbers", "lifts"]
        tile_id = F.pmod(F.xxhash64(*keys), F.lit(num_tiles)).cast("int").alias("tile")
        scores = _best_class_per_block(
            replicated.select(*keys, "clues", *lift_cols, "block", tile_id),
            self._classes_with_clues().select(
                "*", _class_block_id(), _explode_range(num_tiles).alias("tile")
            ),
            keys,
            self._features,
        )
        odds_scale = F.exp(
            F.col("score") - F.max("score").over(Window.partitionBy(*keys))
        )
        return (
            scores.withColumn("odds", F.col("odds") * odds_scale)
            .groupBy(*keys)
            .agg(
                F.expr("min_by(label, struct(-score, label)) AS label"),
                F.expr("1 / sum(odds) AS posterior"),
            )
        )
