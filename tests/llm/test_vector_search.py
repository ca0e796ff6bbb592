import duckdb
import numpy as np

from assaylake.llm import queries
from assaylake.llm.ball_tree import BallTree, TopKCandidates
from assaylake.llm.vector_search import top_inner_products
from assaylake.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.support import assert_same_rows, settings


def table(spark, rows, element_type="long"):
    return create_local_dataframe(
        spark, f"vec_id long, embedding array<{element_type}>", rows
    )


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    actual = queries.nearest_embeddings(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_handles_ties_and_duplicate_vectors_across_shards(spark):
    points = np.random.default_rng(1).integers(-3, 4, (1500, 4))
    points[::3] = [3, 3, 3, 3]
    vectors = dict(enumerate(points.tolist()))
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 1500, 25)} | {
        -1: [0, 0, 0, 0]
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        input_dfs = table(spark, query_vectors.items()), table(spark, vectors.items())
        result_df = top_inner_products(*input_dfs, 7, shard_bytes=30_000)
        assert_same_rows(
            result_df, brute_force.top_inner_products(query_vectors, vectors, 7)
        )


def test_handles_edge_case_vectors_and_shards_smaller_than_k(spark):
    valid_vectors = {1: [1.5, -2.0], 2: [4.0], 3: [], 4: [-1.0, 0.5, 9.0]}
    edge_cases = [(1, [0.0]), (2, [4.0]), (None, [1.0]), (5, None), (6, [1.0, None])]
    edge_cases += [(7, [float("nan")]), (8, [-float("inf")])]
    df = table(spark, [*valid_vectors.items(), *edge_cases], "double").selectExpr(
        "*", "'x' AS shard", "0 AS score"
    )
    result_df = top_inner_products(df, df, shard_bytes=50)
    assert_same_rows(
        result_df, brute_force.top_inner_products(valid_vectors, valid_vectors, 5)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = {0: [2**31, 1], 1: [2**31, 2], 2: [2**31, 3]}
    df = table(spark, vectors.items())
    assert_same_rows(
        top_inner_products(df, df), brute_force.top_inner_products(vectors, vectors, 5)
    )


def test_empty_table_returns_no_matches(spark):
    assert top_inner_products(table(spark, [(1, [1])]), table(spark, [])).count() == 0


def test_bounds_prune_most_of_clustered_shard_and_shared_threshold_prunes_all():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(16, 8)), 256, axis=0)
    points += rng.normal(size=(4096, 8)) / 50
    tree = BallTree(np.arange(4096), points)
    query_vectors = points[::128]

    def count_computed_scores(min_score: float) -> int:
        return tree.search(
            query_vectors,
            None,
            TopKCandidates(np.full(32, min_score), np.zeros(32, np.int64), 5),
        )

    assert count_computed_scores(-np.inf) < 32 * 4096 / 4
    assert count_computed_scores(1000.0) == 0
