import random
import zlib
from collections import Counter

from assaylake.llm import queries
from assaylake.llm.sharding import (
    partition_graph,
    shard_documents,
    build_shard_manifest,
)
from assaylake.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import read_rows, to_tuples


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_shard_query_assigns_every_document_with_size_and_checksum(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    rows = queries.document_shards(spark, medium_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    manifest = {row.doc_id: (row.size, row.text_crc32) for row in rows}
    assert manifest == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_assigns_edge_case_rows_and_colocates_large_duplicate_group(spark, as_if_large):
    input_rows = [*["copy"] * 30, *map(str, range(20)), *EDGE_CASE_ROWS]
    docs_df = with_clashing_columns(documents(spark, input_rows))
    sharded_df = shard_documents(docs_df, 3)
    rows = sharded_df.collect()
    assert sharded_df.columns == docs_df.columns and rows[0]["node"] == {"kept": 1}
    assert_shards_balanced_and_contiguous(rows, 3)
    assert Counter(row[:3] for row in rows) == Counter(
        row[:3] for row in docs_df.collect()
    )
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) >= 15


def test_label_propagation_reduces_edge_cut_when_shards_are_full(spark):
    rng = random.Random(3)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(200)
        for _ in range(5)
    ]
    edges_df = create_local_dataframe(
        spark, "one long, other long", [*edges, (1, None), (2, 999)]
    )
    nodes_df = spark.range(200).toDF("node")

    def count_cut_edges(iterations: int) -> int:
        shard_by_node = dict(
            to_tuples(partition_graph(nodes_df, edges_df, 4, iterations))
        )
        assert Counter(shard_by_node.values()) == dict.fromkeys(range(4), 50)
        return sum(shard_by_node[src] != shard_by_node[dst] for src, dst in edges)

    assert count_cut_edges(8) < 0.6 * count_cut_edges(0)


def test_manifest_handles_empty_table_and_fewer_rows_than_shards(spark):
    assert build_shard_manifest(documents(spark, []), 4).collect() == []
    rows = (
        build_shard_manifest(documents(spark, [None, "é"]), 4)
        .orderBy("doc_id")
        .collect()
    )
    assert_shards_balanced_and_contiguous(rows, 4)
    assert [(row.size, row.text_crc32) for row in rows] == [
        (1, 0),
        (3, zlib.crc32("é".encode())),
    ]
