"""Check that results are unchanged when each task reading the documents fails once at the end."""

import os

import pytest
from pyspark import TaskContext

from assaylake.llm import queries
from assaylake.llm.decontamination import find_leaks
from assaylake.llm.mixing import plan_mix
from assaylake.llm.near_duplicates import near_duplicate_groups
from assaylake.llm.repeated_passages import remove_repeated_passages
from assaylake.llm.sharding import build_shard_manifest
from assaylake.llm.token_files import read_token_files, write_token_files
from assaylake.llm.toxicity import train_toxicity_model
from assaylake.llm.vector_search import top_inner_products
from assaylake.session import create_workspace
from tests.llm.corpora import documents, generate_text, perturb_text


def token_round_trip(docs):
    output_dir = create_workspace(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    write_token_files(docs, output_dir, tokenizer_path, end_id=1, tokens_per_file=500)
    return read_token_files(docs.sparkSession, output_dir)


def quoted_openings(docs):
    items = documents(
        docs.sparkSession, [generate_text(seed, 20) for seed in range(20)]
    )
    return find_leaks(docs, items.withColumnRenamed("doc_id", "item_id"))


def graded_from_a_sample(docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    return docs.select(
        "doc_id", train_toxicity_model(docs, labels, max_rows=16).assess()
    )


def nearest_by_letter_counts(docs):
    counts_expr = (
        "transform(array('a', 'b', 'c'), letter -> regexp_count(text, letter))"
    )
    vectors = docs.selectExpr("doc_id AS vec_id", f"{counts_expr} AS embedding")
    return top_inner_products(vectors, vectors, k=1).withColumnRenamed(
        "query_id", "doc_id"
    )


OPERATORS = {
    "decontamination": quoted_openings,
    "toxicity": graded_from_a_sample,
    "vector_search": nearest_by_letter_counts,
    "near_duplicates": near_duplicate_groups,
    "repeated_passages": remove_repeated_passages,
    "mixing": lambda docs: plan_mix(docs, [1], share=0.5),
    "sharding": lambda docs: build_shard_manifest(docs, 3),
    "token_files": token_round_trip,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    docs = documents(
        spark,
        [perturb_text(generate_text(n % 20, 120), n % 3 // 2, n) for n in range(40)],
    )
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    expected, actual = (
        OPERATORS[name](df).orderBy("doc_id").collect() for df in (docs, flaky_docs)
    )
    assert actual == expected and len(expected) == 40
