import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from assaylake.llm import queries
from assaylake.llm.personal_data import (
    BASIC_DETECTORS,
    find_personal_data,
    redact_spans,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    get_query_plan,
    read_rows,
    settings,
    to_tuples,
)

# Every address and number below is synthetic or a published test value.


def spans_to_tuples(spans) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_query_returns_span_counts_and_digest_for_basic_detectors(spark, medium_dir):
    expected = []
    for row in read_rows(medium_dir, "documents"):
        spans = brute_force.plain_personal_data(row["text"])
        counts = [
            sum(span[0] == detector.kind for span in spans)
            for detector in BASIC_DETECTORS
        ]
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )
    assert_same_rows(
        queries.personal_data_spans(spark, medium_dir).drop("spans"), expected
    )


def test_basic_detectors_match_brute_force_on_fuzzed_and_edge_case_rows(spark):
    parts = [
        *"@.-+ ()a😀é\n01",
        "b@c.org",
        "255.",
        "256",
        "0007.",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    parts += ["+33 1 23 45", "6789", "00000000000000", " example ", "version"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3_000)]
    docs = with_clashing_columns(documents(spark, [*texts, *EDGE_CASE_ROWS]))
    actual = to_tuples(
        find_personal_data(docs, BASIC_DETECTORS).select("text", "spans")
    )
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    for text, spans in actual:
        assert spans_to_tuples(spans) == brute_force.plain_personal_data(text)


def test_extended_detectors_validate_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <iban> now",
        "DE89370400440532013000": "<iban>",
        "pay GB83 WEST 1234 5698 7654 32 now": None,
        "né 2 55 08 14 168 041 22.": "né <nir>.",
        "né 2 55 08 14 168 041 23.": None,
        "SSN: 123-45-6789": "SSN: <ssn>",
        "part 123-45-6789": None,
        "SSN: 666-45-6789": None,
        "4222222222222 (Visa)": "<short_card> (Visa)",
        "4222222222222": None,
        "Tél. 01 23 45 67 89 😀 a@b.fr": "Tél. <national_phone> 😀 <email>",
        "exemple de tél. 01 23 45 67 89": None,
        "1.2.3.4@b.org": "<email>",
        None: None,
    }
    spans_df = find_personal_data(documents(spark, cases))
    redacted = dict(
        to_tuples(spans_df.select("text", redact_spans(F.col("text"), F.col("spans"))))
    )
    assert redacted == {text: expected or text for text, expected in cases.items()}


def test_context_adjusts_score_without_dropping_span(spark):
    spans_df = find_personal_data(
        documents(spark, ["host 1.2.3.4", "1.2.3.4", "version 1.2.3.4"])
    )
    assert to_tuples(spans_df.select("spans.score")) == [([1.0],), ([0.75],), ([0.5],)]


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1 " * 300_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "é a@b.c " * 30_000,
    ]
    spans_df = find_personal_data(documents(spark, texts))
    summary_df = spans_df.selectExpr("size(spans)", "try_element_at(spans, -1).end")
    assert to_tuples(summary_df) == [
        (0, None),
        (0, None),
        (1, 400_003),
        (30_000, 239_999),
    ]


def test_query_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_query_plan(
        find_personal_data(queries.read_table(spark, sample_dir, "documents"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert find_personal_data(documents(spark, [])).collect() == []


def test_large_single_row_group_file_is_processed_on_all_cores(spark, tmp_path):
    table = pa.table(
        {
            "doc_id": range(200),
            "text": [generate_text(seed, 100) for seed in range(200)],
        }
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        spans_df = queries.personal_data_spans(spark, str(tmp_path))
        partition_ids = set(to_tuples(spans_df.select(F.spark_partition_id())))
    assert len(partition_ids) == spark.sparkContext.defaultParallelism
