import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assaylake.llm import queries
from assaylake.llm.quality import train_quality_model
from assaylake.llm.toxicity import drop_toxic, train_toxicity_model
from assaylake.llm.training import sample_balanced_texts, sample_labelled_texts
from assaylake.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_rows, to_tuples

# Made-up insults keyed by severity grade, from mild to severe.
INSULTS = {1: ["blorp", "snerk"], 2: ["grunk", "zorch"], 3: ["vexmaw", "kraal"]}


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, "doc_id long, mark int", rows)


def graded_text(number: int) -> str:
    insults = random.Random(number).choices(INSULTS.get(number % 4, [""]), k=2)
    return f"{insults[0].upper()}! {generate_text(number, 40)} “{insults[1]}”"


def test_sample_respects_size_limits_and_handles_edge_case_labels(spark):
    docs = documents(
        spark, [*(generate_text(seed, 10) for seed in range(50)), *EDGE_CASE_ROWS]
    )
    edge_case_labels = make_labels_df(
        spark,
        [(1005, 0), (1005, 1), (-5, 0), (1003, None), (None, 1), (77, 1), (2**62, 1)],
    )
    texts, targets = sample_labelled_texts(
        docs, edge_case_labels, "mark", 10, 10_000, seed=0
    )
    assert (texts.to_pylist(), targets.tolist()) == (
        ["", generate_text("twice", 120)],
        [0, 1],
    )

    labels = make_labels_df(spark, [(doc_id, 1) for doc_id in range(50)])
    assert len(sample_labelled_texts(docs, labels, "mark", 20, 10_000, seed=0)[1]) == 20
    texts, _ = sample_labelled_texts(docs, labels, "mark", 20, 300, seed=0)
    assert 200 < len("".join(texts.to_pylist()).encode()) <= 300


def test_balanced_sample_favours_minority_class_and_returns_sample_weights(spark):
    docs = documents(spark, map(str, range(1_000)))
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(1_000)]
    )
    _, targets, weights = sample_balanced_texts(
        docs, labels, "mark", 100, 10_000, seed=0
    )
    assert (len(targets), targets.sum()) == (100, 20)
    assert np.bincount(targets, weights).tolist() == pytest.approx([980, 20])
    assert set(
        sample_balanced_texts(docs, labels, "mark", 1_000, 10_000, seed=0)[2]
    ) == {1}


def test_balanced_sampling_preserves_toxicity_base_rate(spark):
    docs = documents(spark, ["the same words"] * 1_000)
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 50)) for doc_id in range(1_000)]
    )
    model = train_toxicity_model(docs, labels, "mark", max_rows=60)
    assert docs.select(model.assess()["probability"]).first()[0] == pytest.approx(0.05)


def test_predicts_quality_of_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored = {
        row[0]: row for row in to_tuples(queries.quality_scores(spark, medium_dir))
    }
    labels = read_rows(medium_dir, "labels")
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    assert all(scored[row["doc_id"]][1] for row in held_out)
    assert all(
        predicted == (score >= 0.3) for _, _, score, predicted in scored.values()
    )
    for quality in (0, 1):
        is_correct = [
            scored[row["doc_id"]][3] == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.85

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert {
        row[0]: row for row in to_tuples(queries.quality_scores(spark, str(tmp_path)))
    } == scored


def test_character_ngrams_generalise_to_unseen_words_and_score_edge_case_rows(spark):
    texts = [
        generate_text(doc_id, 12).replace(" ", "zz " if doc_id % 2 else " ")
        for doc_id in range(120)
    ]
    docs = with_clashing_columns(documents(spark, [*texts, *EDGE_CASE_ROWS]))
    labels = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(80)])
    model = train_quality_model(docs, labels, "mark", steps=2_000)
    scored = to_tuples(docs.select("doc_id", model.score()))
    scores = dict(scored)
    assert [round(scores[doc_id]) for doc_id in range(80, 120)] == [0, 1] * 20
    assert len(scored) == 120 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert scores[-5] == scores[1001]
    assert documents(spark, [texts[99]]).select(model.score()).first()[0] == scores[99]


def test_ordinal_model_predicts_four_severity_grades(spark):
    docs = documents(spark, map(graded_text, range(600)))
    model = train_toxicity_model(
        docs, make_labels_df(spark, [(n, n % 4) for n in range(400)]), "mark"
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    for doc_id, prediction in to_tuples(
        docs.filter("doc_id >= 400").select("doc_id", model.assess())
    ):
        assert prediction["grade"] == doc_id % 4
        assert abs(prediction["severity"] - doc_id % 4) < 0.3
        assert round(prediction["probability"]) == (doc_id % 4 > 0)


def test_drops_long_text_with_toxic_suffix_and_keeps_edge_case_rows(spark):
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    )
    model = train_toxicity_model(
        documents(spark, map(graded_text, range(400))), labels, "mark"
    )
    docs = with_clashing_columns(
        documents(
            spark,
            [generate_text("padding", 100_000) + " kraal, vexmaw", *EDGE_CASE_ROWS],
        )
    )
    assert drop_toxic(docs, model).collect() == docs.collect()[1:]


def test_detects_toxicity_in_held_out_documents(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels.filter("doc_id % 3 != 0"))
    held_out_df = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    predictions = to_tuples(
        held_out_df.select("lang", "toxic", model.assess()["grade"])
    )
    assert np.mean([grade for _, toxic, grade in predictions if not toxic]) <= 0.05
    assert (
        np.mean([grade for lang, toxic, grade in predictions if toxic and lang == "en"])
        >= 0.8
    )
    assert queries.toxicity_scores(spark, medium_dir).count() == docs.count()


def test_defaults_to_neutral_quality_and_zero_toxicity_without_labels(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["kraal", None])
    quality_model = train_quality_model(empty_docs, make_labels_df(spark, []), "mark")
    toxicity_model = train_toxicity_model(
        docs, make_labels_df(spark, [(0, None)]), "mark"
    )
    scores = [quality_model.score(), toxicity_model.assess()["severity"]]
    assert to_tuples(docs.select(*scores)) == [(0.5, 0.0)] * 2
    assert empty_docs.select(*scores).collect() == []
