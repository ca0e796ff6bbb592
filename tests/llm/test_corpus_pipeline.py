import pyarrow.parquet as pq

import corpus_pipeline
from assaylake.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    documents,
    generate_text,
    perturb_text,
    with_clashing_columns,
)


def write_tables(spark, directory, docs, toxic_ids=()):
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(60)]
    tables = {
        "documents": docs,
        "labels": create_local_dataframe(spark, "doc_id long, toxic int", labels),
        "benchmark": create_local_dataframe(
            spark, "item_id long, text string", [(0, generate_text("item", 30))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic_ids = {*range(0, 60, 4), 70}
    # "grunk" is a made-up insult.
    texts = [
        generate_text(doc_id, 100) + " grunk grunk" * (doc_id in toxic_ids)
        for doc_id in range(80)
    ]
    texts += [
        texts[1],
        perturb_text(texts[2], 1, 0),
        f"{generate_text(82, 50)} {perturb_text(generate_text('item', 30), 2, 0)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(documents(spark, rows))
    write_tables(spark, tmp_path, docs, toxic_ids)

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stages = {
        name: pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    ids = {name: table["doc_id"].to_pylist() for name, table in stages.items()}
    assert all(table.column_names == docs.columns for table in stages.values())
    assert len(ids["toxicity"]) == len(rows) - len(toxic_ids)
    assert sorted(ids["near_duplicates"]) == sorted(
        deduplicate_by_id(rows).keys() - toxic_ids - {80, 81, 1004}
    )
    assert sorted(ids["decontamination"]) == sorted(set(ids["near_duplicates"]) - {82})
    assert set(ids["mixing"]) <= set(ids["decontamination"]) - {-5, 1001, 1002}
    assert ids["mixing"].count(1) == 3
    assert sorted(ids["sharding"]) == sorted(ids["mixing"])
    assert result.select("shard", "slot").distinct().count() == len(ids["mixing"])

    part_files = set(tmp_path.glob("out/*/part-*"))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert set(tmp_path.glob("out/*/part-*")) == part_files


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, []))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "text", "source", "shard", "slot"]
        and result.isEmpty()
    )
