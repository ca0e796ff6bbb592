"""From raw documents to training shards in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of the corpus tables, and
processes the full output of the previous stage. All stages preserve their input columns; the last
adds `shard` and `slot`. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from assaylake.llm.decontamination import drop_contaminated
from assaylake.llm.mixing import mix_documents
from assaylake.llm.near_duplicates import drop_near_duplicates
from assaylake.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, read_table
from assaylake.llm.sharding import shard_documents
from assaylake.llm.toxicity import drop_toxic, train_toxicity_model
from assaylake.session import build_session, create_workspace
from assaylake.sources.stores import is_complete, replacing


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Each row is classified on its text alone. Null and empty texts are treated as non-toxic.
    """
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, train_toxicity_model(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group whose five-word shingles overlap by 80% or more.

    Texts that are null or have no words are kept. This stage also drops rows with a null id and
    deduplicates by id, keeping the row whose text sorts last.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item. Texts that are null or have no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, so that word counts follow the source weights.

    Null is treated as a separate source. Texts that are null or have no words are dropped.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique (`shard`, `slot`), overwriting old values."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, each writing Parquet that the next one reads.

    Output goes to `out_dir`, by default a new folder under `spark.checkpoint.dir`. Completed stages
    are skipped, so an interrupted run can resume. Use a new folder for different input.
    """
    folder = out_dir or create_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not is_complete(spark, path):
            replacing(stage(spark, docs, sf_dir), path).save()
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="output folder, with one table for each stage")
    args, spark = parser.parse_args(), build_session()
    run(spark, args.data, args.out)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.out}/{name}").count())


if __name__ == "__main__":
    main()
