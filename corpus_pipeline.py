"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. Every stage except the
last preserves the input columns, regardless of their names, and empty input yields empty output.
Null IDs and very long texts need no special handling; other edge cases are documented per stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidegate.llm import decontamination, jaccard, mixing, sharding, toxicity
from tidegate.llm.queries import read_table, rotating_weights, read_training_labels
from tidegate.session import build_session, make_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null and empty texts provide no signal. All rows are kept unless the labels cover both classes.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows also form a cluster. Texts without words are never clustered and are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that overlaps a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to three copies) to match the source weights.

    Texts without words are dropped, and a null source is weighted like any other.
    """
    return mixing.mix_sources(docs, rotating_weights).documents()


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates and null texts, and append the shard columns."""
    return sharding.write_shards(docs, path or make_scratch_path(spark, "shards"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, shards_path: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared scratch directory.

    Shards are written to ``shards_path``, which must not exist and defaults to a scratch path.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    # The final stage writes its own output to Parquet and reads it back.
    return final_stage(spark, docs, sf_dir, shards_path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("shards", help="new folder for the shards")
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables, args.shards)


if __name__ == "__main__":
    main()
