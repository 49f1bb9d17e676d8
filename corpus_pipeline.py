"""Build a shuffled training data mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

The data directory contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each
stage reads the full output of the previous stage and is written to Parquet before the next starts,
so losing an executor recomputes at most part of one stage.

Every stage treats null text as empty, passes extra columns through, and returns an empty DataFrame
for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tallyframe.functions.columns import unique_column_name
from tallyframe.llm.decontamination import build_benchmark_ngrams, decontaminate
from tallyframe.llm.jaccard.join import drop_near_duplicates
from tallyframe.llm.mixing import assign_cyclic_weights, mix_sources
from tallyframe.llm.pii import redact_pii
from tallyframe.llm.queries import SOURCE_WEIGHT_CYCLE, TRAINING_RECIPE, toxicity_model
from tallyframe.llm.tables import read_corpus_table
from tallyframe.llm.toxicity import drop_toxic
from tallyframe.session import build_session
from tallyframe.storage.scratch import create_scratch_folder
from tallyframe.storage.versioned import VersionedTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Duplicate rows get the same prediction.
    """
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in `sf_dir`, checking each text independently."""
    return decontaminate(
        docs, build_benchmark_ngrams(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags such as `[EMAIL]`. All rows are kept, and null texts stay null."""
    return _transform_and_update_lengths(docs, redact_pii)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, returning one row per sampled copy with its `shard` and `position`.

    Null is treated as its own source, blank texts are excluded, and duplicate rows count once.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return _transform_and_update_lengths(
        docs, lambda df: mix_sources(df, weights, TRAINING_RECIPE)
    )


def _transform_and_update_lengths(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and recompute `n_chars` for rows whose text changed."""
    hash_col = unique_column_name("digest", docs.columns)
    transformed = transform(docs.withColumn(hash_col, xxhash64("text")))
    if "n_chars" in docs.columns:
        text_changed = xxhash64("text") != col(hash_col)
        length = when(text_changed, F.length("text")).otherwise(col("n_chars"))
        transformed = transformed.withColumn("n_chars", length)
    return transformed.drop(hash_col)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training mix.

    Stage outputs are written under `work_dir`, or to scratch space by default. Rerunning with the
    same `work_dir` resumes after the last completed stage, so use a new one when the data changes.
    """
    work_dir = work_dir or create_scratch_folder(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = VersionedTable(spark, f"{work_dir}/{name}")
        docs = (
            stage_table.read()
            if stage_table.exists()
            else stage_table.write(stage(spark, docs, sf_dir))
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the output partitioned by shard and sorted in training order."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--work-dir", help="keep the stages here, to resume after a stop"
    )
    args = parser.parse_args(argv)
    mixed_df = run(build_session(), args.data, args.work_dir)
    sorted_df = mixed_df.repartition("shard").sortWithinPartitions("shard", "position")
    sorted_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
