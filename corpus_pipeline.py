"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
input table directory. Every stage except the last preserves its input columns.

When run as a script, it takes the input table directory and a new output directory for the shards.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from funnelmill.llm.decontamination import decontaminate
from funnelmill.llm.frames import materialize_compressed
from funnelmill.llm.mixing import document_sizes, apply_mixture
from funnelmill.llm.quality import drop_low_quality, fit_quality_model
from funnelmill.llm.queries import (
    SHARDS,
    SIMHASH_DISTANCE,
    SIMHASH_WIDTH,
    plan_standard_mixture,
    table,
)
from funnelmill.llm.sharding import assign_shards, write_shards
from funnelmill.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the documents and drop those that it rejects."""
    return drop_low_quality(docs, fit_quality_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SIMHASH_WIDTH, SIMHASH_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their ``doc_id``."""
    return apply_mixture(docs, plan_standard_mixture(document_sizes(docs)))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage to read."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_compressed(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the result")
    args = parser.parse_args()
    write_shards(
        run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables),
        args.shards,
    )


if __name__ == "__main__":
    main()
