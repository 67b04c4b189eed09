"""Corpus operators configured with production settings and applied to the tables in a directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    expr,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from funnelmill.llm.decontamination import find_contamination
from funnelmill.llm.licenses import scan_licenses
from funnelmill.llm.mixing import (
    document_sizes,
    apply_mixture,
    plan_mixture,
    with_source_columns,
)
from funnelmill.llm.neighbours import build_index, search
from funnelmill.llm.pseudonyms import pseudonymize
from funnelmill.llm.quality import classify, fit_quality_model
from funnelmill.llm.sharding import assign_shards
from funnelmill.llm.simhash import find_near_duplicate_groups
from funnelmill.llm.suffix_dedup import remove_duplicate_substrings
from funnelmill.llm.token_store import read_tokens, write_tokens
from funnelmill.llm.tokenizing import tokenize
from funnelmill.scaling.numbering import with_global_position
from funnelmill.sources.scratch import create_work_folder

SHARDS = 8
SIMHASH_WIDTH, SIMHASH_DISTANCE = 4, 4
SOURCE_WEIGHTS = (5, 2, 1)

# Session config key for the pseudonymization secret. Spark redacts configs with "secret" in the name from its logs.
SECRET_CONF_KEY = "spark.funnelmill.pseudonymSecret"
# For demos only: anyone can reverse pseudonyms generated with this secret.
DEMO_SECRET = "trial"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table at ``<sf_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def plan_standard_mixture(sizes: DataFrame) -> DataFrame:
    """Plan a source mixture with a total budget of 150% of the corpus word count.

    Sources are sorted by name, nulls last, and assigned the repeating weights 5, 2, 1. Upsampling is capped at 2x.
    """
    sources = sizes.select("source").distinct().withColumn("unnamed", isnull("source"))
    weight_index = (col("position") - 1) % len(SOURCE_WEIGHTS)
    weights = with_global_position(sources, ["unnamed", "source"], "position")
    weights = weights.withColumn("weight", lit(list(SOURCE_WEIGHTS))[weight_index])
    return plan_mixture(sizes, weights, total_share=1.5, max_rate=2)


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def feistel_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret configured under ``SECRET_CONF_KEY``."""
    docs = pseudonymize(
        table(spark, sf_dir, "documents"), spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)
    )
    return docs.select(
        "doc_id", "text", size("replaced_kinds").alias("n_replaced"), "replaced_kinds"
    )


def multi_index_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every twentieth embedding."""
    embeddings = table(spark, sf_dir, "embeddings")
    return search(build_index(embeddings), embeddings.where("vec_id % 20 = 0"), k=20)


def feistel_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    return assign_shards(table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        (length(_text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document under ``plan_standard_mixture``, with its source's size and target."""
    sizes = document_sizes(table(spark, sf_dir, "documents"))
    plan = plan_standard_mixture(sizes)
    sampled = apply_mixture(sizes, plan, lot=col("lot"))
    input_and_sampled = sizes.withColumn("is_taken", lit(False)).union(
        sampled.select("*", lit(True))
    )
    sampled_word_counts = (
        input_and_sampled.groupBy(*sizes.columns)
        .agg(
            count_if(~col("is_taken")).alias("equal_rows"),
            count_if("is_taken").alias("copies"),
        )
        .selectExpr(
            *sizes.columns,
            "size * copies div equal_rows AS taken",
            "explode(sequence(1, equal_rows))",
        )
    )
    return with_source_columns(sampled_word_counts, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def weak_label_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag from a classifier trained without external labels."""
    docs = table(spark, sf_dir, "documents")
    return classify(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def benchmark_containment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )


def license_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared licenses, the matching sentences, and the most restrictive terms."""
    return scan_licenses(table(spark, sf_dir, "documents")).select(
        "doc_id", "terms", "licenses", "sentence_ids"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document stats and a hash of the remainder."""
    return remove_duplicate_substrings(
        table(spark, sf_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        length(_text_bytes()).cast("bigint").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        table(spark, sf_dir, "documents"), SIMHASH_WIDTH, SIMHASH_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def huffman_token_store(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each one's start offset, token count and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )
    store = create_work_folder(spark)
    write_tokens(
        tokenize(
            table(spark, sf_dir, "documents"),
            str(tokenizer_path),
            end_id=1,
            by_word=True,
        ),
        store,
    )
    return read_tokens(store).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
