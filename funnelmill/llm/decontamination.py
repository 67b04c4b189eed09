"""Detect benchmark items in documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct shingles that appear in a document. Jaccard similarity is
unsuitable because it tends to zero as the document grows, so the search is asymmetric (Koslicki and Zabeti, 2019).

1. Partition items by size, in powers of two. A partition's upper bound sets the length k of its bottom-k
   MinHash signatures, and its lower bound sets the minimum size of a document that can contain one of its items.
2. Sketch each document by keeping its hashes up to the maximum signature hash of the partitions it is large enough for.
3. Join sketches to signatures. k exceeds the number of shingles that a matching item may be missing, so pairs
   that miss more signature hashes than that can be pruned with no false negatives.
4. Verify the remaining candidates against the actual shingles.

Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and whitespace.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    log2,
    lower,
    sha2,
    spark_partition_id,
    transform,
    unhex,
    when,
    xxhash64,
)

from funnelmill.functions.arrays import evaluate_once
from funnelmill.llm.frames import (
    pack_columns,
    shingles,
    spaced,
    materialize_compressed,
    unpack_columns,
    extract_words,
)
from funnelmill.scaling.frames import with_column_evaluated_once
from funnelmill.scaling.lookups import look_up

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Extend signatures beyond the minimum length so that a single common phrase does not produce a candidate pair.
_EXTRA_SIGNATURE_HASHES = 2


def find_contamination(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs with containment of at least ``threshold``.

    ``items`` must have ``item_id`` and ``text``. Shingles are ``width`` words long; shorter items are matched as a
    single phrase. Texts without words never match. Matching depends only on the text, so ids may be null or
    duplicated. Duplicate documents produce duplicate matches, while duplicate items are deduplicated.
    """
    item_ids = items.select(_text_digest().alias("item"), "item_id").distinct()
    matches = materialize_compressed(
        look_up(
            _find_matches(docs, items, width, threshold),
            item_ids,
            ["item"],
            spread_by=["doc"],
        )
    )
    doc_ids = docs.select("doc_id", _text_digest().alias("doc"))
    return look_up(doc_ids, matches, ["doc"], spread_by=["doc_id"]).select(
        "doc_id", "item_id", "containment"
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the documents that ``find_contamination`` matches and return the rest unchanged."""
    contaminated = _find_matches(docs, items, width, threshold).select("doc").distinct()
    packed_docs = pack_columns(docs, doc=_text_digest(), doc_id=col("doc_id"))
    return unpack_columns(
        look_up(
            packed_docs, contaminated, ["doc"], spread_by=["doc_id"], how="left_anti"
        )
    )


def _text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, used as a key to deduplicate identical texts before a shuffle."""
    return unhex(sha2(coalesce("text", lit("")), 256))


def _words() -> Column:
    return extract_words(lower("text"), _WORD_PATTERN)


def _document_shingles(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    return evaluate_once(
        _words(),
        lambda words: concat(*(shingles(words, width, combine) for width in widths)),
    )


def _hash_shingle(*words: Column) -> Column:
    return xxhash64(spaced(*words))


def _find_matches(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return ``doc``, ``item`` and ``containment`` for each distinct pair of matching texts."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    signatures = materialize_compressed(_build_item_signatures(items, width, threshold))
    # Small enough to collect: one row per shingle width and power-of-two size bound.
    partitions = (
        signatures.groupBy("width", "size_bound")
        .agg(
            F.min("needed").alias("least_size"),
            F.max(array_max("signature")).alias("ceiling"),
        )
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [width]
    texts = docs.select(_text_digest().alias("doc"), "text")
    candidates = materialize_compressed(
        _find_candidate_pairs(
            _build_document_sketches(texts, widths, partitions), signatures
        )
    )
    return materialize_compressed(
        _verify_candidates(candidates, texts, widths, signatures)
    )


def _build_item_signatures(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each distinct item's ``shingles``, minimum overlap (``needed``), size partition and ``signature``."""

    def min_overlap(size: Column) -> Column:
        return greatest(ceil(size * threshold - 1e-9), lit(1)).cast("int")

    words = col("words")
    size = F.size("shingles")
    size_bound = col("size_bound")
    df = with_column_evaluated_once(
        items.select("text").distinct(), "words", _words()
    ).where(F.size(words) > 0)
    item_shingles = when(F.size(words) < width, array(spaced(words))).otherwise(
        shingles(words, width, spaced)
    )
    df = with_column_evaluated_once(df, "shingles", array_distinct(item_shingles))
    hashes = array_sort(
        array_distinct(transform("shingles", lambda shingle: _hash_shingle(shingle)))
    )
    return df.withColumn(
        "size_bound", F.pow(lit(2), ceil(log2(size))).cast("int")
    ).select(
        _text_digest().alias("item"),
        "shingles",
        min_overlap(size).alias("needed"),
        least(F.size(words), lit(width)).alias("width"),
        "size_bound",
        F.slice(
            hashes,
            1,
            size_bound - min_overlap(size_bound) + 1 + _EXTRA_SIGNATURE_HASHES,
        ).alias("signature"),
    )


def _build_document_sketches(
    texts: DataFrame, widths: Sequence[int], partitions: Sequence[Row]
) -> DataFrame:
    """Return ``doc`` and ``hash`` for each shingle hash that could appear in an eligible partition's signatures."""

    def filter_hashes(hashes: Column) -> Column:
        eligible_ceilings = [
            when(F.size(hashes) >= part.least_size, lit(part.ceiling))
            for part in partitions
        ]
        max_hash = array_max(array(*eligible_ceilings).cast("array<bigint>"))
        return evaluate_once(
            max_hash, lambda ceiling: F.filter(hashes, lambda value: value <= ceiling)
        )

    return texts.select(
        "doc",
        explode(
            evaluate_once(_document_shingles(widths, _hash_shingle), filter_hashes)
        ).alias("hash"),
    )


def _find_candidate_pairs(sketches: DataFrame, signatures: DataFrame) -> DataFrame:
    max_missing = F.size("shingles") - col("needed")
    index = signatures.select(
        "item", (F.size("signature") - max_missing).alias("least_hits"), "signature"
    )
    index = index.select("item", "least_hits", explode("signature").alias("hash"))
    hits = look_up(
        sketches, index, ["hash"], spread_by=["doc", spark_partition_id()]
    ).distinct()
    return (
        hits.groupBy("doc", "item", "least_hits")
        .count()
        .where("count >= least_hits")
        .select("doc", "item")
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    widths: Sequence[int],
    signatures: DataFrame,
) -> DataFrame:
    """Filter candidate pairs by exact shingle overlap. Each document is shingled once, not once per candidate item."""
    salt_cols = [spark_partition_id()]
    candidate_docs = look_up(
        texts, candidates.select("doc").distinct(), ["doc"], salt_cols, "left_semi"
    )
    item_shingles = signatures.select(
        "item", "needed", F.size("shingles").alias("size"), "shingles"
    )
    item_shingles = item_shingles.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    doc_shingles = candidate_docs.select(
        "doc", explode(_document_shingles(widths, spaced)).alias("shingle")
    )
    matched_shingles = look_up(
        doc_shingles,
        item_shingles.select("shingle").distinct(),
        ["shingle"],
        salt_cols,
        "left_semi",
    ).distinct()
    shared_shingles = look_up(
        candidates, item_shingles, ["item"], spread_by=["doc"]
    ).join(matched_shingles, ["doc", "shingle"])
    counts = (
        shared_shingles.groupBy("doc", "item", "needed", "size")
        .count()
        .where("count >= needed")
    )
    return counts.select(
        "doc", "item", (col("count") / col("size")).alias("containment")
    )
