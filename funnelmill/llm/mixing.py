"""Mix sources to target weights by upsampling or downsampling their documents.

Per-source word counts determine each source's target size and sampling rate. Each document is emitted
``floor(rate)`` times, plus once more if a hash of its id and text falls below the rate's fractional part. Texts are
never sorted or grouped, and sampling is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from funnelmill.llm.frames import pack_columns, unpack_columns, word_count
from funnelmill.scaling.lookups import look_up
from funnelmill.sources.scratch import materialize

_TARGET_TOLERANCE = 0.01


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, word count ``size`` (0 for null text) and sampling hash ``lot``."""
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count(col("text")).alias("size"),
            _sampling_hash().alias("lot"),
        )
    )


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_rate: float,
    seed: int = 0,
    trials: int = 16,
) -> DataFrame:
    """Build a sampling plan with one row per source: ``source``, ``source_size``, ``target``, ``rate`` and ``seed``.

    ``sizes`` comes from ``document_sizes``, and ``weights`` has ``source`` and ``weight``. Null is treated as a regular
    source. Sources with no positive weight or no words get a target of zero. The word budget, ``total_share`` times
    the total word count, is allocated by weight. Targets are capped at ``max_rate`` times the source size, and any
    excess is redistributed to the other sources up to their own caps.

    Sampling variance can leave a small source far from its target. Each source therefore evaluates ``trials`` seeds
    and uses the first that is within 1% of the target, falling back to the one with the smallest error.
    """
    if total_share < 0 or max_rate <= 0 or trials < 1:
        raise ValueError(
            "total_share must not be negative, and max_rate and trials must be positive"
        )
    sizes_and_weights = sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    weight = greatest(F.max("weight").cast("double"), lit(0.0))
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"), weight.alias("weight")
    )
    targets = _with_targets(
        materialize(sources.where("source_size IS NOT NULL")), total_share, max_rate
    )
    rate = least(zeroifnull(try_divide("target", "source_size")), lit(float(max_rate)))
    rates = targets.select("source", "source_size", "target", rate.alias("rate"))

    def score_trial(trial: int) -> Column:
        trial_seed = lit(seed * trials + trial).cast("bigint")
        sampled_words = F.sum(_copy_count(trial_seed) * col("size"))
        error = greatest(
            F.abs(sampled_words - col("target")), _TARGET_TOLERANCE * col("target")
        )
        return struct(error.alias("words"), trial_seed.alias("seed"))

    best_seed = array_min(array(*map(score_trial, range(trials))))["seed"]
    return materialize(
        with_source_columns(sizes, rates)
        .groupBy(*rates.columns)
        .agg(best_seed.alias("seed"))
    )


def apply_mixture(
    docs: DataFrame, plan: DataFrame, lot: Column | None = None
) -> DataFrame:
    """Resample documents according to ``plan``, leaving their contents unchanged.

    Ids may be null or duplicated: rows share a sampling hash only if both id and text are equal. Sources missing from
    the plan are dropped. For rows without text, such as ``document_sizes`` output, pass the sampling hash as ``lot``.
    """
    packed_docs = pack_columns(
        docs, lot=_sampling_hash() if lot is None else lot, source=col("source")
    )
    sampled_docs = (
        with_source_columns(packed_docs, plan)
        .withColumn("copies", _copy_count(col("seed")))
        .where("copies > 0")
    )
    return unpack_columns(
        sampled_docs.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def with_source_columns(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    """Null-safe join ``df`` to a lookup table with one row per ``source``. ``df`` must have a ``lot`` column."""
    # Wrap the join key in a struct so that null sources compare equal.
    df, source_lookup = (
        table.withColumn("key", struct("source")) for table in (df, source_lookup)
    )
    return look_up(df, source_lookup.drop("source"), ["key"], spread_by=["lot"]).drop(
        "key"
    )


def _sampling_hash() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), "text")


def _copy_count(seed: Column) -> Column:
    uniform_sample = shiftrightunsigned(xxhash64(seed, "lot"), 11) / float(2**53)
    base_copies = floor("rate")
    return (
        base_copies + (uniform_sample < col("rate") - base_copies).cast("int")
    ).cast("int")


def _with_targets(sources: DataFrame, total_share: float, max_rate: float) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Raises the words per unit of weight until no more sources reach their cap. Each iteration runs one aggregation.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_rate)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight
