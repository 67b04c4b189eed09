"""Token embeddings learned from co-occurrence counts, and nearest-neighbour search over them.

Interchangeable tokens occur in the same contexts. A token's vector has one weight per context: the square root of the
context's relative frequency for that token minus the square root of its global relative frequency, clipped at zero.
Contexts therefore get no weight just for being common, and a token that occurs independently of context is similar to
no other. Vectors are sparse and exact at any vocabulary size. Events are only counted, so input row order and
partitioning do not affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from funnelmill.scaling.frames import get_shuffle_partitions
from funnelmill.scaling.lookups import look_up
from funnelmill.scaling.ordering import with_ordered_group_columns
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.files import Location
from funnelmill.sources.scratch import materialize

# Floating-point summation order across tasks is nondeterministic. Rounding keeps rankings reproducible.
_ROUNDING_DIGITS = 9


def fit_embeddings(
    events: DataFrame, model_location: Location, window_size: int = 2
) -> DataFrame:
    """Fit, save and return L2-normalised vectors as rows of ``event``, ``context`` and ``weight``.

    A context is a token up to ``window_size`` positions before or after the event, together with its offset.
    ``support`` is the number of context occurrences counted for the event.
    """
    lags = {
        f"before_{offset}": ("event", offset) for offset in range(1, window_size + 1)
    }
    bidirectional_expr = "stack(2, event, xxhash64(-1 - back, other), other, xxhash64(1 + back, event)) AS (event, context)"
    counts = materialize(
        with_ordered_group_columns(events, SESSION_KEYS, lags=lags)
        .select("event", posexplode(array(*lags)).alias("back", "other"))
        .where(col("other").isNotNull())
        .groupBy("event", "back", "other")
        .count()
        .selectExpr(bidirectional_expr, "count")
    )
    with_totals = _with_total(
        _with_total(counts, "event", col("count"), "support"),
        "context",
        col("count"),
        "overall",
    )
    global_frequency = col("overall") / counts.agg(F.sum("count")).scalar()
    raw_weight = greatest(
        sqrt(col("count") / col("support")) - sqrt(global_frequency), lit(0.0)
    )
    weights = materialize(
        with_totals.select("event", "support", "context", raw_weight.alias("weight"))
    )
    normalized_weight = F.round(
        zeroifnull(try_divide("weight", sqrt("squares"))), _ROUNDING_DIGITS + 3
    )
    vectors = _with_total(weights, "event", col("weight") ** 2, "squares").withColumn(
        "weight", normalized_weight
    )
    vectors.drop("squares").write.parquet(model_location.path)
    return model_location.spark.read.parquet(model_location.path)


def find_nearest_tokens(
    embeddings: DataFrame, count: int = 5, block_size: int = 128
) -> DataFrame:
    """Return each token's ``count`` nearest neighbours by cosine similarity, ranked from 1, with the support of both.

    The search is exact, and ties are broken by name. Weights are non-negative, so tokens with no shared context have a
    similarity of 0 and need not be compared. All other pairs are, so the cost is quadratic in the number of tokens
    sharing a context. The work is partitioned into blocks of about ``block_size`` tokens, which does not affect the
    result. Similarities between low-support tokens are mostly noise.
    """
    tokens = materialize(embeddings.select("event", "support").distinct())
    # Pad with the first tokens by name when a token has too few similar neighbours.
    padding_tokens = (
        tokens.orderBy("event").limit(count + 1).select(col("event").alias("neighbour"))
    )
    padding_pairs = tokens.crossJoin(broadcast(padding_tokens)).select(
        "event", "neighbour", lit(0.0).alias("product")
    )
    rank = row_number().over(
        Window.partitionBy("event").orderBy(desc("similarity"), "neighbour")
    )
    neighbours = (
        _compute_pairwise_products(
            embeddings.where("weight > 0").drop("support"), block_size
        )
        .union(padding_pairs)
        .where("event != neighbour")
        .groupBy("event", "neighbour")
        .agg(F.round(F.sum("product"), _ROUNDING_DIGITS).alias("similarity"))
        .withColumn("neighbour_rank", rank)
        .where(col("neighbour_rank") <= count)
    )
    with_event_support = look_up(
        materialize(neighbours), tokens, ["event"], spread_by=["neighbour"]
    )
    with_support = look_up(
        with_event_support,
        tokens.toDF("neighbour", "neighbour_support"),
        ["neighbour"],
        spread_by=["event"],
    )
    return with_support.select(
        "event",
        "neighbour_rank",
        "neighbour",
        "similarity",
        "support",
        "neighbour_support",
    )


def _with_total(df: DataFrame, key: str, value: Column, output_col: str) -> DataFrame:
    return look_up(
        df,
        df.groupBy(key).agg(F.sum(value).alias(output_col)),
        [key],
        spread_by=["event", "context"],
    )


def _compute_pairwise_products(weights: DataFrame, block_size: int) -> DataFrame:
    """Multiply the weights of every token pair in each context, using a separate join key per pair of blocks."""
    num_blocks = ceil(col("members") / block_size)
    left = _with_total(weights, "context", lit(1), "members").select(
        "context",
        "event",
        "weight",
        pmod(xxhash64("event"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
    )
    right = left.toDF("context", "neighbour", "other_weight", "other_block", "block")
    # Repartition explicitly: Spark would size partitions by the join's input, which is far smaller than its output.
    join_keys = ["context", "block", "other_block"]
    num_partitions = get_shuffle_partitions(weights)
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.select(
        "event", "neighbour", (col("weight") * col("other_weight")).alias("product")
    )
