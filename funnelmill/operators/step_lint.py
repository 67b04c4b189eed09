"""Check the steps of funnel requests against the tokens in the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    rlike,
    when,
    zeroifnull,
)

from funnelmill.functions.steps import longest_literal, split_steps, wildcard_regex

# Number of literal characters of a step used as the join key to find candidate tokens.
_ANCHOR_LENGTH = 3


def lint_steps(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """For each requested step, count the exactly matching rows, and the rows and tokens that match its pattern.

    Steps and tokens are equi-joined on an anchor to avoid a cross join. The anchor is a suffix of the
    step's longest literal substring, so any matching token must contain it.
    """
    steps = requests.select(
        "request_id",
        posexplode(split_steps(col("funnel_events"))).alias("index", "step"),
    )
    anchor = right(longest_literal(col("step")), lit(_ANCHOR_LENGTH))
    patterns = steps.select(
        "step", anchor.alias("anchor"), wildcard_regex(col("step")).alias("regex")
    ).distinct()

    ngrams = [
        regexp_extract_all("event", lit(f"(?s)(?=(.{{{n}}}))"))
        for n in range(_ANCHOR_LENGTH + 1)
    ]
    tokens = (
        fact.groupBy("event")
        .count()
        .withColumn("anchor", explode(array_distinct(concat(*ngrams))))
    )

    count_exprs = {
        "exact_rows": F.sum(when(col("event") == col("step"), col("count"))),
        "matched_rows": F.sum("count"),
        "matched_tokens": count("*"),
    }
    matches = (
        tokens.join(patterns, "anchor")
        .where(rlike("event", "regex"))
        .groupBy("step")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return steps.join(matches, "step", "left").select(
        "request_id",
        (col("index") + 1).alias("step_no"),
        "step",
        *(zeroifnull(n).alias(n) for n in count_exprs),
    )
