"""Next-event prediction with an n-gram back-off model over the previous two tokens.

The model is a lookup table of the most likely next event for contexts of two, one and zero tokens. A two-token
context is stored only if its prediction is significantly better than the one from its last token alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sqrt, struct, zeroifnull

from funnelmill.scaling.frames import union_all
from funnelmill.scaling.lookups import look_up
from funnelmill.scaling.ordering import with_ordered_group_columns
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.files import Location
from funnelmill.sources.scratch import materialize

_MODEL_SCHEMA = "before_2 string, before_1 string, guess string"
# Margin, in standard errors, that a two-token prediction needs to override the one-token prediction.
_MIN_MARGIN = 2.0


def steps_with_context(events: DataFrame) -> DataFrame:
    """Return every event except a session's first, with ``event_no``, the prior two tokens and session ``start_s``."""
    lags = {"before_1": ("event", 1), "before_2": ("event", 2)}
    return (
        with_ordered_group_columns(
            events, SESSION_KEYS, lags=lags, minima={"start_s": col("epoch_s")}
        )
        .where(col("position") > 1)
        .select(
            *SESSION_KEYS,
            "start_s",
            col("position").alias("event_no"),
            *lags,
            col("event").alias("actual")
        )
    )


def fit_next_event(steps: DataFrame, model_location: Location) -> None:
    """Train on the output of ``steps_with_context`` and save the prediction table to a new directory."""
    counts = materialize(steps.groupBy("before_2", "before_1", "actual").count())

    def get_top_predictions(*context_cols: str) -> DataFrame:
        totals = counts.groupBy(*context_cols, "actual").agg(
            F.sum("count").alias("hits")
        )
        most_frequent = F.min(
            struct(-col("hits"), col("actual").alias("guess"), "hits")
        )
        return (
            totals.groupBy(*context_cols)
            .agg(most_frequent.alias("best"))
            .select(*context_cols, "best.guess", "best.hits")
        )

    bigrams = get_top_predictions("before_1")
    backoff_counts = counts.join(
        bigrams.selectExpr("before_1", "guess AS actual"), ["before_1", "actual"]
    )
    hits = col("hits")
    backoff_hits = zeroifnull("count")
    trigrams = (
        get_top_predictions("before_2", "before_1")
        .where(col("before_2").isNotNull())
        .join(backoff_counts, ["before_2", "before_1"], "left")
        .where(hits - backoff_hits > _MIN_MARGIN * sqrt(hits + backoff_hits))
    )
    union_all([trigrams, bigrams, get_top_predictions()]).select(
        "before_2", "before_1", "guess"
    ).write.parquet(model_location.path)


def predict_next_event(steps: DataFrame, model_location: Location) -> DataFrame:
    """Add ``predicted``, the saved model's prediction for the longest matching context."""
    model = model_location.spark.read.schema(_MODEL_SCHEMA).parquet(model_location.path)
    trigrams = model.where("before_2 IS NOT NULL").withColumnRenamed("guess", "guess_2")
    bigrams = model.where("before_2 IS NULL").selectExpr("before_1", "guess AS guess_1")
    top_unigram = model.where("before_1 IS NULL").select("guess").scalar()
    event_keys = [*SESSION_KEYS, "event_no"]
    predictions = look_up(steps, trigrams, ["before_2", "before_1"], event_keys, "left")
    predictions = look_up(predictions, bigrams, ["before_1"], event_keys, "left")
    return predictions.select(
        *steps.columns, coalesce("guess_2", "guess_1", top_unigram).alias("predicted")
    )
