"""Conversion propensity: predict whether a session reaches a goal from its first three events."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, concat_ws, floor, log2

from funnelmill.models import logistic
from funnelmill.scaling.ordering import with_ordered_group_columns
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.files import Location

_FEATURES = ["event_1", "event_2", "event_3", "last_move", "pace"]
_NUM_HASHED_FEATURES = 2**13
_PRIOR_STRENGTH = 5.0


def build_early_session_features(events: DataFrame, goal: str) -> DataFrame:
    """Return ``start_s``, features and the ``paid`` label for each session with three events before any goal event."""
    lags = {"event_1": ("event", 2), "event_2": ("event", 1), "start_s": ("epoch_s", 2)}
    ordered_events = with_ordered_group_columns(
        events, SESSION_KEYS, lags=lags, minima={"unpaid": col("event") != goal}
    )
    not_yet_converted = ~array_contains(array("event_1", "event_2", "event"), goal)
    return ordered_events.where((col("position") == 3) & not_yet_converted).select(
        *SESSION_KEYS,
        "start_s",
        "event_1",
        "event_2",
        col("event").alias("event_3"),
        concat_ws(" > ", "event_2", "event").alias("last_move"),
        floor(log2(col("epoch_s") - col("start_s") + 1)).cast("string").alias("pace"),
        (~col("unpaid")).alias("paid"),
    )


def _build_feature_hasher() -> FeatureHasher:
    """Build the feature hasher. It needs no vocabulary, so the model has a fixed size and handles unseen tokens."""
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=_FEATURES, outputCol="features"
    )


def fit_propensity(session_features: DataFrame, model_location: Location) -> None:
    """Train on the output of ``build_early_session_features`` and save the model to a new directory."""
    logistic.fit(
        session_features.select(*_FEATURES, col("paid").alias("label")),
        _build_feature_hasher(),
        model_location,
        _PRIOR_STRENGTH,
    )


def score_propensity(
    session_features: DataFrame, model_location: Location
) -> DataFrame:
    """Return each session with its ``score``, the saved model's predicted probability of reaching the goal."""
    return logistic.score(
        session_features, _build_feature_hasher(), model_location
    ).select(*SESSION_KEYS, "paid", "score")
