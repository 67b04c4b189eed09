"""Predict which recently active users will return.

The model is trained on features from one horizon before the cutoff, so all labels are known by the
cutoff. Data at or after the cutoff never affects a score.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log1p, when

from funnelmill.functions.times import DAY, bucket_index, day_start_seconds, real_day
from funnelmill.models import logistic
from funnelmill.operators.parsing import filter_signed_in
from funnelmill.sources.files import Location

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14

_FEATURES = ["idle_days", "active_days", "days_in_last_week", "events"]
_PRIOR_STRENGTH = 10.0


def aggregate_user_days(events: DataFrame) -> DataFrame:
    """Return the latest event time ``last_s`` and the number of ``events`` per signed-in user and active day."""
    return (
        filter_signed_in(events)
        .groupBy("user_id", bucket_index(col("epoch_s"), DAY).alias("day"))
        .agg(F.max("epoch_s").alias("last_s"), count("*").alias("events"))
    )


def _build_user_features(user_days: DataFrame, cutoff: date) -> DataFrame:
    """Build features and the ``returned`` label for users active in the lookback window before ``cutoff``."""
    age_seconds = day_start_seconds(cutoff) - col("last_s")

    def when_before_cutoff(value: Column) -> Column:
        return when(age_seconds > 0, value)

    feature_aggs = [
        F.min(when_before_cutoff(age_seconds)) / DAY,
        count(when_before_cutoff(age_seconds)),
        count_if(when_before_cutoff(age_seconds) <= 7 * DAY),
        F.sum(when_before_cutoff(col("events"))),
    ]
    return (
        user_days.where(
            age_seconds.between(1 - HORIZON_DAYS * DAY, LOOKBACK_DAYS * DAY)
        )
        .groupBy("user_id")
        .agg(
            F.min(when_before_cutoff(age_seconds)).alias("idle_seconds"),
            F.max(age_seconds <= 0).alias("returned"),
            *(
                log1p(feature_agg).alias(name)
                for name, feature_agg in zip(_FEATURES, feature_aggs)
            ),
        )
        .where(col("idle_seconds").isNotNull())
    )


def _build_vector_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features")


def fit_returning(
    user_days: DataFrame, cutoff: str | date, model_location: Location
) -> None:
    """Train on the ``aggregate_user_days`` rows before ``cutoff`` and save the model to a new directory."""
    examples = _build_user_features(
        user_days, real_day(cutoff) - timedelta(HORIZON_DAYS)
    )
    logistic.fit(
        examples.select(*_FEATURES, col("returned").alias("label")),
        _build_vector_assembler(),
        model_location,
        _PRIOR_STRENGTH,
    )


def score_returning(
    user_days: DataFrame, cutoff: str | date, model_location: Location
) -> DataFrame:
    """Return the saved model's ``score`` and the actual outcome for users active in the lookback before ``cutoff``."""
    scored = logistic.score(
        _build_user_features(user_days, real_day(cutoff)),
        _build_vector_assembler(),
        model_location,
    )
    return scored.select("user_id", "idle_seconds", "returned", "score")
