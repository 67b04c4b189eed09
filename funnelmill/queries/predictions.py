"""ML queries for the shop dataset: train and save models, then run inference with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelmill.functions.times import day_start_seconds
from funnelmill.models import (
    clusters,
    dropoff_rules,
    embeddings,
    next_event,
    propensity,
    returning,
)
from funnelmill.queries.shop import (
    PAYMENT,
    PURCHASE_STEPS,
    read_log_events,
    read_fact_events,
)
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize, create_work_folder

# Models are trained on data before this date and score data from this date onward.
CUTOFF_DATE = "2024-02-12"
SITE_AREAS = ("search:", "list:", "item:", "cart:", "checkout:", "help:")


def conversion_propensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each post-cutoff session's payment probability from its first three events."""
    features = materialize(
        propensity.build_early_session_features(
            read_fact_events(spark, sf_dir), PAYMENT
        )
    )
    is_train = col("start_s") < day_start_seconds(CUTOFF_DATE)
    model_dir = create_work_folder(spark) / "model"
    propensity.fit_propensity(features.where(is_train), model_dir)
    return propensity.score_propensity(features.where(~is_train), model_dir)


def next_event_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted and actual event token at each step of the post-cutoff sessions."""
    examples = materialize(
        next_event.steps_with_context(read_fact_events(spark, sf_dir))
    )
    is_train = col("start_s") < day_start_seconds(CUTOFF_DATE)
    model_dir = create_work_folder(spark) / "model"
    next_event.fit_next_event(examples.where(is_train), model_dir)
    predictions = next_event.predict_next_event(examples.where(~is_train), model_dir)
    return predictions.select(
        *SESSION_KEYS, col("event_no").cast("int"), "actual", "predicted"
    )


def user_return_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each recently active user's probability of returning within two weeks."""
    user_days = materialize(
        returning.aggregate_user_days(read_fact_events(spark, sf_dir))
    )
    model_dir = create_work_folder(spark) / "model"
    returning.fit_returning(user_days, CUTOFF_DATE, model_dir)
    return returning.score_returning(user_days, CUTOFF_DATE, model_dir)


def session_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster sessions by the distribution of their events across site areas."""
    profiles = materialize(
        clusters.build_session_profiles(read_fact_events(spark, sf_dir), SITE_AREAS)
    )
    model_dir = create_work_folder(spark) / "model"
    clusters.fit_clusters(profiles, len(SITE_AREAS), model_dir)
    return clusters.assign_clusters(profiles, model_dir).drop("profile")


def dropoff_rules_by_trait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn interpretable funnel drop-off rules from platform, channel, tracker version and early events."""
    feature_cols = ("platform", "channel", "tracker_version")
    return dropoff_rules.learn_rules(
        dropoff_rules.build_hop_examples(
            read_log_events(spark, sf_dir), PURCHASE_STEPS, feature_cols
        )
    )


def similar_event_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each token's five nearest neighbours by session context, as candidate variants of the same step."""
    vectors = embeddings.fit_embeddings(
        read_fact_events(spark, sf_dir), create_work_folder(spark) / "model"
    )
    return embeddings.find_nearest_tokens(vectors)
