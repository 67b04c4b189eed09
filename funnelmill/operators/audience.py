"""Audience analyses for signed-in users: active user counts, cohort retention and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    nullif,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from funnelmill.functions.times import epoch_to_date
from funnelmill.operators.parsing import filter_signed_in
from funnelmill.scaling.components import find_connected_components
from funnelmill.scaling.lookups import look_up
from funnelmill.schema import EVENT_COLUMNS
from funnelmill.sources.scratch import materialize

ACTIVITY_DAYS = (1, 7, 28)


def weekly_retention(events: DataFrame, payment: str) -> DataFrame:
    """Count active and paying users by cohort (first active week) and weeks elapsed since then."""
    cohort_window = Window.partitionBy("cohort_week")
    return (
        filter_signed_in(events)
        .groupBy("user_id", trunc(epoch_to_date(col("epoch_s")), "week").alias("week"))
        .agg(F.max(col("event") == payment).alias("paid"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"), count_if("paid").alias("paying_users"))
        .withColumn("cohort_users", F.max("active_users").over(cohort_window))
        .withColumn("retention", col("active_users") / col("cohort_users"))
        .select(
            "cohort_week",
            "week_no",
            "cohort_users",
            "active_users",
            "paying_users",
            "retention",
        )
    )


def active_users(events: DataFrame) -> DataFrame:
    """Count new users per date, and exact distinct users over trailing 1-, 7- and 28-day windows.

    Each active day starts an interval that lasts until the user's next active day. This counts each user once per
    date, so the intervals can be aggregated without user ids before being exploded into the dates they cover.
    """
    max_window_days = max(ACTIVITY_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    age = col("age")
    interval_counts = (
        filter_signed_in(events)
        .select("user_id", epoch_to_date(col("epoch_s")).alias("day"))
        .distinct()
        .select(
            "day",
            lag("day").over(user_window).isNull().alias("is_first"),
            least(
                datediff(lead("day").over(user_window), "day"), lit(max_window_days)
            ).alias("length"),
        )
        .groupBy("day", "is_first", "length")
        .count()
    )
    predicates = {"new_users": col("is_first") & (age == 0)} | {
        f"users_{days}d": age < days for days in ACTIVITY_DAYS
    }
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("day", age).alias("event_dt"))
        .agg(
            *(
                F.sum(when(predicate, col("count")).otherwise(0)).alias(name)
                for name, predicate in predicates.items()
            )
        )
        .where(col("users_1d") > 0)
        .withColumn("stickiness", col("users_1d") / col(f"users_{max_window_days}d"))
    )


def device_groups(events: DataFrame) -> DataFrame:
    """Return each distinct pair of signed-in ``user_id`` and ``device_id``, with the user's ``group_id``.

    A group is a connected component of users linked by shared devices, identified by its minimum user id.
    Each user of a device is linked only to the device's minimum user id, its ``owner``, so a public terminal
    adds one edge per user rather than one per pair. An empty device id has no owner and links no users.
    """
    user_devices = materialize(
        filter_signed_in(events).select("user_id", "device_id").distinct()
    )
    owners = (
        user_devices.where(col("device_id") != "")
        .groupBy("device_id")
        .agg(F.min("user_id").alias("owner"))
    )
    edges = materialize(
        look_up(user_devices, owners, ["device_id"], spread_by=["user_id"], how="left")
    )
    components = find_connected_components(edges.select("user_id", "owner")).toDF(
        "user_id", "group_id"
    )
    with_groups = look_up(
        edges, components, ["user_id"], spread_by=["device_id"], how="left"
    )
    return with_groups.withColumn("group_id", coalesce("group_id", "user_id"))


def stitch_identities(events: DataFrame) -> DataFrame:
    """Return each user's group from ``device_groups``, with the group's user and device counts."""
    owned_device_count = count_if(col("user_id") == col("owner")).alias("devices")
    users = materialize(
        device_groups(events).groupBy("user_id", "group_id").agg(owned_device_count)
    )
    group_sizes = users.groupBy("group_id").agg(
        count("*").alias("group_users"), F.sum("devices").alias("group_devices")
    )
    with_group_sizes = look_up(users, group_sizes, ["group_id"], spread_by=["user_id"])
    return with_group_sizes.select(
        "user_id", "group_id", "group_users", "group_devices"
    )


def resolve_person_ids(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each event's ``user_id`` with a person id resolved from the output of ``device_groups``.

    Each group maps to one person, who is also attributed the signed-out events on its devices. A device with no
    sign-ins is treated as a separate person. Events with neither a user nor a device are dropped. ``user_ids`` is the
    number of user ids merged into the person, which helps detect over-merging caused by public terminals.
    """

    def prefix_id(id_type: str, column: str) -> Column:
        return concat(lit(f"{id_type} "), nullif(column, lit("")))

    user_key = prefix_id("user", "user_id")
    device_key = prefix_id("device", "device_id")
    groups = materialize(groups)
    group_sizes = groups.groupBy("group_id").agg(
        count_distinct("user_id").alias("user_ids")
    )
    identity_map = look_up(
        groups, group_sizes, ["group_id"], spread_by=["user_id", "device_id"]
    ).select(
        explode(array(user_key, device_key)).alias("name"),
        prefix_id("user", "group_id").alias("person"),
        "user_ids",
    )
    keyed_events = events.withColumn("name", coalesce(user_key, device_key)).dropna(
        subset="name"
    )
    joined_events = look_up(
        keyed_events,
        materialize(identity_map.dropna().distinct()),
        ["name"],
        spread_by=["epoch_s"],
        how="left",
    )
    person_cols = {
        "user_id": coalesce("person", "name"),
        "user_ids": zeroifnull("user_ids"),
    }
    return joined_events.withColumns(person_cols).select(*EVENT_COLUMNS, "user_ids")
