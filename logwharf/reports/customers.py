"""Customer-level profile and history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    nullif,
    size,
    struct,
    when,
)

from logwharf.operators.activity import activity_date
from logwharf.operators.app_records import parse_app_records
from logwharf.operators.graphs import connected_components
from logwharf.operators.joins import join_summary
from logwharf.operators.sequences import Sequences
from logwharf.storage.files import materialize
from logwharf.storage.warehouse import Warehouse

_PROFILE_SCHEMA = """
    customerid string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_events bigint,
    active_days array<struct<activity_date: date, n_events: bigint>>,
    last_versioned struct<time: timestamp_ntz, version: string>, last_change string
"""


def trace_versions(events: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of app versions per customer and platform. Timestamps must not be null."""
    keys = ("customerid", "dp_platform")
    version = col("dp_appversionname")
    timeline = Sequences.in_time(keys, "valid_from")
    observations = (
        events.filter(col("dp_platform").isNotNull() & version.isNotNull())
        .groupBy(*keys, col("clientcreationdate").alias("valid_from"))
        .agg(F.max(version).alias("dp_appversionname"))
    )
    with_previous = timeline.with_neighbours(
        observations, previous=("dp_appversionname", -1)
    )
    changes = with_previous.filter(~version.eqNullSafe(col("previous")))
    periods = timeline.with_neighbours(changes, valid_to=("valid_from", 1))
    return periods.select(
        *keys,
        "valid_from",
        "valid_to",
        version,
        col("valid_to").isNull().alias("is_current")
    )


class CustomerProfiles:
    """A table with one row per customer, updated incrementally from daily batches of events.

    Each profile tracks the days already processed and their event counts. Reprocessing a day adds only its
    late-arriving rows, so upserts are idempotent and order-independent, but each day must be supplied in full.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("customer_profiles", _PROFILE_SCHEMA)

    def upsert(self, events: DataFrame) -> None:
        """Merge complete days of events into the profiles. Event timestamps must not be null."""
        event_time = col("clientcreationdate")
        version = col("dp_appversionname")
        version_struct = when(
            version.isNotNull(),
            struct(event_time.alias("time"), version.alias("version")),
        )
        daily_stats = events.groupBy("customerid", activity_date()).agg(
            F.min(event_time).alias("first_seen"),
            F.max(event_time).alias("last_seen"),
            count("*").alias("n_events"),
            F.max(version_struct).alias("last_versioned"),
        )
        existing = self.table.read()
        if not existing.inputFiles():
            self.table.append(self._merged(existing, daily_stats))
            return
        join_keys = ["customerid", "activity_date"]
        processed = (
            existing.select("customerid", inline("active_days"))
            .groupBy(join_keys)
            .agg(F.sum("n_events").alias("had"))
        )
        deltas = daily_stats.join(processed, join_keys, "left").withColumn(
            "n_events", expr("n_events - coalesce(had, 0)")
        )
        updates = materialize(deltas.filter("n_events > 0").drop("had"))
        if not updates.isEmpty():
            self.table.rewrite(self._merged(existing, updates))

    def read(self) -> DataFrame:
        """Return the profiles. ``last_change`` is each row's change type in the latest upsert that added data."""
        return self.table.read().select(
            "customerid",
            "first_seen",
            "last_seen",
            "n_events",
            size(array_distinct("active_days.activity_date"))
            .cast("bigint")
            .alias("n_active_days"),
            col("last_versioned.version").alias("last_version"),
            "last_change",
        )

    @staticmethod
    def _merged(existing: DataFrame, updates: DataFrame) -> DataFrame:
        is_incoming = col("activity_date").isNotNull()
        is_new_customer = bool_and(is_incoming)
        has_updates = bool_or(is_incoming)
        change_type = (
            when(is_new_customer, "inserted")
            .when(has_updates, "updated")
            .otherwise("unchanged")
        )
        incoming = updates.withColumn(
            "active_days", array(struct("activity_date", "n_events"))
        )
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        return combined.groupBy("customerid").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_events").alias("n_events"),
            array_sort(flatten(collect_list("active_days"))).alias("active_days"),
            F.max("last_versioned").alias("last_versioned"),
            change_type.alias("last_change"),
        )


def link_by_device(lines: DataFrame) -> DataFrame:
    """Group customers into connected components, linked directly or transitively by shared devices."""
    customer_id = col("customerid")
    records = parse_app_records(lines, "customerid", "dp_deviceid").filter(
        customer_id != ""
    )
    device_users = materialize(
        records.select(
            customer_id, nullif("dp_deviceid", lit("")).alias("device")
        ).distinct()
    )
    # Link each device's users to its minimum customer ID to connect them without generating every pair.
    owners = (
        device_users.filter(col("device").isNotNull())
        .groupBy("device")
        .agg(F.min(customer_id).alias("owner"))
    )
    edges = join_summary(device_users, owners, ["device"], "inner").select(
        customer_id.alias("a"), col("owner").alias("b")
    )
    components = connected_components(edges).toDF("customerid", "group_id")

    owned_devices = owners.select(
        col("owner").alias("customerid"), lit(1).alias("n_owned")
    )
    members = (
        device_users.select(customer_id, lit(0).alias("n_owned"))
        .unionByName(owned_devices)
        .groupBy(customer_id)
        .agg(F.sum("n_owned").alias("n_owned"))
        .join(components, "customerid", "left")
        .withColumn("group_id", coalesce("group_id", customer_id))
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("n_owned").alias("n_devices")
    )
    return join_summary(members, group_stats, ["group_id"]).drop("n_owned")
