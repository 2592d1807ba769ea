"""Occupancy and contact analyses of sessions that overlap in time at the same location.

Every function takes *stays*: `user_id`, `location` and the interval [`start_ms`, `end_ms`). A
user's stays at one location must not overlap. Two users have a *contact* when their stays overlap,
and the contact time is the start of the overlap. The number of contacts grows quadratically with
occupancy, so only `contacts`, which needs them for its result, enumerates them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import LONG_MIN, sum_where
from rillwork.functions.times import window_start
from rillwork.operators.basics import join_skew_aware
from rillwork.operators.graphs import connected_components
from rillwork.operators.ordered import preceding_max, running_count, running_max, scan
from rillwork.scratch import IterationCheckpoint, materialize
from rillwork.session import parallelism

CELL = ["location", "cell_ms"]
GATHERING = ["location", "gathering_ms"]
# The contact join is salted so that each salt value pairs a time bucket's rows with about this many stays.
STAYS_PER_SHARE = 256


def peak_occupancy(stays: DataFrame) -> DataFrame:
    """Return `sessions`, `peak_users`, the earliest `peak_ms`, and `occupied_ms` for each location."""
    entry_event = F.struct(F.col("start_ms").alias("at_ms"), F.lit(1).alias("change"))
    exit_event = F.struct(F.col("end_ms").alias("at_ms"), F.lit(-1).alias("change"))
    deltas = (
        stays.select("location", F.inline(F.array(entry_event, exit_event)))
        .groupBy("location", "at_ms")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("entries"),
        )
    )
    aggregates = {
        "present": running_count("change"),
        "previous_ms": preceding_max("at_ms"),
    }
    occupancy = scan(
        materialize(deltas, "occupancy-changes"), ["location"], ["at_ms"], aggregates
    )
    was_occupied = F.col("present") > F.col("change")
    peak = F.min(F.struct((-F.col("present")).alias("rank"), "at_ms"))
    return occupancy.groupBy("location").agg(
        F.sum("entries").alias("sessions"),
        F.max("present").alias("peak_users"),
        peak["at_ms"].alias("peak_ms"),
        sum_where(was_occupied, F.col("at_ms") - F.col("previous_ms")).alias(
            "occupied_ms"
        ),
    )


def contacts(stays: DataFrame, shortest_stay_ms: int) -> DataFrame:
    """Return `contacts`, `overlap_ms` and `first_contact_ms` per user pair (`user_a` < `user_b`) and location.

    Each contact is counted once, in the time bucket where the later stay starts. Stays that start in the same
    bucket all overlap, as do those that end in it, so the cost is proportional to the number of contacts.
    """
    bucketed = _explode_shared_time_buckets(stays, shortest_stay_ms).withColumn(
        "shares", F.ceil(F.col("crowd") / STAYS_PER_SHARE)
    )
    stay = F.struct("start_ms", "user_id", "end_ms")
    arrivals = bucketed.where(F.col("start_ms") >= F.col("cell_ms")).select(
        *CELL,
        F.pmod(F.xxhash64("user_id"), "shares").alias("share"),
        stay.alias("later")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    replicated = bucketed.select(*CELL, all_salts.alias("share"), stay.alias("earlier"))

    # The join outputs far more rows than it reads, so its partition count must not be inferred from the input size.
    num_partitions = parallelism(stays.sparkSession)
    join_keys = [*CELL, "share"]
    pairs = arrivals.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys), join_keys
    )
    overlapping = pairs.where(
        (F.col("earlier") < F.col("later"))
        & (F.col("later.start_ms") < F.col("earlier.end_ms"))
    )
    user_cols = ("earlier.user_id", "later.user_id")
    return overlapping.groupBy(
        F.least(*user_cols).alias("user_a"),
        F.greatest(*user_cols).alias("user_b"),
        "location",
    ).agg(
        F.count("*").alias("contacts"),
        F.sum(
            F.least("earlier.end_ms", "later.end_ms") - F.col("later.start_ms")
        ).alias("overlap_ms"),
        F.min("later.start_ms").alias("first_contact_ms"),
    )


def find_contact_groups(stays: DataFrame) -> DataFrame:
    """Return each user's connected component in the contact graph: `group_id` (its smallest user ID) and `group_size`.

    Each stay is linked only to the preceding stay that ends last. This yields the same components
    as the full contact graph, with at most one edge per stay.
    """
    aggregates = {"longest": preceding_max(F.struct("end_ms", "user_id"))}
    scanned = scan(stays, ["location"], ["start_ms", "user_id"], aggregates)
    edges = (
        scanned.where(F.col("longest.end_ms") > F.col("start_ms"))
        .select("user_id", "longest.user_id")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    users = stays.select("user_id").distinct().join(components, "user_id", "left")
    members = materialize(
        users.withColumn("component", F.coalesce("component", "user_id")),
        "group-members",
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skew_aware(members, groups, ["component"]).select(
        "user_id", "group_id", "group_size"
    )


def find_reachable_users(stays: DataFrame, source_users: DataFrame) -> DataFrame:
    """Return the users reachable from the `user_id`s in `source_users` via time-ordered contacts, with `reached_ms`.

    An *overlap group* (`GATHERING`) is a period in which a location is continuously occupied. An arriving user
    contacts everyone present, so once an entry involves a reached user, those present are reached at that
    time and all later visitors on entry. Each iteration therefore traverses whole overlap groups, regardless
    of hop count, starting from the frontier of users whose `reached_ms` just improved. It reads only the visits
    that last until the frontier's earliest time, and its checkpoint replaces the previous one.
    """
    visits = _assign_overlap_groups(stays)
    reached = source_users.select(
        "user_id", F.lit(LONG_MIN).alias("reached_ms"), F.lit(True).alias("improved")
    )
    checkpoint = IterationCheckpoint("reached")
    while True:
        reached, metrics = checkpoint.store(
            reached, earliest_ms=F.min(F.when(F.col("improved"), F.col("reached_ms")))
        )
        if metrics["earliest_ms"] is None:
            return reached.where(F.col("reached_ms") > LONG_MIN).drop("improved")
        remaining_visits = visits.where(
            F.col("last_entry_ms") >= metrics["earliest_ms"]
        )
        best_ms = F.min("reached_ms")
        new_ms = F.min("contact_ms")
        reached = (
            reached.unionByName(
                _find_first_contacts(remaining_visits, reached.where("improved")),
                allowMissingColumns=True,
            )
            .groupBy("user_id")
            .agg(
                F.least(best_ms, new_ms).alias("reached_ms"),
                (best_ms.isNull() | (new_ms < best_ms)).alias("improved"),
            )
        )


def _assign_overlap_groups(stays: DataFrame) -> DataFrame:
    """Return stays that have a contact, with their overlap group and `last_entry_ms`, the last entry during the stay."""
    exit_event = F.struct(F.col("end_ms").alias("at_ms"), F.lit(-1).alias("change"))
    entry_event = F.struct(F.col("start_ms").alias("at_ms"), F.lit(1).alias("change"))
    events = stays.select(
        "location", "user_id", "start_ms", F.inline(F.array(exit_event, entry_event))
    )
    entry_ms = F.when(F.col("change") > 0, F.col("at_ms"))
    scanned = scan(
        events,
        ["location"],
        ["at_ms", "change", "user_id"],
        {"present": running_count("change")},
        {
            "gathering_ms": running_max(F.when(F.col("present") == 1, entry_ms)),
            "last_entry_ms": running_max(F.when(F.col("present") > 1, entry_ms)),
        },
    )
    overlapping = scanned.where(
        (F.col("change") < 0) & (F.col("last_entry_ms") >= F.col("start_ms"))
    )
    visits = overlapping.select(*GATHERING, "user_id", "start_ms", "last_entry_ms")
    # Sorting the files enables data skipping for visits that have already ended.
    return materialize(visits.sortWithinPartitions("last_entry_ms"), "gatherings")


def _find_first_contacts(visits: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return `user_id` and the earliest `contact_ms` for each stay that `frontier` reaches within its overlap group.

    A stay is reached on entry if its group is already exposed, or otherwise when a frontier user enters during it.
    """
    exposure = (
        visits.join(frontier, "user_id")
        .where(F.col("reached_ms") <= F.col("last_entry_ms"))
        .groupBy(*GATHERING)
        .agg(
            F.min(F.greatest("start_ms", "reached_ms")).alias("exposed_ms"),
            F.min(
                F.when(F.col("reached_ms") <= F.col("start_ms"), F.col("start_ms"))
            ).alias("carried_in_ms"),
        )
    )
    is_exposed_on_entry = F.col("start_ms") >= F.col("exposed_ms")
    contact_ms = F.when(is_exposed_on_entry, F.col("start_ms")).otherwise(
        F.col("carried_in_ms")
    )
    reached_visits = join_skew_aware(visits, exposure, GATHERING).where(
        contact_ms <= F.col("last_entry_ms")
    )
    return reached_visits.select("user_id", contact_ms.alias("contact_ms"))


def _explode_shared_time_buckets(stays: DataFrame, bucket_ms: int) -> DataFrame:
    """Return one row per stay and time bucket shared with other stays; `crowd` is the bucket's stay count.

    Buckets must be no longer than the shortest stay.
    """
    bucket_starts = F.sequence(
        window_start("start_ms", bucket_ms),
        F.col("end_ms") - 1,
        F.lit(bucket_ms).cast("bigint"),
    )
    bucketed = stays.select(
        "user_id",
        "location",
        "start_ms",
        "end_ms",
        F.explode(bucket_starts).alias("cell_ms"),
    )
    shared_buckets = (
        bucketed.groupBy(*CELL)
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    return materialize(join_skew_aware(bucketed, shared_buckets, CELL), "shared-cells")
