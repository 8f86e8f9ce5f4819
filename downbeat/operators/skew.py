"""Joins and running aggregates that keep partitions balanced under data skew.

Adaptive query execution (AQE) can split skewed join partitions, and `lookup_join` keeps a join eligible
for that. AQE detects skew by input size, though, so a join that fans out needs `salted_join`. It cannot
split window partitions, so use `with_preceding_sum` and `with_preceding_max` for skewed windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.session import materialize

# A bitmap has at most this many rows of one 64-bit word each, which is always safe to broadcast.
BITMAP_WORDS = 2**20
# A key is hot if it needs more than one salt bucket (slice). Keys are counted in much smaller hash buckets (pools).
SLICES_PER_PARTITION = 4
POOLS_PER_SLICE = 8


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` with few rows per key.

    AQE broadcasts the lookup if it is small at runtime, and otherwise splits the skewed partitions. Splitting
    requires both sides to come directly from a shuffle, but a lookup aggregated on the join key would skip
    that shuffle. Coalescing hides its partitioning from the planner without moving any data.
    """
    return rows.join(lookup.coalesce(get_shuffle_partitions(lookup)), on, how)


def hint_shuffle_hash_if_large(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting. `lookup` must be materialized, with unique keys to balance tasks.

    The hint prevents a broadcast join, so it is skipped if the lookup may be small enough to broadcast.
    """
    broadcast_threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    min_size_bytes = lookup.count() * len(lookup.columns) * 8
    return (
        lookup.hint("shuffle_hash") if min_size_bytes > broadcast_threshold else lookup
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    spread_by: Sequence[str],
    lookup_first: bool = False,
) -> DataFrame:
    """Inner-join with salting, splitting each key of `rows` into buckets no larger than an average partition.

    `spread_by` names the columns that distinguish rows within a key; hashing them keeps the salt deterministic
    across retries. Only lookup rows for hot keys are replicated, once per salt bucket. `rows` is read twice.
    Matches for each input row are adjacent in the output, or matches for each lookup row if `lookup_first` is set.
    """
    join_keys = [on] if isinstance(on, str) else on
    num_partitions = get_shuffle_partitions(rows)
    counts = rows.groupBy(*join_keys).agg(F.count("*").alias("_rows"))
    required_salts = F.ceil(
        F.col("_rows") * num_partitions / counts.agg(F.sum("_rows")).scalar()
    )
    # Fewer than num_partitions keys can exceed the average partition size, which bounds this broadcast.
    hot_keys = F.broadcast(
        counts.select(*join_keys, required_salts.alias("_slices")).filter("_slices > 1")
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    salted = rows.join(hot_keys, join_keys, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # A fixed partition count stops AQE from coalescing partitions with small input but large output.
    sides = [
        side.drop("_slices").repartition(num_partitions, *join_keys, "_slice")
        for side in (salted, replicated)
    ]
    left, right = reversed(sides) if lookup_first else sides
    return left.join(right.hint("merge"), [*join_keys, "_slice"]).drop("_slice")


def with_salt_bucket_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_slices`, the number of salt buckets that each row's key needs, which is 1 unless the key is hot.

    Counting by hash bucket instead of by key keeps the shuffle minimal. A hash collision with a hot key can
    cause a false positive, but there are no false negatives. `rows` is read twice.
    """
    total_salts = SLICES_PER_PARTITION * get_shuffle_partitions(rows)
    bucketed = rows.withColumn(
        "_pool", F.pmod(F.xxhash64(*keys), F.lit(POOLS_PER_SLICE * total_salts))
    )
    counts = materialize(bucketed.groupBy("_pool").agg(F.count("*").alias("_rows")))
    required_salts = F.ceil(
        F.col("_rows") * total_salts / counts.agg(F.sum("_rows")).scalar()
    )
    # Fewer than total_salts hash buckets can need more than one salt, which bounds this broadcast.
    hot_buckets = F.broadcast(
        counts.select("_pool", required_salts.alias("_slices")).filter("_slices > 1")
    )
    return (
        bucketed.join(hot_buckets, "_pool", "left").drop("_pool").fillna({"_slices": 1})
    )


def with_bitmap(
    rows: DataFrame, build_side: DataFrame, word: Column, bit: Column
) -> DataFrame:
    """Add `marks`, the 64-bit word at index `word` of a bitmap in which each `build_side` row sets its `bit`.

    This lets a large table test membership in another of any size without being shuffled. Word indexes
    wrap modulo `BITMAP_WORDS`, so false positives are possible but false negatives are not.
    """
    word_index = F.pmod(word, F.lit(BITMAP_WORDS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("marks")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    return joined.drop("_word").fillna({"marks": 0})


def apply_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], words: int = BITMAP_WORDS
) -> DataFrame:
    """Drop most rows with no match in `other` before a join's shuffle. Matching rows are always kept.

    Fewer `words` give a smaller broadcast but a higher false positive rate.
    """
    word = F.pmod(F.xxhash64(*keys), F.lit(words))
    bit = F.pmod(F.hash(*keys), F.lit(64))
    return (
        with_bitmap(rows, other, word, bit)
        .filter(F.getbit("marks", bit) == 1)
        .drop("marks")
    )


def with_preceding_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with the sum of `value` over preceding rows with the same key, or 0 if there are none."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return _with_preceding_aggregate(
        rows, name, value, keys, bucket, order, F.sum, null_safe_add
    )


def with_preceding_max(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with the maximum `value` over preceding rows with the same key, or null if there are none."""
    return _with_preceding_aggregate(
        rows, name, value, keys, bucket, order, F.max, F.greatest
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate in which no task sorts more than one bucket of a hot key.

    `bucket` must be non-decreasing in `order` and have low cardinality, such as days. One window runs within
    each bucket. A second runs over the per-bucket totals to aggregate the preceding buckets. Only hot keys
    are bucketed, since other keys would have nearly as many totals as rows. Rows with a null key or bucket
    are dropped, though a null bucket still contributes as its key's first. `rows` is read up to three times.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    across_buckets = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*preceding_frame)
    )
    within_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(bucket, *order)
        .rowsBetween(*preceding_frame)
    )
    counted, is_hot = (
        (with_salt_bucket_count(rows, keys), F.col("_slices") > 1)
        if keys
        else (rows, F.lit(True))
    )
    bucketed = counted.withColumn("_bucket", F.when(is_hot, bucket))
    for key in keys:
        bucketed = bucketed.filter(F.isnotnull(key))
    preceding_totals = (
        bucketed.filter(is_hot)
        .groupBy(*keys, "_bucket")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "_bucket",
            aggregate(F.col("_total")).over(across_buckets).alias("_carried"),
        )
    )
    if keys:
        # Unbucketed keys compress well, so without a fixed partition count AQE would coalesce them into larger sorts.
        bucketed = bucketed.repartition(get_shuffle_partitions(rows), *keys, "_bucket")
    return (
        bucketed.withColumn("_inside", aggregate(value).over(within_bucket))
        .filter(bucket.isNotNull())
        .join(preceding_totals, [*keys, "_bucket"], "left")
        .select(*rows.columns, combine(F.col("_carried"), F.col("_inside")).alias(name))
    )
