"""Release history and release-related download metrics.

Matching downloads to releases by time would require a range join, which is quadratic for packages
with many releases and many downloads. These operators use equi-joins and running totals instead,
and pre-aggregate downloads before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import (
    DOWNLOADED_AT,
    FILE,
    FIRST_UPLOADED_AT,
    NAME,
    UPLOADED_AT,
    VERSION,
)
from downbeat.functions.dates import (
    EPOCH_WEEKDAY,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    add_seconds,
    time_bucket,
    week_of,
    weeks_between,
    whole_seconds,
)
from downbeat.operators.packages import build_package_dimension
from downbeat.operators.skew import (
    hint_shuffle_hash_if_large,
    lookup_join,
    with_preceding_max,
    with_preceding_sum,
    with_bitmap,
)
from downbeat.operators.staging import filter_valid_downloads
from downbeat.session import materialize

# Day bits and slot bits share the 63 non-sign bits of a long. Blocks are whole weeks, so no week spans two blocks.
BLOCK_DAYS = 42
DAY_SLOTS = 20
SLOT_SECONDS = SECONDS_PER_DAY // DAY_SLOTS


def _day_bucket(timestamp: Column | str) -> Column:
    return time_bucket(timestamp, SECONDS_PER_DAY)


def _select_download_events(downloads: DataFrame) -> DataFrame:
    version = F.col(f"{FILE}.version").alias("version")
    return filter_valid_downloads(downloads).select(
        NAME, version, F.col(DOWNLOADED_AT).alias("at")
    )


def _seconds_into_period(days: int) -> Column:
    """Return the offset of `at` in seconds within its Monday-aligned period. `days` must be a multiple of 7."""
    return F.pmod(
        F.unix_seconds("at") + EPOCH_WEEKDAY * SECONDS_PER_DAY,
        F.lit(days * SECONDS_PER_DAY),
    )


def _last_timestamp_before(epoch_seconds: Column) -> Column:
    """Return the timestamp one microsecond before `epoch_seconds`, or null on overflow."""
    return F.timestamp_micros(
        F.try_multiply(epoch_seconds, F.lit(MICROS_PER_SECOND)) - 1
    )


def _next_set_bit(start: Column) -> Column:
    """Return the index of the first set bit in `marks` at or after `start`, or at least 64 if there is none."""
    shifted = F.call_function("shiftright", F.col("marks"), start)
    trailing_zeros = F.bit_count(F.bitwise_not(shifted).bitwiseAND(shifted - 1))
    return start + trailing_zeros


def _with_interval_end(
    fetches: DataFrame, name: str, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add column `name` to each download: the inclusive end of an interval with no `events` for its key.

    The interval end orders the same way against every event as the download's timestamp, so it can replace that
    timestamp and let downloads be aggregated per interval. For each key and block of days, a bitmap marks the days
    and time-of-day slots that contain events. A download keeps its exact timestamp only if both bits are set.
    """
    block_offset = _seconds_into_period(BLOCK_DAYS)
    position_cols = {
        "block": F.unix_seconds("at") - block_offset,
        "day_bit": (block_offset / SECONDS_PER_DAY).cast("int"),
        "slot_bit": (block_offset % SECONDS_PER_DAY / SLOT_SECONDS).cast("int")
        + BLOCK_DAYS,
    }
    event_bits = events.withColumns(position_cols).withColumn(
        "bit", F.explode(F.array("day_bit", "slot_bit"))
    )
    marked = with_bitmap(
        fetches.withColumns(position_cols),
        event_bits,
        F.xxhash64(*keys, "block"),
        F.col("bit"),
    )
    day = F.col("day_bit")
    next_day = F.least(_next_set_bit(day), F.lit(BLOCK_DAYS))
    next_slot = F.least(_next_set_bit(F.col("slot_bit")) - BLOCK_DAYS, F.lit(DAY_SLOTS))
    next_slot_offset = day * SECONDS_PER_DAY + next_slot * SLOT_SECONDS
    end = F.col("block") + F.when(
        F.getbit("marks", day) == 1, next_slot_offset
    ).otherwise(next_day * SECONDS_PER_DAY)
    return marked.select(
        *fetches.columns, F.greatest("at", _last_timestamp_before(end)).alias(name)
    )


def _tally(fetches: DataFrame, *groups: Column | str) -> DataFrame:
    """Count downloads by package and `groups`, keeping each group's earliest timestamp as `at`."""
    return fetches.groupBy(NAME, *groups).agg(
        F.min("at").alias("at"), F.count("*").alias("downloads")
    )


def _with_next_timestamp(df: DataFrame) -> DataFrame:
    """Add the package's next timestamp as `next_at`. Expects one row per package and timestamp."""
    # With timestamps negated and rows sorted newest first, the next timestamp is the max over preceding rows.
    with_next = with_preceding_max(
        df, "next_at", -F.unix_micros("at"), [NAME], -_day_bucket("at"), [F.desc("at")]
    )
    return with_next.withColumn("next_at", F.timestamp_micros(-F.col("next_at")))


def _select_valid_uploads(uploads: DataFrame) -> DataFrame:
    files = uploads.select(
        NAME, F.col(VERSION).alias("version"), F.col(UPLOADED_AT).alias("at")
    )
    return files.filter(F.isnotnull(NAME) & F.isnotnull("version") & F.isnotnull("at"))


def _get_release_times(uploads: DataFrame) -> DataFrame:
    """Return each package version with its earliest upload time as `at`."""
    return (
        _select_valid_uploads(uploads)
        .groupBy(NAME, "version")
        .agg(F.min("at").alias("at"))
    )


def _deduplicate_by_timestamp(versions: DataFrame) -> DataFrame:
    """Deduplicate by package and timestamp, keeping the maximum `version`."""
    return materialize(
        versions.groupBy(NAME, "at").agg(F.max("version").alias("version"))
    )


def package_history(uploads: DataFrame) -> DataFrame:
    """Return the periods in which each version was its package's latest. `valid_to` is exclusive.

    A backport, or a new file for an old version, makes that version the latest again.
    """
    deduplicated = _deduplicate_by_timestamp(_select_valid_uploads(uploads))
    lagged = with_preceding_max(
        deduplicated,
        "previous",
        F.struct("at", "version"),
        [NAME],
        _day_bucket("at"),
        ["at"],
    )
    changes = materialize(
        lagged.filter(~F.col("version").eqNullSafe(F.col("previous.version"))).drop(
            "previous"
        )
    )
    periods = _with_next_timestamp(changes).withColumnsRenamed(
        {"at": "valid_from", "next_at": "valid_to"}
    )
    return periods.select(NAME, "valid_from", "valid_to", "version")


def version_adoption(downloads: DataFrame) -> DataFrame:
    """Break down each package's weekly downloads by version, to show how fast its users upgrade."""
    week_total = F.sum("downloads").over(Window.partitionBy(NAME, "week"))
    first_seen = F.min("week").over(Window.partitionBy(NAME, "version"))
    return (
        _select_download_events(downloads)
        .groupBy(NAME, week_of("at").alias("week"), "version")
        .agg(F.count("*").alias("downloads"))
        .withColumn("share", F.col("downloads") / week_total)
        .withColumn("weeks_since_first_seen", weeks_between(first_seen, "week") + 1)
    )


def latest_version_share(downloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute, per package and week, the share of downloads that were for the latest release at the time.

    Each release is the latest for a single period, so a download only has to be checked against the period
    of its own version. Downloads from before a package's first release are excluded.
    """
    releases = _deduplicate_by_timestamp(_get_release_times(uploads))
    first_releases = releases.groupBy(NAME).agg(F.min("at").alias("at"))
    periods = materialize(
        _with_next_timestamp(releases).withColumnRenamed("at", "released_at")
    )
    boundaries = periods.withColumn(
        "at", F.explode(F.array_compact(F.array("released_at", "next_at")))
    )
    event_time = F.col("at")
    is_latest = (event_time >= F.col("released_at")) & (
        F.isnull("next_at") | (event_time < F.col("next_at"))
    )
    week_end = _last_timestamp_before(
        F.unix_seconds(event_time) - _seconds_into_period(7) + 7 * SECONDS_PER_DAY
    )
    return (
        _select_download_events(downloads)
        .transform(_with_interval_end, "package_stretch", first_releases, [NAME])
        .transform(_with_interval_end, "version_stretch", boundaries, [NAME, "version"])
        # The earliest end preserves the week and the ordering against the first release and the period boundaries.
        .transform(
            _tally,
            "version",
            F.least(week_end, "package_stretch", "version_stretch").alias("stretch"),
        )
        .select(NAME, "version", F.col("stretch").alias("at"), "downloads")
        .transform(lookup_join, first_releases.withColumnRenamed("at", "debut"), NAME)
        .filter(event_time >= F.col("debut"))
        .transform(
            lookup_join, hint_shuffle_hash_if_large(periods), [NAME, "version"], "left"
        )
        .groupBy(NAME, week_of(event_time).alias("week"))
        .agg(
            F.sum("downloads").alias("downloads"),
            F.sum(F.when(is_latest, F.col("downloads")).otherwise(0)).alias(
                "latest_downloads"
            ),
        )
        .withColumn("latest_share", F.col("latest_downloads") / F.col("downloads"))
    )


def release_uplift(
    downloads: DataFrame, uploads: DataFrame, days: int = 14
) -> DataFrame:
    """Compare a package's downloads in the `days` after each release with those in the `days` before.

    Counts are differences of a running total sampled at three timestamps per release, so overlapping
    periods add no extra cost.
    """
    side = F.col("side")
    sample_points = (
        materialize(_get_release_times(uploads))
        .select(
            NAME,
            "version",
            F.col("at").alias("released_at"),
            F.explode(F.lit([-1, 0, 1])).alias("side"),
        )
        .withColumn("at", add_seconds("released_at", side * days * SECONDS_PER_DAY))
    )
    counts = _tally(
        _with_interval_end(
            _select_download_events(downloads), "stretch", sample_points, [NAME]
        ),
        "stretch",
    )
    interval_counts = counts.select(NAME, F.col("stretch").alias("at"), "downloads")
    timeline = materialize(interval_counts).unionByName(
        sample_points, allowMissingColumns=True
    )
    # Sample points have a null count, so they sort before downloads with the same timestamp.
    totals = with_preceding_sum(
        timeline,
        "total",
        F.col("downloads"),
        [NAME],
        _day_bucket("at"),
        ["at", "downloads"],
    )
    start_total, release_total, end_total = (
        F.max(F.when(side == offset, F.col("total"))) for offset in (-1, 0, 1)
    )
    return (
        totals.filter(side.isNotNull())
        .groupBy(NAME, "version", "released_at")
        .agg(
            (release_total - start_total).alias("downloads_before"),
            (end_total - release_total).alias("downloads_after"),
        )
        .withColumn("uplift", F.try_divide("downloads_after", "downloads_before"))
    )


def downloads_before_release(downloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find packages that were downloaded before their recorded first release.

    This is harmless when a late file upload made the recorded first release later. Downloads from before
    the package's earliest file are also counted separately, as `impossible_downloads`.
    """
    earliest_uploads = uploads.groupBy(NAME).agg(
        whole_seconds(F.min(UPLOADED_AT)).alias("earliest_file_at")
    )
    first_releases = materialize(
        build_package_dimension(uploads)
        .select(NAME, FIRST_UPLOADED_AT)
        .join(earliest_uploads, NAME)
    )
    events = first_releases.select(
        NAME, F.explode(F.array(FIRST_UPLOADED_AT, "earliest_file_at")).alias("at")
    )
    impossible_downloads = F.when(
        F.col("at") < F.col("earliest_file_at"), F.col("downloads")
    ).otherwise(0)
    return (
        _tally(
            _with_interval_end(
                _select_download_events(downloads), "stretch", events, [NAME]
            ),
            "stretch",
        )
        .transform(lookup_join, first_releases, NAME)
        .filter(F.col("at") < F.col(FIRST_UPLOADED_AT))
        .groupBy(NAME, FIRST_UPLOADED_AT, "earliest_file_at")
        .agg(
            F.min("at").alias("first_download_at"),
            F.sum("downloads").alias("early_downloads"),
            F.sum(impossible_downloads).alias("impossible_downloads"),
        )
    )
