"""Download traffic by Python version, country, installer and source (mirror, CI or organic), plus bandwidth usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import CLIENT, COUNTRY, DOWNLOADED_AT, NAME, URL, WEEK
from downbeat.functions.dates import month_of
from downbeat.functions.names import fill_unknown
from downbeat.operators.metrics import weekly_downloads
from downbeat.operators.skew import lookup_join
from downbeat.operators.staging import filter_valid_downloads

MIRROR_INSTALLER = "mirrorbot"
# A download's URL is this prefix followed by the uploaded file's path.
URL_PREFIX = "/packages/"
PYTHON_VERSION_PATTERN = r"\A[0-9]{1,3}\.[0-9]{1,3}(?![0-9])"


def is_mirror() -> Column:
    """Return whether a staged download was made by a mirror. Never null."""
    return F.col(f"{CLIENT}.installer.name").eqNullSafe(MIRROR_INSTALLER)


def is_build_server() -> Column:
    """Return whether a staged download has the client-reported CI flag set. Never null."""
    return F.col(f"{CLIENT}.ci").eqNullSafe(True)


def client_labels() -> dict[str, Column]:
    """Return the client dimensions that reports group downloads by."""
    return {
        "country": fill_unknown(COUNTRY),
        "installer": fill_unknown(f"{CLIENT}.installer.name"),
        "system_name": fill_unknown(f"{CLIENT}.system.name"),
        "distro": fill_unknown(f"{CLIENT}.distro.name"),
    }


def python_version_share(downloads: DataFrame) -> DataFrame:
    """Compute each package's monthly downloads and share by Python version, excluding unparseable versions.

    `share_up_to` is the cumulative share the package would lose by dropping that version and all lower ones.
    """
    version = F.regexp_extract(f"{CLIENT}.python", PYTHON_VERSION_PATTERN, 0)
    version_parts = {
        "python_major": F.substring_index(version, ".", 1).try_cast("int"),
        "python_minor": F.substring_index(version, ".", -1).try_cast("int"),
    }
    # Drop unparseable versions last. An earlier filter would evaluate the regex a second time per download.
    is_valid_version = F.col("python_major").isNotNull()
    window = Window.partitionBy(NAME, "month").orderBy(*version_parts)
    valid_downloads = F.sum(F.when(is_valid_version, F.col("downloads")))
    total = valid_downloads.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        filter_valid_downloads(downloads)
        .withColumns(version_parts)
        .groupBy(NAME, month_of(DOWNLOADED_AT).alias("month"), *version_parts)
        .agg(F.count("*").alias("downloads"))
        .withColumns(
            {
                "share": F.col("downloads") / total,
                "share_up_to": valid_downloads.over(window) / total,
            }
        )
        .filter(is_valid_version)
    )


def download_breakdown(downloads: DataFrame) -> DataFrame:
    """Aggregate monthly downloads by country, installer and system. Null means 'all' in subtotal rows.

    A cube with a distinct count would shuffle every package's rows eight times. Instead, each package's
    first row in each group is flagged. The flags are additive, like download counts, so only a small
    aggregate is expanded into the subtotals.
    """
    dimensions = ("country", "installer", "system_name")
    flags = {}
    # Every grouping set is a prefix of one of the three rotations of the dimensions, so three sorts cover all eight.
    for rotation in range(len(dimensions)):
        sort_order = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy(NAME, "month").orderBy(*sort_order)
        is_group_start = F.row_number().over(window) == 1
        for prefix_length, dim in enumerate(sort_order):
            flags.setdefault(sort_order[:prefix_length], is_group_start)
            is_group_start |= F.col(dim) != F.lag(dim).over(window)
    flags[dimensions] = F.lit(True)

    count_columns = {
        grouping_set: "_".join(("packages", *grouping_set)) for grouping_set in flags
    }
    subtotals = [
        F.struct(
            *(
                F.when(F.lit(dim in grouping_set), F.col(dim)).alias(dim)
                for dim in dimensions
            ),
            F.col(name).alias("packages"),
        )
        for grouping_set, name in count_columns.items()
    ]
    return (
        filter_valid_downloads(downloads)
        .withColumns(client_labels() | {"month": month_of(DOWNLOADED_AT)})
        .groupBy(NAME, "month", *dimensions)
        .count()
        .withColumns(
            {count_columns[grouping_set]: flag for grouping_set, flag in flags.items()}
        )
        .groupBy("month", *dimensions)
        .agg(
            F.sum("count").alias("downloads"),
            *(F.count_if(name).alias(name) for name in count_columns.values()),
        )
        .select("month", "downloads", F.inline(F.array(*subtotals)))
        .groupBy("month", *dimensions)
        .agg(F.sum("downloads").alias("downloads"), F.sum("packages").alias("packages"))
    )


def organic_weekly_downloads(downloads: DataFrame) -> DataFrame:
    """Split weekly downloads into mirror, CI and organic traffic, in that order of precedence."""
    source_counts = [
        F.count_if(is_mirror()).alias("mirror_downloads"),
        F.count_if(~is_mirror() & is_build_server()).alias("ci_downloads"),
        F.count_if(~is_mirror() & ~is_build_server()).alias("organic_downloads"),
    ]
    return (
        weekly_downloads(filter_valid_downloads(downloads), source_counts)
        .withColumnRenamed(WEEK, "week")
        .withColumn("organic_share", F.col("organic_downloads") / F.col("downloads"))
    )


def bandwidth_by_package(downloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute the bytes served per package and month from the sizes of the uploaded files.

    Downloads are pre-aggregated by file before the join, so a popular file contributes one row per month.
    """
    file_sizes = (
        uploads.filter(F.col("package_size_bytes") > 0)
        .groupBy(F.concat(F.lit(URL_PREFIX), "package_path").alias(URL))
        .agg(F.max("package_size_bytes").alias("size"))
    )
    return (
        filter_valid_downloads(downloads)
        .groupBy(NAME, month_of(DOWNLOADED_AT).alias("month"), URL)
        .count()
        .transform(lookup_join, file_sizes, URL, "left")
        .groupBy(NAME, "month")
        .agg(
            F.sum("count").alias("downloads"),
            F.sum(F.when(F.isnull("size"), F.col("count")).otherwise(0)).alias(
                "unsized_downloads"
            ),
            F.sum(F.col("count") * F.coalesce("size", F.lit(0))).alias("total_bytes"),
        )
    )
