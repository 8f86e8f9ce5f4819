"""Staging operators that map the raw logs to the warehouse's column names."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.columns import (
    CLIENT,
    COUNTRY,
    DOWNLOAD_DATE,
    DOWNLOAD_MONTH,
    DOWNLOADED_AT,
    FILE,
    NAME,
    UPLOADED_AT,
    URL,
)
from downbeat.functions.dates import (
    date_in_weeks,
    timestamp_in_weeks,
    month_overlaps_weeks,
)
from downbeat.weeks import WeekRange

# Mapping from raw to staged column names for the download log.
DOWNLOAD_COLUMNS = {
    "timestamp": DOWNLOADED_AT,
    "country_code": COUNTRY,
    "url": URL,
    "project": NAME,
    "file": FILE,
    "details": CLIENT,
    "tls_protocol": "package_download_tls_protocol",
    "tls_cipher": "package_download_tls_cipher",
}

# The upload log's columns are staged as package_<name>, except for these.
IRREGULAR_UPLOAD_COLUMNS = {
    "upload_time": UPLOADED_AT,
    "size": "package_size_bytes",
    "packagetype": "package_package_type",
}


def stage_downloads(raw: DataFrame) -> DataFrame:
    """Rename the download log's columns. Package names are not normalized."""
    return raw.withColumnsRenamed(DOWNLOAD_COLUMNS)


def stage_uploads(raw: DataFrame) -> DataFrame:
    """Rename the upload log's columns and lowercase the package name. The grain remains one row per file."""
    staged = raw.toDF(
        *(
            IRREGULAR_UPLOAD_COLUMNS.get(column, f"package_{column}")
            for column in raw.columns
        )
    )
    return staged.withColumn(NAME, F.lower(NAME))


def filter_by_allowlist(
    rows: DataFrame, allowlist: Collection[str] | None
) -> DataFrame:
    """Filter to the packages in `allowlist`, or return all rows if it is None."""
    return rows if allowlist is None else rows.filter(F.col(NAME).isin(list(allowlist)))


def filter_downloads_by_weeks(downloads: DataFrame, weeks: WeekRange) -> DataFrame:
    """Filter downloads to the given weeks, pruning partitions if the log is partitioned by date or month."""
    if DOWNLOAD_DATE in downloads.columns:
        downloads = downloads.filter(date_in_weeks(DOWNLOAD_DATE, weeks))
    if DOWNLOAD_MONTH in downloads.columns:
        downloads = downloads.filter(month_overlaps_weeks(DOWNLOAD_MONTH, weeks))
    return downloads.filter(timestamp_in_weeks(DOWNLOADED_AT, weeks))


def filter_valid_downloads(downloads: DataFrame) -> DataFrame:
    """Filter to downloads with a non-null package name and timestamp. Reports count only these rows."""
    return downloads.filter(F.col(NAME).isNotNull() & F.col(DOWNLOADED_AT).isNotNull())
