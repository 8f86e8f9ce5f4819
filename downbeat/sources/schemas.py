"""Explicit schemas for the raw logs and derived tables. Schema inference is not used."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE_DOWNLOADS = """
    timestamp timestamp,
    country_code string,
    url string,
    project string,
    file struct<filename: string, project: string, version: string, type: string>,
    details struct<
        installer: struct<name: string, version: string>,
        python: string,
        implementation: struct<name: string, version: string>,
        distro: struct<name: string, version: string>,
        system: struct<name: string, release: string>,
        cpu: string,
        ci: boolean
    >,
    tls_protocol string,
    tls_cipher string
"""

DISTRIBUTION_METADATA = """
    metadata_version string, name string, version string,
    summary string, description string, description_content_type string,
    author string, author_email string, maintainer string, maintainer_email string,
    license string, keywords string, classifiers array<string>, platform string,
    home_page string, download_url string, requires_python string,
    requires array<string>, provides array<string>, obsoletes array<string>,
    requires_dist array<string>, provides_dist array<string>, obsoletes_dist array<string>,
    requires_external array<string>, project_urls array<string>,
    uploaded_via string, upload_time timestamp, filename string, size bigint, path string,
    python_version string, packagetype string, comment_text string, has_signature boolean,
    md5_digest string, sha256_digest string, blake2_256_digest string,
    license_expression string, license_files array<string>
"""

WEB_REQUESTS = """
    log_id bigint, requested_at timestamp, visitor_id bigint, http_method string, route string,
    page_url string, package_name string, time_range string, show_percentage string,
    hx_trigger string, request_id string
"""

JOB_RUNS = "run_id bigint, job string, entity string, start_date string, end_date string, started_at timestamp"

BUCKET_OBJECTS = "object_path string, size_bytes bigint, modified_at timestamp"

DAILY_DOWNLOADS = "download_date date, project string, downloads bigint"

_LATEST_RELEASE = """
    package_name string, latest_package_version string, package_summary string,
    package_home_page string, package_download_url string, package_uploaded_at timestamp
"""

PACKAGES = f"{_LATEST_RELEASE}, first_package_uploaded_at timestamp"

WEEKLY_DOWNLOADS = "package_name string, package_downloaded_week date, downloads bigint"

_RUNNING_TOTALS = (
    f"{WEEKLY_DOWNLOADS}, cumulative_downloads bigint, first_distribution_week date"
)

WEEKLY_METRICS = f"{_RUNNING_TOTALS}, weeks_since_first_distribution bigint"

SERVING_PACKAGES = f"{_LATEST_RELEASE}, synced_at timestamp"

SERVING_METRICS = f"{WEEKLY_METRICS}, synced_at timestamp"

PUBLISHED_FILE = (
    f"{_RUNNING_TOTALS}, weeks_since_first_distribution int, published_at timestamp_ntz"
)

PUBLISHED_METRICS = f"{PUBLISHED_FILE}, week date"

MANIFEST = "week string, url string"


@cache
def column_types(schema: str) -> tuple[tuple[str, str], ...]:
    """Parse a DDL schema into (name, type) pairs in the format of `DataFrame.dtypes`."""
    return tuple(
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )
