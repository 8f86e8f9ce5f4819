"""Version and package tables built from staged uploads.

"Latest" always means most recently uploaded, not the highest version number, so a backport can be the
latest release. Rows are selected by taking the maximum of a struct, in which nulls sort lowest. The maximum is
partially aggregated per input partition, so even a package with a third of all uploads causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import FIRST_UPLOADED_AT, NAME, UPLOADED_AT, VERSION
from downbeat.functions.dates import whole_seconds

FILENAME = "package_filename"
RELEASE_DETAILS = ("package_summary", "package_home_page", "package_download_url")
# Sort order for selecting a version's representative file. The details are only tie-breakers, for determinism.
FILE_PRECEDENCE = (UPLOADED_AT, FILENAME, *RELEASE_DETAILS)


def get_latest_file_per_version(uploads: DataFrame) -> DataFrame:
    """Return the full row of each version's latest file. Rows with a null name or version are included.

    The remaining columns break ties between conflicting rows for the same file.
    """
    sort_columns = dict.fromkeys(
        (*FILE_PRECEDENCE, *uploads.drop(NAME, VERSION).columns)
    )
    newest_first = Window.partitionBy(NAME, VERSION).orderBy(
        *map(F.desc_nulls_last, sort_columns)
    )
    return (
        uploads.withColumn("_position", F.row_number().over(newest_first))
        .filter("_position = 1")
        .drop("_position")
    )


def version_details(uploads: DataFrame) -> DataFrame:
    """Aggregate uploads to one row per version for the package table. Also supports streaming DataFrames."""
    return (
        uploads.filter(F.col(NAME).isNotNull())
        .groupBy(NAME, VERSION)
        # Aggregate the timestamp separately, so the detail columns can be pruned when a query does not use them.
        .agg(
            F.max(UPLOADED_AT).alias(UPLOADED_AT),
            F.max(F.struct(*FILE_PRECEDENCE)).alias("last_file"),
        )
        .select(
            NAME,
            VERSION,
            UPLOADED_AT,
            *(f"last_file.{column}" for column in RELEASE_DETAILS),
        )
    )


def summarize_versions(versions: DataFrame) -> DataFrame:
    """Aggregate `version_details` to one row per package, with its latest release and first upload time.

    A version takes the timestamp of its latest file, so adding a file to the oldest version moves the first
    upload time forward. If any version has a null timestamp, the first upload time is null.
    """
    aggregated = versions.groupBy(NAME).agg(
        F.max(F.struct(UPLOADED_AT, VERSION, *RELEASE_DETAILS)).alias("latest"),
        F.when(F.bool_and(F.col(UPLOADED_AT).isNotNull()), F.min(UPLOADED_AT)).alias(
            "first"
        ),
    )
    return aggregated.select(
        NAME,
        F.col(f"latest.{VERSION}").alias("latest_package_version"),
        *(f"latest.{column}" for column in RELEASE_DETAILS),
        whole_seconds(f"latest.{UPLOADED_AT}").alias(UPLOADED_AT),
        whole_seconds("first").alias(FIRST_UPLOADED_AT),
    )


def build_package_dimension(uploads: DataFrame) -> DataFrame:
    """Build the package table from staged uploads."""
    return summarize_versions(version_details(uploads))


def get_latest_file_value(uploads: DataFrame, column: str) -> DataFrame:
    """Return `column` from each package's latest file, the same file that the package table uses."""
    sort_key = F.struct(
        *dict.fromkeys((UPLOADED_AT, VERSION, *FILE_PRECEDENCE, column))
    )
    return (
        uploads.filter(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(F.max(sort_key)[column].alias(column))
    )


def package_names(uploads: DataFrame) -> DataFrame:
    """Return the distinct names in the package table, without the cost of selecting their latest releases."""
    return uploads.select(NAME).filter(F.col(NAME).isNotNull()).distinct()


def filter_known_packages(df: DataFrame, packages: DataFrame) -> DataFrame:
    """Keep the rows whose package name has an exact match in `packages`."""
    return df.join(packages, NAME, "left_semi")


def filter_unknown_packages(df: DataFrame, packages: DataFrame) -> DataFrame:
    """Keep the rows whose package name has no match in `packages`."""
    return df.join(packages, NAME, "left_anti")
