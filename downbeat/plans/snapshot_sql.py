"""DuckDB SQL for the snapshot models, used as building blocks for the reference queries.

All SQL in this package expects the raw tables as views of the same name and a UTC session time zone.
It favours clarity and correctness over performance.
"""

WEEKLY = """
select project as package_name, date_trunc('week', timestamp)::date as package_downloaded_week, count(*) as downloads
from file_downloads
where timestamp is not null
group by all
"""

DOWNLOADS = """
select *, project as package_name,
    date_trunc('week', timestamp)::date as week, date_trunc('month', timestamp)::date as month
from file_downloads
where project is not null and timestamp is not null
"""

SERIES = (
    f"select package_name, week, count(*) as downloads from ({DOWNLOADS}) group by all"
)

TOTALS = f"select package_name, count(*) as downloads from ({DOWNLOADS}) group by all"


def list_sort_key_sql(list_column: str) -> str:
    """Return a SQL sort key for a list of strings that orders null elements first, as Spark does."""
    return f"list_transform({list_column}, lambda entry: coalesce('+' || entry, ''))"


def last_file_per_version_sql(*tie_breakers: str) -> str:
    """Return SQL for the most recently uploaded file of each package version."""
    sort_keys = (
        "upload_time",
        "filename",
        "summary",
        "home_page",
        "download_url",
        *tie_breakers,
    )
    return f"""
    select * replace (lower(name) as name)
    from distribution_metadata
    qualify row_number() over (partition by lower(name), version order by {" desc, ".join(sort_keys)} desc) = 1
    """


def latest_file_per_package_sql(*tie_breakers: str) -> str:
    """Return SQL for the latest file of each package's latest release, with the package's `first_time`."""
    return f"""
    select *,
        case when bool_and(upload_time is not null) over package then min(upload_time) over package end as first_time
    from ({last_file_per_version_sql(*tie_breakers)})
    where name is not null
    window package as (partition by name)
    qualify row_number() over (partition by name order by upload_time desc, version desc) = 1
    """


PACKAGES = f"""
select name as package_name, version as latest_package_version, summary as package_summary,
    home_page as package_home_page, download_url as package_download_url,
    date_trunc('second', upload_time) as package_uploaded_at,
    date_trunc('second', first_time) as first_package_uploaded_at
from ({latest_file_per_package_sql()})
"""

METRICS = f"""
with weekly as (select *, min(package_downloaded_week) over () as history_start from ({WEEKLY}))
select package_name, package_downloaded_week, downloads,
    (sum(downloads) over (package order by package_downloaded_week))::bigint as cumulative_downloads,
    case when first_package_uploaded_at is not null then least(
        greatest(date_trunc('week', first_package_uploaded_at)::date, history_start),
        min(package_downloaded_week) over package
    ) end as first_distribution_week,
    (package_downloaded_week - first_distribution_week) // 7 + 1 as weeks_since_first_distribution
from weekly join ({PACKAGES}) using (package_name)
window package as (partition by package_name)
"""

SERVABLE_PACKAGES = f"""
select * exclude (first_package_uploaded_at)
from ({PACKAGES})
where latest_package_version is not null and package_uploaded_at > timestamptz '1900-01-01'
"""

SERVABLE_METRICS = (
    f"select * from ({METRICS}) where first_distribution_week is not null"
)


def with_table_filter(sql: str, table: str, condition: str) -> str:
    """Rewrite `sql` to read only the rows of `table` that match `condition`."""
    return sql.replace(
        f"from {table}", f"from (select * from {table} where {condition})"
    )
