"""DuckDB SQL for the expected results of the warehouse queries."""

import re

from downbeat.plans.snapshot_sql import (
    DOWNLOADS,
    METRICS,
    PACKAGES,
    WEEKLY,
    list_sort_key_sql,
    last_file_per_version_sql,
    with_table_filter,
)
from downbeat.sources.schemas import DISTRIBUTION_METADATA

_EVERY_UPLOAD_COLUMN = [
    list_sort_key_sql(column) if dtype == "array" else column
    for column, dtype in re.findall(r"(\w+) (\w+)", DISTRIBUTION_METADATA)
    if column != "name"
]

STAGE_DOWNLOADS = """
select timestamp as package_downloaded_at, country_code as package_download_country_code,
    url as package_download_url_path, project as package_name, file as package_download_file_details,
    details as package_download_details, tls_protocol as package_download_tls_protocol,
    tls_cipher as package_download_tls_cipher
from file_downloads
"""

STAGE_DISTRIBUTIONS = rf"""
select columns('(.*)') as 'package_\1'
from (
    select * rename (upload_time as uploaded_at, size as size_bytes, packagetype as package_type)
    from ({last_file_per_version_sql(*_EVERY_UPLOAD_COLUMN)})
)
"""

WEEKLY_DOWNLOADS = WEEKLY

LOAD_WEEKLY_DOWNLOADS = f"select * from ({WEEKLY}) where package_downloaded_week between '2015-11-30' and '2025-06-09'"

ADD_WEEKLY_COLUMN = """
select project as package_name, date_trunc('week', timestamp)::date as package_downloaded_week, count(*) as downloads,
    case when package_downloaded_week >= '2025-01-06' then count(*) filter (details.ci) end as ci_downloads
from file_downloads
where timestamp is not null
group by 1, 2
"""

BUILD_PACKAGE_DIMENSION = PACKAGES

BUILD_WEEKLY_METRICS = METRICS

BUILD_DEV_METRICS = with_table_filter(
    METRICS,
    "file_downloads",
    "project in ('velmoro', 'tarnwick', 'oskelo', 'brindlo-frame', 'zephrik', 'kaldumi', 'morvexa', 'pellith')",
)

RUN_DATA_TESTS = f"""
with packages as ({PACKAGES}), counts as ({WEEKLY}), metrics as ({METRICS}),
outcomes (model, test_name, rows_checked, failures) as (
    select 'packages', 'not_null', count(*), count(*) - count(package_name) from packages
    union all
    select 'packages', 'unique', count(*),
        (select count(*) from (select 1 from packages group by package_name having count(package_name) > 1))
    from packages
    union all
    select 'weekly_downloads', 'not_null', count(*), count(*) - count(package_name) from counts
    union all
    select 'weekly_downloads', 'unique_key', count(*),
        (select count(*) from (select 1 from counts group by package_name, package_downloaded_week
            having count(*) > 1))
    from counts
    union all
    select 'weekly_metrics', 'unique_key', count(*),
        (select count(*) from (select 1 from metrics group by package_name, package_downloaded_week
            having count(*) > 1))
    from metrics
    union all
    select 'weekly_metrics', 'positive_age', count(*), count(*) filter (weeks_since_first_distribution <= 0)
    from metrics
)
select *, if(failures = 0, 'pass', 'fail') as status from outcomes
"""

CHECK_SOURCE_FRESHNESS = """
with times (source_name, moment) as (
    select 'file_downloads', timestamp from file_downloads
    union all
    select 'distribution_metadata', upload_time from distribution_metadata
),
checks as (
    select source_name,
        unnest(['2025-06-18 12:00:00', '2025-06-18 14:30:00', '2025-06-21']::timestamptz[]) as checked_at
    from (values ('file_downloads'), ('distribution_metadata')) sources (source_name)
),
newest as (
    select checks.source_name, checked_at, max(moment) as newest_at
    from checks left join times on times.source_name = checks.source_name and moment >= checked_at::date - 1
    group by all
)
select *, (epoch_us(checked_at) - epoch_us(newest_at)) / 1e6 as age_seconds,
    if(age_seconds <= 3 * 3600, 'pass', 'error') as status
from newest
"""

VALIDATE_SOURCES = """
with outcomes (source_name, column_name, rule, rows_checked, failures) as (
    select 'file_downloads', unnest(['timestamp', 'project']), 'not_null', count(*),
        unnest([count(*) - count(timestamp), count(*) - count(project)])
    from file_downloads
    union all
    select 'distribution_metadata', unnest(['name', 'version', 'upload_time', 'size']), 'not_null', count(*),
        count(*) - unnest([count(name), count(version), count(upload_time), count(size)])
    from distribution_metadata
    union all
    select 'distribution_metadata', 'size', 'positive', count(*), count(*) filter (size <= 0) from distribution_metadata
)
select *, failures = 0 as passed from outcomes
"""

DUPLICATE_UPLOADS = """
select filename, sum(copies)::bigint as copies, count(*) as distinct_rows,
    min(upload_time) as first_uploaded_at, max(upload_time) as last_uploaded_at
from (select *, count(*) as copies from distribution_metadata where filename is not null group by all)
group by filename
having sum(copies) > 1
"""

UNMATCHED_DOWNLOADS = f"""
with names as (select distinct lower(name) as name from distribution_metadata where name is not null)
select package_name, count(*) as downloads, min(week) as first_week, max(week) as last_week,
    (
        select min(name) from names
        where regexp_replace(trim(name, ' '), '[-_.]+', '-', 'g')
            = regexp_replace(lower(trim(package_name, ' ')), '[-_.]+', '-', 'g')
    ) as likely_package
from ({DOWNLOADS})
where package_name not in (from names)
group by package_name
"""

DOWNLOADS_BEFORE_RELEASE = f"""
with earliest as (
    select lower(name) as package_name, date_trunc('second', min(upload_time)) as earliest_file_at
    from distribution_metadata
    group by all
)
select package_name, first_package_uploaded_at, earliest_file_at, min(timestamp) as first_download_at,
    count(*) as early_downloads, count(*) filter (timestamp < earliest_file_at) as impossible_downloads
from ({DOWNLOADS}) join ({PACKAGES}) using (package_name) join earliest using (package_name)
where timestamp < first_package_uploaded_at
group by all
"""
