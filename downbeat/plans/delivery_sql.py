"""DuckDB reference SQL for the delivery queries."""

from downbeat.plans.snapshot_sql import (
    METRICS,
    PACKAGES,
    SERVABLE_METRICS,
    SERVABLE_PACKAGES,
    WEEKLY,
)

SERVING_VIOLATIONS = f"""
select 'packages' as table_name, package_name, null::date as week,
    if(latest_package_version is null, ['latest_package_version'], [])
        || if(package_uploaded_at is null, ['package_uploaded_at'], []) as missing_columns
from ({PACKAGES})
where missing_columns != []
union all
select 'weekly_metrics', package_name, package_downloaded_week,
    ['first_distribution_week', 'weeks_since_first_distribution']
from ({METRICS})
where first_distribution_week is null
"""

SYNC_SERVING_STORE = f"""
with served as (select *, timestamptz '2025-06-18 12:00:00' as package_synced_at from ({SERVABLE_PACKAGES})),
metrics as (
    select *, timestamptz '2025-06-18 12:30:00' as synced_at
    from ({SERVABLE_METRICS})
    where package_downloaded_week between '2015-12-28' and '2025-06-09'
)
select package_name, latest_package_version, package_synced_at, count(downloads) as served_weeks,
    coalesce(sum(downloads), 0)::bigint as served_downloads, max(synced_at) as metrics_synced_at
from served full join metrics using (package_name)
group by all
"""

SYNC_PACKAGES_LIMITED = f"""
with source as ({SERVABLE_PACKAGES}), first_run as (select * from source order by package_name limit 10)
select package_name, package_uploaded_at,
    case
        when package_name in (select package_name from first_run) then 'first_run'
        when package_uploaded_at > (select max(package_uploaded_at) from first_run) then 'second_run'
        else 'skipped'
    end as outcome
from source
"""

REPAIR_SERVED_PACKAGES = f"""
with trial as (select package_name from ({SERVABLE_PACKAGES}) order by package_name limit 10)
select * exclude (first_package_uploaded_at),
    if(package_name in (from trial), '2025-06-17 08:00:00', '2025-06-18 12:00:00')::timestamptz as synced_at
from ({PACKAGES})
where latest_package_version is not null and package_uploaded_at is not null
"""

SYNC_METRICS_LIMITED = f"""
with source as (
    select *, package_downloaded_week between '2024-11-18' and '2024-12-02' as in_trial
    from ({SERVABLE_METRICS})
    where package_downloaded_week between '2024-09-30' and '2024-12-30'
),
trial as (select * from source where in_trial order by package_downloaded_week, package_name limit 8)
select * exclude (in_trial), timestamptz '2025-06-17 08:00:00' as synced_at from source where not in_trial
union all
select * exclude (in_trial), timestamptz '2025-06-18 12:00:00' from trial
"""

EXPORT_SERVING_DATABASE = f"""
select package_name, latest_package_version, package_summary, package_home_page, package_download_url,
    strftime(package_uploaded_at, '%Y-%m-%dT%H:%M:%SZ') as package_uploaded_at, '2025-06-18T12:00:00Z' as synced_at,
    count(downloads) as metric_rows, coalesce(sum(downloads), 0)::bigint as total_downloads,
    max(package_downloaded_week)::varchar as last_week
from ({PACKAGES}) packages left join ({SERVABLE_METRICS}) using (package_name)
where latest_package_version is not null and packages.package_uploaded_at is not null
group by all
"""

PUBLISH_WEEKLY_DATASET = f"""
select * replace (weeks_since_first_distribution::int as weeks_since_first_distribution),
    if(package_downloaded_week < '2025-05-19', '2025-06-17 08:00:00', '2025-06-18 12:00:00')::timestamp as published_at,
    package_downloaded_week as week
from ({METRICS})
where package_downloaded_week between '2016-01-01' and '2025-06-11'
"""

IMPORT_PUBLIC_DATASET = f"""
select * exclude (week), if(week <= '2025-05-26', 1, 1 + (min(week) over () <= '2025-05-26')::int) as import_number
from ({PUBLISH_WEEKLY_DATASET})
"""

REBUILD_MANIFEST = r"""
select distinct regexp_extract(object_path, 'week=([0-9-]+)', 1) as week,
    replace(replace(object_path, 'store://open-data', 'https://data.example'), '=', '%3D') as url
from bucket_objects
where regexp_full_match(object_path, 'store://open-data/weekly-downloads/[^/]+/[^/]*\.parquet')
"""

WEEKLY_REFRESH = f"""
with metrics as (select *, true as known from ({METRICS}))
select package_downloaded_week as week, sum(downloads)::bigint as loaded_downloads,
    sum(if(first_distribution_week is not null, downloads, 0))::bigint as served_downloads,
    sum(if(known and package_downloaded_week >= '2025-03-05', downloads, 0))::bigint as published_downloads,
    count(*) filter (known and first_distribution_week is null) as rejected_rows,
    published_downloads > 0 as in_manifest
from ({WEEKLY}) left join metrics using (package_name, package_downloaded_week, downloads)
where package_downloaded_week between '2025-03-03' and '2025-06-09'
group by package_downloaded_week
"""
