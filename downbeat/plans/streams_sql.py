"""DuckDB batch SQL for the expected output of each streaming job after it has processed all input."""

from downbeat.plans.site_sql import CHART_REQUESTS, REQUEST_LOG
from downbeat.plans.snapshot_sql import (
    DOWNLOADS,
    METRICS,
    PACKAGES,
    SERIES,
    WEEKLY,
    with_table_filter,
)

INGEST_DOWNLOAD_LOG = """
select timestamp::date as download_date, count(*) as downloads, count(distinct project) as packages,
    count(*) filter (details.ci) as ci_downloads,
    min(timestamp) as first_download_at, max(timestamp) as last_download_at
from file_downloads
group by all
"""

STREAM_WEEKLY_DOWNLOADS = f"""
select *
from ({WEEKLY})
where package_downloaded_week + interval '7 days 3 hours' <= (select max(timestamp) from file_downloads)
"""

# A log that is read in one batch has no late rows.
STREAM_ON_TIME_WEEKS = with_table_filter(
    STREAM_WEEKLY_DOWNLOADS, "file_downloads", "timestamp <= '2025-06-18 12:05:00'"
)

STREAM_WEEKLY_METRICS = METRICS

STREAM_PACKAGE_DIMENSION = PACKAGES

STREAM_ROLLING_DOWNLOADS = f"""
select package_name, window_start, window_start + 28 as window_end, count(*) as downloads,
    max(timestamp) as last_download_at
from (select *, week - unnest([0, 7, 14, 21]) as window_start from ({DOWNLOADS}))
group by all
"""

STREAM_DOWNLOAD_MILESTONES = f"""
with totals as (
    select *, (sum(downloads) over timeline)::bigint as total, min(week) over timeline as first_week
    from ({SERIES})
    window timeline as (partition by package_name order by week)
)
select package_name, milestone, min(week) as reached_week, min(total) as cumulative_downloads,
    min(week - first_week) // 7 + 1 as weeks_taken
from (select *, (10 ** unnest(range(1, 19)))::bigint as milestone from totals)
where total >= milestone
group by all
"""

STREAM_RELEASE_DOWNLOADS = """
select path, upload_time as uploaded_at, count(*) as downloads, min(timestamp) as first_download_at
from (select distinct path, upload_time from distribution_metadata)
join file_downloads on url = '/packages/' || path
where timestamp >= upload_time and timestamp < upload_time + interval 72 hours
group by all
"""

STREAM_SOURCE_GAPS = """
with times (source_name, moment) as (
    select 'file_downloads', timestamp from file_downloads
    union
    select 'distribution_metadata', upload_time from distribution_metadata
)
select source_name, lag(moment) over (partition by source_name order by moment) as gap_start, moment as gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 as gap_seconds
from times
qualify gap_end > gap_start + interval 3 hours
"""

STREAM_USAGE_COUNTS = f"""
select requested_at::date as day, package, count(*) as events, count(distinct log_id) as requests,
    count(distinct log_id) filter (show_percentage) as percentage_requests
from (select *, unnest(names) as package from ({CHART_REQUESTS}) where route = '/packages-graph')
group by all
"""

STREAM_VISIT_SESSIONS = f"""
with marked as (
    select *, coalesce(requested_at > lag(requested_at) over timeline + interval 30 minutes, true) as starts_visit
    from ({REQUEST_LOG})
    where visitor_id is not null
    window timeline as (partition by visitor_id order by requested_at)
),
numbered as (select *, sum(starts_visit::int) over (partition by visitor_id order by requested_at) as visit from marked)
select visitor_id, min(requested_at) as started_at, max(requested_at) as ended_at, count(*) as requests,
    count(*) filter (route = '/package-search-results') as searches,
    count(*) filter (route = '/package-list' and http_method = 'POST') as add_attempts,
    count(*) filter (route in ('/packages-graph', '/embed')) as charts
from numbered
group by visitor_id, visit
"""
