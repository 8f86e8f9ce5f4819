"""DuckDB SQL for the expected results of the download reports."""

from downbeat.plans.snapshot_sql import DOWNLOADS, METRICS, PACKAGES, SERIES

RANKED_SERIES = f"""
select *, (row_number() over (partition by week order by downloads desc, package_name))::int as rank,
    downloads / sum(downloads) over (partition by week) as share,
    week = min(week) over (partition by package_name) as debut
from ({SERIES})
"""

WEEKLY_LEADERBOARD = f"""
with ranked as ({RANKED_SERIES})
select now.week, now.rank, now.package_name, now.downloads, now.share, earlier.rank as previous_rank
from ranked now left join ranked earlier on earlier.package_name = now.package_name and earlier.week = now.week - 7
where now.rank <= 20 and now.week < '2025-06-16'
"""

TRENDING_PACKAGES = f"""
with periods as (
    select package_name, count(*) filter (week between '2025-03-17' and '2025-06-09') as recent_downloads,
        count(*) filter (week between '2024-12-16' and '2025-03-10') as previous_downloads
    from ({DOWNLOADS})
    group by all
)
select *, recent_downloads / previous_downloads as growth_ratio,
    growth_ratio / (select nullif(sum(recent_downloads) / sum(previous_downloads), 0) from periods) as relative_growth,
    rank() over (order by recent_downloads / previous_downloads desc) as rank
from periods
where previous_downloads >= 10
"""

PACKAGE_RANGE_TOTALS = f"""
select package_name, latest_package_version,
    count(*) filter (week >= '2025-05-12') as downloads_1month,
    count(*) filter (week >= '2025-03-17') as downloads_3months,
    count(*) filter (week >= '2024-12-16') as downloads_6months,
    count(*) filter (week >= '2024-06-17') as downloads_1year,
    count(*) filter (week >= '2023-06-12') as downloads_2years,
    count(*) filter (week >= '2020-06-15') as downloads_5years,
    count(*) filter (week >= '2015-12-28') as downloads_all_time
from ({PACKAGES}) left join (select * from ({DOWNLOADS}) where week < '2025-06-16') using (package_name)
group by all
"""

INDEX_WEEKLY_TOTALS = f"""
select week, sum(downloads)::bigint as downloads,
    (sum(sum(downloads)) over (order by week))::bigint as cumulative_downloads,
    count(*) as active_packages, count(*) filter (debut) as new_packages,
    sum(downloads) filter (rank <= 10) / sum(downloads) as top_ten_share
from ({RANKED_SERIES})
group by week
"""

GAP_FREE_SERIES = f"""
with series as ({SERIES}),
grid as (
    select package_name, unnest(generate_series(min(week), date '2025-06-09', interval 7 days))::date as week
    from series
    group by package_name
)
select package_name, week, coalesce(downloads, 0) as downloads from grid left join series using (package_name, week)
"""

SMOOTHED_WEEKLY_SERIES = f"""
select *, avg(downloads) over (timeline rows 3 preceding) as average_4_weeks,
    downloads - lag(downloads) over timeline as weekly_change,
    downloads / nullif(lag(downloads, 52) over timeline, 0) as year_ratio
from ({GAP_FREE_SERIES})
window timeline as (partition by package_name order by week)
"""

DOWNLOAD_SPIKES = f"""
select *, median(downloads::double) over earlier as baseline, downloads / nullif(baseline, 0) as ratio
from ({GAP_FREE_SERIES})
window earlier as (partition by package_name order by week rows between 8 preceding and 1 preceding)
qualify count(*) over earlier = 8 and downloads >= 10 and downloads >= 5 * baseline
"""

RELEASE_COHORT_CURVES = f"""
with metrics as ({METRICS}),
grid as (
    select package_name, year(first_distribution_week)::int as cohort_year,
        unnest(generate_series(1, (date '2025-06-16' - first_distribution_week) // 7)) as weeks_since_first_distribution
    from (select distinct package_name, first_distribution_week from metrics)
),
curves as (
    select cohort_year, weeks_since_first_distribution::int as age, downloads,
        coalesce(sum(downloads) over (partition by package_name order by age), 0)::double as total
    from grid left join metrics using (package_name, weeks_since_first_distribution)
)
select cohort_year, age, count(*) as packages, count(downloads) as active_packages,
    avg(total) as mean_cumulative, median(total) as median_cumulative
from curves
group by all
"""

DATED_FILES = """
select lower(name) as package_name, version, upload_time
from distribution_metadata
where name is not null and version is not null and upload_time is not null
"""

PACKAGE_HISTORY = f"""
with changes as (
    select *
    from (select package_name, upload_time as valid_from, max(version) as version from ({DATED_FILES}) group by all)
    qualify version is distinct from lag(version) over (partition by package_name order by valid_from)
)
select package_name, valid_from,
    lead(valid_from) over (partition by package_name order by valid_from) as valid_to, version
from changes
"""

VERSION_ADOPTION = f"""
select *, downloads / sum(downloads) over (partition by package_name, week) as share,
    (week - min(week) over (partition by package_name, version)) // 7 + 1 as weeks_since_first_seen
from (select package_name, week, file.version as version, count(*) as downloads from ({DOWNLOADS}) group by all)
"""

RELEASES = f"select package_name, version, min(upload_time) as released_at from ({DATED_FILES}) group by all"

LATEST_VERSION_SHARE = f"""
with releases as (select package_name, released_at, max(version) as current from ({RELEASES}) group by all)
select fetched.package_name, week, count(*) as downloads, count(*) filter (file.version = current) as latest_downloads,
    latest_downloads / downloads as latest_share
from ({DOWNLOADS}) fetched
asof join releases on fetched.package_name = releases.package_name and timestamp >= released_at
group by 1, 2
"""

RELEASE_UPLIFT = f"""
select releases.package_name, version, released_at, count(*) filter (timestamp < released_at) as downloads_before,
    count(*) filter (timestamp >= released_at) as downloads_after,
    downloads_after / nullif(downloads_before, 0) as uplift
from ({RELEASES}) releases
left join file_downloads on project = package_name
    and timestamp >= released_at - interval 14 days and timestamp < released_at + interval 14 days
group by 1, 2, 3
"""

PYTHON_VERSION_SHARE = rf"""
with parsed as (
    select package_name, month, regexp_extract(details.python, '^([0-9]+)\.([0-9]+)', ['major', 'minor']) as python
    from ({DOWNLOADS})
),
counts as (
    select package_name, month, python.major::int as python_major, python.minor::int as python_minor,
        count(*) as downloads
    from parsed
    where length(python.major) between 1 and 3 and length(python.minor) between 1 and 3
    group by all
)
select *, downloads / sum(downloads) over period as share,
    sum(downloads) over (period order by python_major, python_minor) / sum(downloads) over period as share_up_to
from counts
window period as (partition by package_name, month)
"""

DOWNLOAD_BREAKDOWN = f"""
with labelled as (
    select month, coalesce(country_code, 'unknown') as country,
        coalesce(details.installer.name, 'unknown') as installer,
        coalesce(details.system.name, 'unknown') as system_name, package_name
    from ({DOWNLOADS})
)
select month, country, installer, system_name, count(*) as downloads, count(distinct package_name) as packages
from labelled
group by month, cube (country, installer, system_name)
"""

ORGANIC_WEEKLY_DOWNLOADS = f"""
with classed as (
    select *, case when details.installer.name = 'mirrorbot' then 'mirror' when details.ci then 'ci' end as class
    from ({DOWNLOADS})
)
select package_name, week, count(*) as downloads, count(*) filter (class = 'mirror') as mirror_downloads,
    count(*) filter (class = 'ci') as ci_downloads, count(*) filter (class is null) as organic_downloads,
    organic_downloads / downloads as organic_share
from classed
group by 1, 2
"""

BANDWIDTH_BY_PACKAGE = f"""
with sizes as (
    select '/packages/' || path as url, max(size) as size from distribution_metadata where size > 0 group by all
)
select package_name, month, count(*) as downloads, count(*) - count(size) as unsized_downloads,
    coalesce(sum(size), 0)::bigint as total_bytes
from ({DOWNLOADS}) left join sizes using (url)
group by all
"""
