"""DuckDB reference SQL for the job run audits."""

from downbeat.plans.snapshot_sql import WEEKLY

VALIDATE_JOB_RUNS = """
with parsed as (
    select *, date_trunc('week', started_at)::date as this_week,
        list_transform([start_date, end_date], lambda typed: case
            when typed is null and job = 'load' then date_trunc('week', started_at)::date - 7
            when regexp_full_match(typed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and typed >= '0001' then try_cast(typed as date)
        end) as days
    from job_runs
),
weeks as (
    select *, date_trunc('week', days[1] + if(job = 'publish', 6, 0))::date as first_week,
        date_trunc('week', days[2])::date as last_week, job = 'sync' and entity = 'packages' as dateless
    from parsed
),
checked as (
    select *, case
        when job not in ('load', 'sync', 'publish') then 'bad_job'
        when job = 'sync' and coalesce(entity, '') not in ('packages', 'downloads', 'all') then 'bad_entity'
        when dateless then 'ok'
        when days[1] is null or days[2] is null then 'bad_date'
        when if(job = 'load', last_week < first_week, days[2] < days[1]) then 'reversed'
        when job = 'load' and last_week > this_week then 'future'
        else 'ok'
    end as status, status = 'ok' and not dateless and first_week <= last_week as covers
    from weeks
)
select run_id, job, status, if(covers, first_week, null) as first_week, if(covers, last_week, null) as last_week
from checked
"""

RUN_WEEKS = f"""
with weeks as (
    select run_id, unnest(generate_series(first_week, last_week, interval 7 days))::date as week, job, started_at
    from ({VALIDATE_JOB_RUNS}) join job_runs using (run_id, job)
)
select *, started_at < week + 7 as unfinished,
    row_number() over (partition by job, week order by started_at desc, run_id desc) = 1 as is_last
from weeks
"""

EXPAND_RUN_WEEKS = f"select * exclude (started_at) from ({RUN_WEEKS})"

LAST_LOADS = (
    f"select run_id, week, started_at from ({RUN_WEEKS}) where job = 'load' and is_last"
)

REPLAY_LOAD_RUNS = f"""
select project as package_name, week as package_downloaded_week, count(*) as downloads, run_id
from file_downloads join ({LAST_LOADS}) on week = date_trunc('week', timestamp)::date and timestamp < started_at
group by all
"""

FIND_STALE_WEEKS = f"""
with sides as (
    select package_name, package_downloaded_week as week, downloads as kept, 0 as actual from ({REPLAY_LOAD_RUNS})
    union all
    select package_name, package_downloaded_week, 0, downloads from ({WEEKLY})
),
compared as (select package_name, week, sum(kept) as kept, sum(actual) as actual from sides group by all)
select week, sum(kept)::bigint as stored_downloads, sum(actual)::bigint as actual_downloads,
    count(*) filter (kept != actual) as packages_differing,
    if(week in (select week from ({LAST_LOADS})), 'partial', 'never_loaded') as reason
from compared
where week < '2025-06-16'
group by week
having packages_differing > 0
"""

PLAN_BACKFILLS = f"""
with stale as (
    select *, if(week - lag(week) over (order by week) = 7, null, week) as opening from ({FIND_STALE_WEEKS})
)
select start_date, max(week) as end_date, count(*) as weeks,
    sum(actual_downloads - stored_downloads)::bigint as missing_downloads,
    sum(actual_downloads)::bigint as downloads_to_read
from (select *, max(opening) over (order by week) as start_date from stale)
group by start_date
"""

AUDIT_PUBLISHED_WEEKS = rf"""
select week, started_at as last_loaded_at, count(object_path) as files,
    coalesce(sum(size_bytes), 0)::bigint as total_bytes, min(modified_at) as oldest_file_at,
    case when files = 0 then 'missing' when oldest_file_at < started_at then 'stale' else 'ok' end as status
from ({LAST_LOADS})
left join bucket_objects on week::varchar
    = regexp_extract(object_path, '^store://open-data/weekly-downloads/week=([^/]+)/[^/]*\.parquet$', 1)
group by week, started_at
"""
