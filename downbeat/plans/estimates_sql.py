"""DuckDB reference SQL for the growth trend fit, the only estimate with an exact result."""

from downbeat.plans.snapshot_sql import SERIES

FIT_GROWTH_TRENDS = f"""
with series as (select *, (week - date '2024-06-17') // 7 as t from ({SERIES})),
grid as (select package_name, unnest(range(52)) as t from (select distinct package_name from series)),
points as (select *, ln(1 + coalesce(downloads, 0)) as y from grid left join series using (package_name, t))
select package_name, count(downloads) as active_weeks, exp(regr_slope(y, t)) as weekly_growth_factor,
    exp(regr_intercept(y, t) + 51 * regr_slope(y, t)) as fitted_level
from points
group by package_name
having active_weeks >= 8
"""
