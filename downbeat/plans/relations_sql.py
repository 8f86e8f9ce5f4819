"""DuckDB reference SQL for the package relationship queries."""

from downbeat.plans.site_sql import CHART_REQUESTS
from downbeat.plans.snapshot_sql import (
    DOWNLOADS,
    SERIES,
    TOTALS,
    list_sort_key_sql,
    latest_file_per_package_sql,
)

SELECTED_NAMES = (
    f"select *, unnest(list_distinct(names)) as package from ({CHART_REQUESTS})"
)

MOST_REQUESTED_PACKAGES = f"""
with demand as (
    select date_trunc('month', requested_at)::date as month, package,
        count(distinct visitor_id) as visitors, count(distinct log_id) as requests
    from ({SELECTED_NAMES})
    where route = '/packages-graph'
    group by all
),
fetched as (select month, package_name as package, count(*) as downloads from ({DOWNLOADS}) group by all)
select month, (row_number() over (partition by month order by visitors desc, requests desc, package))::int as rank,
    package, visitors, requests, coalesce(downloads, 0) as downloads
from demand left join fetched using (month, package)
qualify rank <= 20
"""

COMPARED_TOGETHER = f"""
with selected as (select *, count(*) over (partition by package) as selections from ({SELECTED_NAMES}))
select a.package as package_a, b.package as package_b, count(*) as requests, count(distinct a.visitor_id) as visitors,
    requests / (a.selections + b.selections - requests) as overlap
from selected a join selected b on a.log_id = b.log_id and a.package < b.package
group by a.package, b.package, a.selections, b.selections
"""

PACKAGE_OVERTAKES = f"""
with weekly as (
    select package_a, package_b, week, sum(if(package_name = package_a, downloads, 0)) as a,
        sum(if(package_name = package_b, downloads, 0)) as b
    from (select *, unnest([package_a, package_b]) as package_name from ({COMPARED_TOGETHER}) where visitors >= 2)
    join ({SERIES}) using (package_name)
    where week < '2025-06-16'
    group by all
),
totals as (
    select *, sum(a) over race as total_a, sum(b) over race as total_b
    from weekly
    window race as (partition by package_a, package_b order by week)
)
select if(total_a > total_b, package_a, package_b) as leader, if(total_a > total_b, package_b, package_a) as overtaken,
    week, greatest(total_a, total_b)::bigint as leader_total, least(total_a, total_b)::bigint as overtaken_total
from totals
where total_a != total_b
qualify leader != lag(leader) over (partition by package_a, package_b order by week)
"""

COMPARISON_CLUSTERS = f"""
with recursive links as (
    select unnest([package_a, package_b]) as one, unnest([package_b, package_a]) as other
    from ({COMPARED_TOGETHER})
    where visitors >= 2 and overlap >= 0.1
),
reach (package_name, member) as (
    select one, one from links union select package_name, other from reach join links on member = one
),
clusters as (select package_name, min(member) as cluster_name, count(*) as cluster_size from reach group by all)
select clusters.*, coalesce(totals.downloads, 0) as downloads,
    coalesce(totals.downloads, 0) / sum(totals.downloads) over (partition by cluster_name) as cluster_share
from clusters left join ({TOTALS}) totals using (package_name)
"""

DEPENDENCY_EDGES = f"""
with latest as (
    select regexp_replace(name, '[-_.]+', '-', 'g') as package_name, requires_dist
    from ({latest_file_per_package_sql(list_sort_key_sql("requires_dist"))})
),
entries as (select package_name, unnest(requires_dist) as entry from latest),
edges as (
    select package_name,
        regexp_replace(lower(regexp_extract(entry, '^ *([A-Za-z0-9._-]+)', 1)), '[-_.]+', '-', 'g') as dependency,
        bool_and(contains(entry, ';') and contains(entry[strpos(entry, ';'):], 'extra')) as is_optional
    from entries
    where dependency not in ('', package_name)
    group by all
)
select *, dependency in (select package_name from latest) as is_known from edges
"""

REQUIRED_EDGES = (
    f"select package_name, dependency from ({DEPENDENCY_EDGES}) where not is_optional"
)

SHORTEST_CHAINS = f"""
with recursive required as materialized ({REQUIRED_EDGES}),
chains (dependent, dependency, depth) using key (dependent, dependency) as (
    select package_name, dependency, 1 from required
    union all
    select distinct chains.dependent, required.dependency, chains.depth + 1
    from chains join required on chains.dependency = required.package_name
    anti join recurring.chains known on known.dependent = chains.dependent and known.dependency = required.dependency
)
select * from chains where dependent != dependency
"""

TRANSITIVE_DEPENDENTS = f"""
select dependency as package_name, count(*) filter (depth = 1) as direct_dependents, count(*) as all_dependents,
    max(depth) as max_depth, coalesce(sum(downloads), 0)::bigint as dependent_downloads
from ({SHORTEST_CHAINS}) left join ({TOTALS}) totals on totals.package_name = dependent
group by dependency
"""

DEPENDENCY_RANK = f"""
with recursive required as materialized ({REQUIRED_EDGES}),
nodes as materialized (
    select name, count(*) filter (outward) as fan_out, count(*) filter (not outward) as fan_in, count(*) over () as n
    from (select unnest([package_name, dependency]) as name, unnest([true, false]) as outward from required)
    group by name
),
scores (step, name, fan_out, score) as (
    select 0, name, fan_out, 1 / n from nodes
    union all
    select step + 1, name, nodes.fan_out,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(nodes.fan_out = 0, score, 0)) over () / n)
    from scores join nodes using (name)
    left join (
        select dependency as name, sum(score / fan_out) as inflow
        from scores join required on scores.name = package_name
        group by dependency
    ) using (name)
    where step < 20
)
select name as package_name, fan_in as direct_dependents, score from scores join nodes using (name) where step = 20
"""

DEPENDENCY_CYCLES = f"""
with reach as materialized ({SHORTEST_CHAINS})
select there.dependent as package_name, least(there.dependent, min(there.dependency)) as group_name,
    count(*) + 1 as group_size
from reach there join reach back on there.dependent = back.dependency and there.dependency = back.dependent
group by there.dependent
"""

LOOKALIKE_NAMES = f"""
with packages as (
    select package_name as name, coalesce(downloads, 0) as downloads,
        list_transform(range(length(name)), lambda place: name[:place] || name[place + 2:]) as shortened
    from (select distinct lower(name) as package_name from distribution_metadata where name is not null)
    left join ({TOTALS}) using (package_name)
)
select popular.name as popular_package, other.name as lookalike,
    popular.downloads as popular_downloads, other.downloads as lookalike_downloads
from packages popular join packages other on popular.downloads >= greatest(20, 10 * other.downloads)
where list_contains(popular.shortened, other.name) or list_contains(other.shortened, popular.name)
    or list_bool_or(list_transform(popular.shortened, lambda rest, place: rest = other.shortened[place]))
"""

SIMILAR_PACKAGES = rf"""
with tagged as (
    select name, list_distinct(regexp_extract_all(lower(keywords), '[^, \t-\r]+')) as words
    from ({latest_file_per_package_sql("keywords")})
    where len(words) >= 3
),
words as (select name, len(words) as size, unnest(words) as word from tagged)
select a.name as package_a, b.name as package_b, count(*) / (a.size + b.size - count(*)) as similarity
from words a join words b on a.word = b.word and a.name < b.name
group by a.name, b.name, a.size, b.size
having similarity >= 0.5
"""
