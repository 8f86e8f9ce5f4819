"""DuckDB reference SQL for the site queries."""

from downbeat.plans.snapshot_sql import METRICS, PACKAGES

PRESETS = """[
    '1month', '3months', '6months', '1year', '2years', '5years',
    'allTime', 'allTimeCumulative', 'allTimeCumulativeAlignTimeline'
]"""

_WHITESPACE = r"[\pZ\t-\r\x1c-\x1f\x85]"
_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_THREE_BYTE_START = (
    f"(?:%E0%[AB][0-9A-F]|%ED%[89][0-9A-F]|%E[1-9A-CEF]{_CONTINUATION_BYTE})"
)
_FOUR_BYTE_START = f"(?:%F0%[9AB][0-9A-F]|%F4%8[0-9A-F]|%F[1-3]{_CONTINUATION_BYTE})"
# Matches a complete or truncated percent-encoded UTF-8 sequence, any other escape, or plain text.
_URL_TOKEN_PATTERN = (
    f"(?i){_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE}){{0,2}}|{_THREE_BYTE_START}(?:{_CONTINUATION_BYTE})?|%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}"
    "|%[0-9A-F]{2}|%|[^%]+"
)


def _normalize_sql(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g'))"


def _url_decode_sql(expr: str) -> str:
    tokens = f"regexp_extract_all(replace({expr}, '+', ' '), '{_URL_TOKEN_PATTERN}')"
    return f"array_to_string(list_transform({tokens}, lambda bit: coalesce(try(url_decode(bit)), chr(65533))), '')"


def _start_week_sql(preset: str, as_of_date: str) -> str:
    months = f"[1, 3, 6, 12, 24, 60][list_position({PRESETS}, {preset})]"
    return f"date_trunc('week', coalesce({as_of_date} - to_months({months}), date '2016-01-01'))::date"


def _chart_columns_sql(partition_by: str) -> str:
    return f"""
    package_name as package, package_downloaded_week as week, downloads,
    downloads / sum(downloads) over (partition by {partition_by}) as percentage_of_total_downloads,
    cumulative_downloads, weeks_since_first_distribution
    """


COMPARE_PACKAGES = f"""
select {_chart_columns_sql("package_downloaded_week")}
from ({METRICS})
where package_name in ('velmoro', 'tarnwick', 'oskelo', 'brindlo-frame', 'no-such-package')
    and package_downloaded_week between '2024-06-17' and '2025-06-09'
"""

TREND_SERIES = f"""
with chart as (
    select {_chart_columns_sql("package_downloaded_week")}
    from ({METRICS})
    where package_name in ('velmoro', 'oskelo', 'pellith')
),
ranges as (select *, unnest({PRESETS}) as time_range from chart),
views as (select *, unnest([false, true]) as show_percentage from ranges)
select time_range, show_percentage, package, week,
    if(time_range = 'allTimeCumulativeAlignTimeline', weeks_since_first_distribution, null) as x_age,
    if(time_range like '%Cumulative%', 'cumulative', if(show_percentage, 'share', 'downloads')) as measure,
    case measure
        when 'cumulative' then cumulative_downloads when 'share' then percentage_of_total_downloads else downloads
    end as y
from views
where week >= {_start_week_sql("time_range", "date '2025-06-18'")} and week < '2025-06-16'
"""

SEARCH_PACKAGES = f"""
select (row_number() over (order by package_name))::int as position, package_name, package_summary
from ({PACKAGES})
where package_name like 'vel_oro%'
qualify position <= 10
"""

REQUEST_LOG = "select distinct * from web_requests"

PARSE_REQUESTS = f"""
with queries as (
    select log_id,
        string_split(regexp_extract(split_part(coalesce(page_url, ''), '#', 1), '(?s)[?](.*)', 1), '&') as pieces
    from ({REQUEST_LOG})
),
pairs as (
    select log_id, place, {_url_decode_sql("split_part(piece, '=', 1)")} as key,
        nullif({_url_decode_sql("regexp_extract(piece, '(?s)=(.*)', 1)")}, '') as value
    from (select log_id, unnest(pieces) as piece, generate_subscripts(pieces, 1) as place from queries)
),
settings as (
    select log_id,
        list({_normalize_sql("value")} order by place) filter (key = 'packages' and value is not null) as names,
        coalesce(arg_min(value, place) filter (key = 'time_range' and value is not null), '3months') as preset,
        arg_min(value, place) filter (key = 'show_percentage' and value is not null) as flag,
        case
            when preset not in {PRESETS} then 'bad_time_range'
            when flag != 'on' then 'bad_show_percentage'
        end as error
    from pairs
    group by log_id
)
select log_id, if(error is null, coalesce(names, []), []) as packages,
    if(error is null, preset, '3months') as time_range,
    error is null and flag is not null as show_percentage, error
from settings
"""

RESOLVE_CHART_REQUESTS = f"""
with resolved as (
    select log_id, route, packages, requested_at::date as day,
        if(route = '/embed', page.time_range, coalesce(form.time_range, page.time_range)) as preset,
        case
            when route = '/embed' then page.show_percentage
            when len(packages) = 1 then false
            when form.show_percentage = 'on' then true
            when hx_trigger = 'show-percentage' then false
            else page.show_percentage
        end as flag
    from ({REQUEST_LOG}) form join ({PARSE_REQUESTS}) page using (log_id)
    where error is null and (
        route = '/embed'
        or route = '/packages-graph' and coalesce(form.time_range, '3months') in {PRESETS}
            and coalesce(form.show_percentage, 'on') = 'on'
    )
)
select log_id, route, packages, preset as time_range, flag as show_percentage,
    {_start_week_sql("preset", "day")} as start_week, date_trunc('week', day)::date as end_week
from resolved
"""

CHART_REQUESTS = f"""
select resolved.*, requested_at, visitor_id, hx_trigger, request_id,
    list_sort(list_filter(packages, lambda name: name != '')) as names
from ({RESOLVE_CHART_REQUESTS}) resolved join ({REQUEST_LOG}) using (log_id)
"""

ANSWER_CHART_REQUESTS = f"""
select log_id, {_chart_columns_sql("log_id, package_downloaded_week")}
from (select *, unnest(list_distinct(packages)) as package_name from ({RESOLVE_CHART_REQUESTS}))
join ({METRICS}) using (package_name)
where package_downloaded_week >= start_week and package_downloaded_week < end_week
"""

ANSWER_SEARCH_REQUESTS = f"""
with searches as (
    select log_id, {_normalize_sql("package_name")} as term
    from ({REQUEST_LOG})
    where route = '/package-search-results' and term != ''
)
select log_id, term, (count(package_name) over (partition by log_id order by package_name))::int as position,
    package_name, package_summary
from searches left join ({PACKAGES}) on package_name like term || '%'
qualify position <= 10
"""

CLASSIFY_CANDIDATES = f"""
select log_id, coalesce({_normalize_sql("package_name")}, '') as candidate,
    case
        when error is not null then 'bad_request'
        when candidate = '' then 'blank'
        when list_contains(packages, candidate) then 'already_selected'
        when candidate in (select lower(name) from distribution_metadata) then 'ok'
        else 'not_found'
    end as outcome
from ({REQUEST_LOG}) join ({PARSE_REQUESTS}) using (log_id)
where route = '/package-search-input' or route = '/package-list' and http_method = 'POST'
"""

_LINK = """
if(names = [], '/', concat(
    '?packages=', replace(array_to_string(list_transform(names, lambda n: url_encode(n)), '&packages='), '%20', '+'),
    '&time_range=', time_range, if(show_percentage, '&show_percentage=on', '')
))
"""

APPLY_SELECTION_EDITS = f"""
with edits as (
    select log_id, if(http_method = 'POST', 'add', 'remove') as action,
        coalesce({_normalize_sql("package_name")}, '') as package,
        case
            when action = 'add' then list_append(packages, package)
            when package not in packages then packages
            else packages[:list_position(packages, package) - 1] || packages[list_position(packages, package) + 1:]
        end as names,
        page.time_range, page.show_percentage and len(names) != 1 as show_percentage
    from ({REQUEST_LOG}) join ({PARSE_REQUESTS}) page using (log_id)
    where route = '/package-list' and error is null
        and (http_method = 'DELETE' or log_id in (select log_id from ({CLASSIFY_CANDIDATES}) where outcome = 'ok'))
)
select * rename (names as packages), {_LINK} as link
from edits
"""

CHART_SETTING_LINKS = f"""
select * rename (names as packages), {_LINK} as link
from (
    select log_id, packages as names, time_range, show_percentage
    from ({CHART_REQUESTS})
    where route = '/packages-graph' and hx_trigger in ('time-range', 'show-percentage')
)
"""

PACKAGE_REQUEST_EVENTS = f"""
select log_id, 'package_requested' as event, 'server' as distinct_id, unnest(names) as package, names as packages,
    time_range, show_percentage, hx_trigger,
    coalesce(nullif(request_id, ''), 'generated-' || sha256(log_id || '@' || epoch_us(requested_at))) as request_id,
    'server_htmx' as source
from ({CHART_REQUESTS})
where route = '/packages-graph'
"""
