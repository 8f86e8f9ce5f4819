"""Apply the site's request handling rules to its access log.

A log line can be delivered twice, and its duplicates are identical in every column. Each operator here
deduplicates by `log_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.functions import presets, urls
from downbeat.functions.dates import day_of, week_of
from downbeat.functions.names import normalize_name
from downbeat.operators.skew import lookup_join

# The site's routes.
CHART_ROUTE = "/packages-graph"
EMBED_ROUTE = "/embed"
SEARCH_ROUTE = "/package-search-results"
CHECK_NAME_ROUTE = "/package-search-input"
SELECTION_ROUTE = "/package-list"

# The form value of a checked percentage checkbox, and the trigger headers that identify the changed setting.
CHECKBOX_CHECKED = "on"
PERCENTAGE_TRIGGER = "show-percentage"
TIME_RANGE_TRIGGER = "time-range"

# Fixed fields of a usage event.
EVENT_NAME = "package_requested"
EVENT_SENDER = "server"
EVENT_SOURCE = "server_htmx"


def is_add_attempt() -> Column:
    """Return whether a log line is a request to add a package to the selection."""
    return (F.col("route") == SELECTION_ROUTE) & (F.col("http_method") == "POST")


def with_page_settings(log: DataFrame) -> DataFrame:
    """Deduplicate requests and add a `page` struct with packages, time_range, show_percentage and error."""
    query_params = F.struct(
        F.transform(urls.query_values("query", "packages"), normalize_name).alias(
            "names"
        ),
        urls.first_query_value("query", "time_range").alias("preset"),
        urls.first_query_value("query", "show_percentage").alias("flag"),
    )
    preset = F.col("given.preset")
    flag = F.col("given.flag")
    error = F.when(~preset.isin(*presets.PRESETS), "bad_time_range").when(
        flag != CHECKBOX_CHECKED, "bad_show_percentage"
    )
    is_valid = error.isNull()
    page = F.struct(
        F.when(is_valid, F.col("given.names")).otherwise(F.array()).alias("packages"),
        F.coalesce(F.when(is_valid, preset), F.lit(presets.DEFAULT_PRESET)).alias(
            "time_range"
        ),
        (is_valid & flag.isNotNull()).alias("show_percentage"),
        error.alias("error"),
    )
    return (
        log.dropDuplicates(["log_id"])
        .withColumn("query", urls.query_string("page_url"))
        # The explode is an optimizer barrier: it stops the parsing from being inlined into every filter that uses it.
        .withColumn("given", F.explode(F.array(query_params)))
        .select(*log.columns, page.alias("page"))
    )


def parse_requests(log: DataFrame) -> DataFrame:
    """Parse page URLs into typed comparison requests.

    The package list preserves order, duplicates and blanks; other parameters use their first value. An invalid
    setting produces an error code and resets the request to the defaults.
    """
    return with_page_settings(log).select("log_id", "page.*")


def resolve_chart_requests(log: DataFrame) -> DataFrame:
    """Resolve the effective settings and week range of each valid chart request. Supports streaming input.

    Embeds use the settings in their URL. On the main chart, form values override the URL, and a single
    package is never shown as a percentage. `end_week` is exclusive.
    """
    is_embed = F.col("route") == EMBED_ROUTE
    form_preset = F.col("time_range")
    form_flag = F.col("show_percentage")
    is_valid_form = (form_preset.isNull() | form_preset.isin(*presets.PRESETS)) & (
        form_flag.isNull() | (form_flag == CHECKBOX_CHECKED)
    )
    preset = F.coalesce(F.when(~is_embed, form_preset), F.col("page.time_range"))
    # An unchecked checkbox sends no value, so only the trigger distinguishes "just unchecked" from "unchanged".
    inherited_flag = F.col("page.show_percentage") & ~F.col("hx_trigger").eqNullSafe(
        PERCENTAGE_TRIGGER
    )
    chart_flag = (form_flag.isNotNull() | inherited_flag) & (
        F.size("page.packages") != 1
    )
    return (
        with_page_settings(
            log.filter(is_embed | ((F.col("route") == CHART_ROUTE) & is_valid_form))
        )
        .filter(F.col("page.error").isNull())
        .select(
            "log_id",
            "route",
            "page.packages",
            preset.alias("time_range"),
            F.when(is_embed, F.col("page.show_percentage"))
            .otherwise(chart_flag)
            .alias("show_percentage"),
            presets.preset_start_week(preset, day_of("requested_at")).alias(
                "start_week"
            ),
            week_of("requested_at").alias("end_week"),
            "requested_at",
            "visitor_id",
            "hx_trigger",
            "request_id",
        )
    )


def _with_outcome(attempts: DataFrame, packages: DataFrame) -> DataFrame:
    """Add each request's `page`, its submitted `candidate` name, and the `outcome` of adding that name."""
    candidate = F.col("candidate")
    rejection_reason = (
        F.when(F.col("page.error").isNotNull(), "bad_request")
        .when(candidate == "", "blank")
        .when(F.array_contains("page.packages", candidate), "already_selected")
    )
    known_packages = packages.select(
        F.col(NAME).alias("candidate"), F.lit("ok").alias("approval")
    )
    return (
        with_page_settings(attempts)
        .withColumn("candidate", F.coalesce(normalize_name(NAME), F.lit("")))
        .withColumn("refusal", rejection_reason)
        .transform(lookup_join, known_packages, "candidate", "left")
        .withColumn("outcome", F.coalesce("refusal", "approval", F.lit("not_found")))
    )


def classify_candidates(log: DataFrame, packages: DataFrame) -> DataFrame:
    """Return the validation outcome for each package name that a visitor checked or tried to add."""
    attempts = log.filter((F.col("route") == CHECK_NAME_ROUTE) | is_add_attempt())
    return _with_outcome(attempts, packages).select("log_id", "candidate", "outcome")


def build_page_link(
    packages: Column, time_range: Column, show_percentage: Column
) -> Column:
    """Build the relative URL that restores a selection. An empty selection links to the home page."""
    query_string = F.concat_ws(
        "&",
        F.transform(
            packages,
            lambda name: F.concat(F.lit("packages="), urls.encode_component(name)),
        ),
        F.concat(F.lit("time_range="), time_range),
        F.when(show_percentage, f"show_percentage={CHECKBOX_CHECKED}"),
    )
    return F.when(F.size(packages) == 0, "/").otherwise(
        F.concat(F.lit("?"), query_string)
    )


def build_setting_links(requests: DataFrame) -> DataFrame:
    """Return the resolved requests that changed a main chart setting, each with a link to the new state."""
    is_setting_change = (F.col("route") == CHART_ROUTE) & F.col("hx_trigger").isin(
        TIME_RANGE_TRIGGER, PERCENTAGE_TRIGGER
    )
    settings = list(map(F.col, ("packages", "time_range", "show_percentage")))
    return requests.filter(is_setting_change).select(
        "log_id", *settings, build_page_link(*settings).alias("link")
    )


def apply_selection_edits(log: DataFrame, packages: DataFrame) -> DataFrame:
    """Return the resulting selection and link for each accepted add or remove request.

    Adding appends the package to the list. Removing drops its first occurrence, if any.
    The percentage view is disabled when exactly one package remains. Rejected edits are filtered out.
    """
    edits = log.filter(
        (F.col("route") == SELECTION_ROUTE)
        & F.col("http_method").isin("POST", "DELETE")
    )
    is_add = is_add_attempt()
    old_selection = F.col("page.packages")
    candidate = F.col("candidate")
    after_removal = F.filter(
        old_selection,
        lambda _, index: index + 1 != F.array_position(old_selection, candidate),
    )
    new_selection = F.when(is_add, F.array_append(old_selection, candidate)).otherwise(
        after_removal
    )
    return (
        _with_outcome(edits, packages)
        .filter(
            F.when(is_add, F.col("outcome") == "ok").otherwise(
                F.col("page.error").isNull()
            )
        )
        .select(
            "log_id",
            F.when(is_add, "add").otherwise("remove").alias("action"),
            candidate.alias("package"),
            new_selection.alias("packages"),
            "page.time_range",
            (F.col("page.show_percentage") & (F.size(new_selection) != 1)).alias(
                "show_percentage"
            ),
        )
        .withColumn(
            "link",
            build_page_link(
                F.col("packages"), F.col("time_range"), F.col("show_percentage")
            ),
        )
    )


def build_usage_events(requests: DataFrame) -> DataFrame:
    """Explode resolved main chart requests into one event per listed package. Embeds are not tracked.

    A missing request ID is derived deterministically from the log line. A random ID would differ
    between a failed task and its retry.
    """
    fingerprint = F.sha2(
        F.concat_ws("@", F.col("log_id"), F.unix_micros("requested_at")), 256
    )
    request_id = F.coalesce(
        F.nullif("request_id", F.lit("")), F.concat(F.lit("generated-"), fingerprint)
    )
    return (
        requests.filter(F.col("route") == CHART_ROUTE)
        .withColumns(
            {
                "packages": F.sort_array(F.array_remove("packages", "")),
                "request_id": request_id,
            }
        )
        .select(
            "log_id",
            F.lit(EVENT_NAME).alias("event"),
            F.lit(EVENT_SENDER).alias("distinct_id"),
            F.explode("packages").alias("package"),
            "packages",
            "time_range",
            "show_percentage",
            "hx_trigger",
            "request_id",
            F.lit(EVENT_SOURCE).alias("source"),
        )
    )


def selected_names() -> Column:
    """Return the sorted, distinct, non-blank package names of a resolved request."""
    return F.sort_array(F.array_distinct(F.array_remove("packages", "")))


def explode_chart_packages(requests: DataFrame) -> DataFrame:
    """Return one row per main chart request and distinct package, with its usage event count as `events`."""
    exploded = requests.filter(F.col("route") == CHART_ROUTE).withColumn(
        "package", F.explode(selected_names())
    )
    return exploded.withColumn(
        "events",
        F.size("packages") - F.size(F.array_remove("packages", F.col("package"))),
    )
