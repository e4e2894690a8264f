"""Validation and batch processing of queued requests for path frequency reports."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    isnull,
    size,
    sort_array,
    transform,
    when,
)

from touchtrail.functions.channels import channel_label
from touchtrail.functions.goals import has_no_goal, is_touch
from touchtrail.functions.text import trim_blanks
from touchtrail.functions.times import parse_midnight_ms
from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    TOUCH_ORDER,
    compute_conversion_spans,
    cut_journeys,
    is_unsettled,
    leads_to_conversion,
    aggregate_journeys,
)
from touchtrail.operators.skew import Lookup, lookup_join
from touchtrail.operators.touches import is_attributable
from touchtrail.scope import GOAL_SEPARATOR, NAME_SEPARATOR, MISSING_PRODUCT_VALUES
from touchtrail.workspace import checkpointed

ACCEPTED = "ok"

_TEXT_ARGUMENTS = ("date_start", "date_finish", "product_name", "output_path")
_LIST_ARGUMENTS = ("target_numbers", "source_platform")
_CONDITIONS = ("start_ms", "finish_ms", "product_name", *_LIST_ARGUMENTS)
_REQUEST_CLIENT_KEYS = ("clientid", "request_id")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Trim the arguments and add ``status``: missing, bad_date, bad_order or ok.

    Accepted requests also get ``start_ms``, ``finish_ms`` and their target ``output_folder``.
    """
    trimmed = requests.withColumns(
        {name: trim_blanks(col(name)) for name in _TEXT_ARGUMENTS}
        | {"source_platform": transform("source_platform", trim_blanks)}
    )
    start_ms = parse_midnight_ms(col("date_start"))
    finish_ms = parse_midnight_ms(col("date_finish"))
    status = (
        when(_has_missing_argument(), "missing")
        .when(start_ms.isNull() | finish_ms.isNull(), "bad_date")
        .when(start_ms >= finish_ms, "bad_order")
        .otherwise(ACCEPTED)
    )
    goals = array_join(col("target_numbers").cast("array<string>"), GOAL_SEPARATOR)
    project = col("projectid").cast("string")
    run_name = concat_ws(
        NAME_SEPARATOR, project, "date_start", "date_finish", "product_name", goals
    )
    is_accepted = col("status") == ACCEPTED
    return trimmed.withColumn("status", status).withColumns(
        {
            "start_ms": when(is_accepted, start_ms),
            "finish_ms": when(is_accepted, finish_ms),
            "output_folder": when(is_accepted, concat("output_path", run_name)),
        }
    )


def mark_overwritten(validated_requests: DataFrame) -> DataFrame:
    """Add ``overwritten``: whether a later accepted request targets the same output folder."""
    latest_requests = validated_requests.groupBy("output_folder").agg(
        F.max("request_id").alias("last_request_id")
    )
    is_overwritten = col("request_id") < col("last_request_id")
    joined = validated_requests.join(latest_requests, "output_folder", "left")
    return joined.select(
        *validated_requests.columns, is_overwritten.alias("overwritten")
    )


def deduplicate_requests(accepted_requests: DataFrame) -> DataFrame:
    """Merge equivalent requests under the lowest ``request_id``, listing all their IDs in ``askers``."""
    product = col("product_name")
    normalized_columns = {
        name: sort_array(array_distinct(name)) for name in _LIST_ARGUMENTS
    } | {
        "product_name": when(
            product.isin(*MISSING_PRODUCT_VALUES), MISSING_PRODUCT_VALUES[0]
        ).otherwise(product)
    }
    return (
        accepted_requests.withColumns(normalized_columns)
        .groupBy("projectid", *_CONDITIONS)
        .agg(
            F.min("request_id").alias("request_id"),
            collect_list("request_id").alias("askers"),
        )
    )


def build_pushdown_filter(requests: Sequence[Row]) -> Column:
    """Build a pushdown predicate that keeps every hit needed by any of ``requests``."""
    return (
        col("projectid").isin({request.projectid for request in requests})
        & col("src").isin(
            {src for request in requests for src in request.source_platform}
        )
        & (col("hittimestamp") < max(request.finish_ms for request in requests))
        & is_touch(
            sorted({goal for request in requests for goal in request.target_numbers})
        )
    )


def count_paths_per_request(
    hits: DataFrame, accepted_requests: DataFrame, lookback_ms: int
) -> DataFrame:
    """Count conversions per ``request_id`` and ``user_path`` for all accepted requests in two passes.

    A hit is replicated only for requests whose paths include it, not for every request in its project.
    """
    requests = Lookup(accepted_requests.select("request_id", "projectid", *_CONDITIONS))
    candidates = hits.filter((col("hittimestamp") >= lookback_ms) & is_attributable())
    candidates = candidates.withColumns(
        {"channel": channel_label(), "is_conversion": ~has_no_goal()}
    )
    conversions = requests.join(candidates.filter("is_conversion"), ["projectid"])
    spans = compute_conversion_spans(
        conversions.filter(_matches_request()),
        (*CLIENT_KEYS, "request_id"),
        col("start_ms"),
        col("finish_ms"),
    )
    hits_in_spans = lookup_join(
        candidates, spans.filter("in_cohort"), CLIENT_KEYS
    ).filter(is_unsettled() & leads_to_conversion())
    touches = requests.join(hits_in_spans, ["projectid", "request_id"]).filter(
        _matches_request()
    )
    projected_touches = checkpointed(
        touches.select(*_REQUEST_CLIENT_KEYS, *TOUCH_ORDER)
    )
    journeys = aggregate_journeys(
        cut_journeys(projected_touches, _REQUEST_CLIENT_KEYS), _REQUEST_CLIENT_KEYS
    )
    return journeys.groupBy("request_id", "user_path").count()


def _matches_request() -> Column:
    """Return whether a hit satisfies the filters of the request it is joined to."""
    product = col("product_name")
    return (
        (col("hittimestamp") < col("finish_ms"))
        & array_contains("source_platform", col("src"))
        & (product.isin(*MISSING_PRODUCT_VALUES) | (col("ga_location") == product))
        & (has_no_goal() | array_contains("target_numbers", col("goal")))
    )


def _has_missing_argument() -> Column:
    null_checks = [
        isnull(name) for name in ("projectid", *_TEXT_ARGUMENTS, *_LIST_ARGUMENTS)
    ]
    incomplete_list_checks = [
        (size(name) == 0) | exists(name, isnull) for name in _LIST_ARGUMENTS
    ]
    return reduce(or_, null_checks + incomplete_list_checks)
