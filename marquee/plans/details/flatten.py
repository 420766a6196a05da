"""Flatten per-title API responses into rows using only native Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.functions.providers import REGION
from marquee.functions.sql import columns, to_column_map, literal, named, record
from marquee.functions.text import empty_to_null, has_text, strip
from marquee.plans.details.sections import ALL_SECTIONS, Section
from marquee.sources.responses import (
    IS_VALID_RESPONSE,
    RESPONSE_COLUMNS,
    parse_valid_responses,
    get_latest_responses,
)
from marquee.sources.schemas import TITLE_KEY_ID_FIRST, TITLE_KEY

OFFER_TYPES = ("flatrate", "rent", "buy")
OFFER_COLUMNS = ["provider_type", "provider_id", "provider_name"]

_OFFER_LIST_SCHEMA = "ARRAY<STRUCT<provider_id BIGINT, provider_name STRING>>"


def flatten_details(
    responses: DataFrame,
    sections: Sequence[Section] = ALL_SECTIONS,
    dated_only: bool = False,
) -> DataFrame:
    """Flatten each valid response into the columns defined by ``sections``.

    A section's columns are null if it applies only to the other media type. With ``dated_only``,
    responses with no derivable year are dropped.
    """
    schema_ddl = ", ".join(section.members for section in sections)
    column_exprs = {
        name: (
            f"if(media_type = {literal(section.media_type)}, {expr}, NULL)"
            if section.media_type
            else expr
        )
        for section in sections
        for name, expr in section.columns.items()
    }
    details = parse_valid_responses(responses, schema_ddl, "d").selectExpr(
        *RESPONSE_COLUMNS, *named(**column_exprs)
    )
    return details.filter("year IS NOT NULL") if dated_only else details


def get_fetched_details(
    responses: DataFrame, sections: Sequence[Section] = ALL_SECTIONS
) -> DataFrame:
    """Return the flattened details from each title's latest valid response.

    Response bodies are flattened before deduplication, so only the requested columns are shuffled.
    """
    return get_latest_responses(flatten_details(responses, sections)).drop(
        "fetched_at", "response_id"
    )


def with_collection_names(details: DataFrame, reference_names: DataFrame) -> DataFrame:
    """Add each film's Portuguese collection name from the most recently stored reference row."""
    collection_names = (
        reference_names.filter("kind = 'collection'")
        .groupBy("code")
        .agg(*columns(collection_name_pt=empty_to_null(strip("max_by(name, row_id)"))))
    )
    details_with_code = details.withColumns(to_column_map(code="string(collection_id)"))
    return details_with_code.join(collection_names, "code", "left").drop("code")


def flatten_offers(responses: DataFrame) -> DataFrame:
    """Flatten each valid response's Brazilian offers into a single ``offers`` array.

    Offers without a provider name are dropped. The array is empty if there are no offers.
    """
    region_fields = ", ".join(
        f"{offer_type} {_OFFER_LIST_SCHEMA}" for offer_type in OFFER_TYPES
    )
    parsed_responses = parse_valid_responses(
        responses, f"results STRUCT<{REGION} STRUCT<{region_fields}>>", "content"
    )

    def offer_array_expr(offer_type: str) -> str:
        offer_struct = record(
            provider_type=literal(offer_type),
            provider_id="entry.provider_id",
            provider_name="entry.provider_name",
        )
        return f"coalesce(transform(region.{offer_type}, entry -> {offer_struct}), array())"

    offers_expr = f"concat({', '.join(map(offer_array_expr, OFFER_TYPES))})"
    return parsed_responses.selectExpr(
        *RESPONSE_COLUMNS, f"content.results.{REGION} AS region"
    ).selectExpr(
        *RESPONSE_COLUMNS,
        f"filter({offers_expr}, offer -> offer.provider_name != '') AS offers",
    )


def get_fetched_offers(responses: DataFrame) -> DataFrame:
    """Return the ``offers`` array from each title's latest valid response."""
    return get_latest_responses(flatten_offers(responses))


def get_failed_titles(responses: DataFrame) -> DataFrame:
    """Return titles with no valid response, along with their attempt count and latest failure."""
    reason_expr = f"""CASE WHEN status != 200 THEN 'http_error' WHEN {IS_VALID_RESPONSE} THEN NULL
        WHEN {has_text(strip('body'))} THEN 'bad_json' ELSE 'empty_body' END"""
    attempts = responses.selectExpr(
        *RESPONSE_COLUMNS, "status", f"{reason_expr} AS reason"
    ).distinct()
    aggregations = columns(
        attempts="count(*)",
        failures="count(reason)",
        last="max(struct(fetched_at, response_id, status, reason))",
    )
    last_attempt_columns = named(
        last_fetched_at="last.fetched_at",
        last_status="last.status",
        reason="last.reason",
    )
    failed_titles = (
        attempts.groupBy(*TITLE_KEY_ID_FIRST)
        .agg(*aggregations)
        .filter("failures = attempts")
    )
    return failed_titles.selectExpr(*TITLE_KEY, "attempts", *last_attempt_columns)
