"""Filter and deduplicate web API responses, which may be failed, duplicated or late-arriving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.functions.json import explode_json_object, is_json_object
from marquee.functions.sql import literal
from marquee.operators.ranking import first_per_key
from marquee.sources.schemas import TITLE_KEY_ID_FIRST, TITLE_KEY

IS_VALID_RESPONSE = f"(status = 200 AND {is_json_object('body')})"

# Columns that identify a title's response and determine its recency.
RESPONSE_COLUMNS = [*TITLE_KEY, "fetched_at", "response_id"]


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with status 200 whose entire body is a JSON object."""
    return responses.filter(IS_VALID_RESPONSE)


def parse_valid_responses(responses: DataFrame, schema: str, alias: str) -> DataFrame:
    """Return valid responses, parsing each body with ``schema`` into a struct named ``alias``."""
    parsed_body = f"{explode_json_object('body', schema)} AS {alias}"
    return responses.filter("status = 200").selectExpr("* EXCEPT (body)", parsed_body)


def get_latest_responses(
    responses: DataFrame,
    keys: Sequence[str] = tuple(TITLE_KEY_ID_FIRST),
    arrival: str = "response_id",
) -> DataFrame:
    """Return the most recently fetched response per key, breaking ties by latest arrival."""
    return first_per_key(responses, keys, f"fetched_at DESC, {arrival} DESC")


def parse_body_sql(schema: str) -> str:
    """Return a SQL expression that parses the JSON body, ignoring fields not in ``schema``."""
    return f"from_json(body, {literal(schema)})"
