"""Build language model prompts from search results and parse the reasons in the replies."""

from pyspark.sql import DataFrame

from marquee.functions.json import json_items, json_member, json_text, json_value
from marquee.functions.sql import bind, columns, to_column_map, literal, record
from marquee.functions.text import digits_to_number, strip
from marquee.language.services import TextService
from marquee.plans.search.pools import MAX_RESULTS

# Send only the catalog columns that help explain a result; the rest would waste tokens.
PAYLOAD_COLUMNS = (
    "title",
    "overview",
    "genre_names",
    "year",
    "vote_average",
    "director",
    "actor_names",
    "streaming_providers",
    "certification",
    "keywords_pt",
)

REASON_INSTRUCTION = """For each title below, say in one short Portuguese sentence why it suits
the wish. Mention only facts that bear on the wish. Answer with JSON alone, in this form:
{"titles": [{"id": 0, "reason": "..."}]}
Wish: """

MAX_REASON_CHARS = 150

# Fallback reason built from catalog attributes, used when no model is provided.
_FACTUAL_REASON = """concat(concat_ws(', ',
    concat_ws(' de ', if(media_type = 'tv', 'Série', 'Filme'),
        coalesce(get(genre_terms, 0), nullif(lower(substring_index(genre_names, ', ', 1)), ''))),
    concat('de ', year),
    concat('com direção de ', nullif(substring_index(director, ', ', 1), '')),
    concat('nota ', replace(string(round(vote_average, 1)), '.', ',')),
    concat('disponível em ', nullif(substring_index(streaming_providers, ', ', 1), ''))), '.')"""


def payload_expr(position: str) -> str:
    """Return SQL serializing a catalog row to JSON with its position as ``id`` and nulls as ''."""
    # Cast to VARIANT so a rating can be a number in one row and an empty string in another.
    fields = {
        name: f"coalesce({name}::VARIANT, ''::VARIANT)" for name in PAYLOAD_COLUMNS
    }
    return f"to_json({record(id=position, **fields)})"


def _strip_code_fence(reply: str) -> str:
    """Return SQL that strips the Markdown code fence models often put around JSON."""
    after_first_line = "substring(bare, instr(bare, '\\n') + 1)"
    closing_fence_pattern = literal(r"(?s)\A(.*)```.*")
    fenced_content = (
        f"regexp_replace({after_first_line}, {closing_fence_pattern}, '$1')"
    )
    return bind(
        "bare", strip(reply), f"if(startswith(bare, '```'), {fenced_content}, bare)"
    )


def parse_reply_reasons(reply: str) -> str:
    """Return SQL parsing a reply into an array of (position, reason), or null for invalid JSON.

    The reply is a list of items, or an object with such a list under ``titles``; item order is
    preserved. An item is kept if its ``id`` is a valid result position, given as an integer or a
    digit string. A non-string reason becomes ''.
    """
    items_expr = json_items(f"coalesce({json_member('value', 'titles')}, value)")
    items = bind("value", json_value(_strip_code_fence(reply)), items_expr)
    position = digits_to_number(f"coalesce({json_text('given_id')}, given_id)")
    item = record(
        position=bind("given_id", json_member("item", "id"), position),
        reason=bind(
            "said", json_member("item", "reason"), f"coalesce({json_text('said')}, '')"
        ),
    )
    return f"filter(transform({items}, item -> {item}), given -> given.position < {MAX_RESULTS})"


def reason_at(reasons: str, position: str) -> str:
    """Return SQL selecting the last reason for a position, or '' if there is none."""
    last_match = (
        f"try_element_at(filter({reasons}, given -> given.position = {position}), -1)"
    )
    return f"coalesce({last_match}.reason, '')"


def with_reasons(sampled_titles: DataFrame, model: TextService | None) -> DataFrame:
    """Add a Portuguese ``reason`` column to the sampled titles.

    The model receives one prompt per search, containing at most 15 titles. Titles missing from its
    reply get an empty reason. Without a model, reasons are built from catalog attributes.
    """
    if model is None:
        return sampled_titles.withColumns(
            to_column_map(reason=f"left({_FACTUAL_REASON}, {MAX_REASON_CHARS})")
        )
    titles_expr = f"sort_array(collect_list(struct(position, {payload_expr('position')} AS payload)))"
    prompt = f"""concat({literal(REASON_INSTRUCTION)}, preference,
        '\\nTitles: [', array_join(titles.payload, ', '), ']')"""
    requests = sampled_titles.groupBy("request_id", "preference").agg(
        *columns(titles=titles_expr)
    )
    replies = model(requests, {"reply": prompt})
    parsed_reasons = replies.selectExpr(
        "request_id", f"{parse_reply_reasons('reply')} AS given"
    )
    reason_expr = f"left({reason_at('given', 'position')}, {MAX_REASON_CHARS})"
    return (
        sampled_titles.join(parsed_reasons, "request_id")
        .withColumns(to_column_map(reason=reason_expr))
        .drop("given")
    )
