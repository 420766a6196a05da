r"""Convert chat event logs to training text with a loss mask, using only Spark SQL.

A turn is rendered as ``<turn ROLE>``, a newline, its text, ``</turn>`` and a newline. To prevent
delimiter injection, backslashes in the text are escaped as ``\b``, and the ``<`` of anything that
resembles a turn delimiter as ``\l``. In roles, ``>`` is also escaped as ``\g``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from marquee.functions.sql import columns, literal, named, is_in, record
from marquee.llm.expressions import extract_spans, let, prefix_sums
from marquee.llm.frames import checkpoint
from marquee.operators.lookups import HOT_KEY_ROWS, MAX_HOT_KEYS

_OPEN = "<turn "
_AFTER_ROLE = ">\n"
_CLOSE = "</turn>\n"
_TEXT_ESCAPES = (("\\", r"\b"), ("<turn", r"\lturn"), ("</turn", r"\l/turn"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (">", r"\g"))

_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_BLOCK_SIZE = 1024


def format_conversations(
    events_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_size: int | None = None,
    hot_events: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply :func:`fold_events` and then :func:`render_conversations` to an event log.

    A regular conversation is shuffled once, then folded and rendered in a single task. Those with
    more than ``hot_events`` events are hot keys, and are folded in blocks across tasks to avoid
    skew. At most ``MAX_HOT_KEYS`` ids are broadcast, so any conversation beyond that limit has less
    than 0.1% of the events.
    """
    events_df = events_df.select("conv_id", "seq", "message_id", "kind", "role", "text")
    counts_df = events_df.groupBy("conv_id").count().filter(f"count > {hot_events}")
    top_counts_df = counts_df.orderBy(desc("count"), "conv_id").limit(MAX_HOT_KEYS)
    hot_keys_df = broadcast(checkpoint(top_counts_df.selectExpr("conv_id AS hot_id")))
    is_hot_key = expr("conv_id <=> hot_id")

    def fold_and_render(df: DataFrame) -> DataFrame:
        return render_conversations(fold_events(df), trained_roles, part_size)

    regular_df = events_df.join(hot_keys_df, is_hot_key, "left_anti").repartition(
        "conv_id"
    )
    return fold_and_render(regular_df).unionByName(
        fold_and_render(events_df.join(hot_keys_df, is_hot_key, "left_semi"))
    )


def fold_events(events_df: DataFrame) -> DataFrame:
    """Reduce an event log to the final state of each message: (conv_id, position, role, text).

    Events have ``conv_id``, a per-conversation ``seq``, ``message_id``, ``kind``, ``role`` and
    ``text``. A ``message``, ``edit`` or ``regenerate`` event overwrites the message text, a
    ``delta`` appends to it, and a ``delete`` removes the message until it is next overwritten. Each
    message takes the position of its first event and the latest non-null role.

    Duplicate events are applied once. Distinct events with the same ``seq`` are ordered by kind
    (deltas last), then by text. Null text is treated as empty, and null ids are valid grouping
    keys. Events with a null ``seq`` or an unknown kind are ignored.
    """
    message_keys = ["conv_id", "message_id"]
    effects_df = events_df.filter(
        f"seq IS NOT NULL AND {is_in('kind', (*_RESET_EVENT_KINDS, 'delta'))}"
    ).selectExpr(
        *message_keys,
        *named(
            block=f"floor(seq / {_BLOCK_SIZE})",
            effect=record(
                position="bigint(seq)",
                appends="kind = 'delta'",
                deleted="kind = 'delete'",
                text="coalesce(text, '')",
                role="string(role)",
            ),
        ),
    )
    # The fold is associative, so long histories can be pre-aggregated in blocks across tasks.
    blocks_df = effects_df.groupBy(*message_keys, "block").agg(
        *columns(effects="collect_set(effect)")
    )
    block_effects_df = blocks_df.selectExpr(
        *message_keys, f"{_fold_effects_expr()} AS effect"
    )
    message_effects_df = block_effects_df.groupBy(*message_keys).agg(
        *columns(effects="collect_list(effect)")
    )
    return (
        message_effects_df.selectExpr(
            "conv_id", f"inline(array({_fold_effects_expr()}))"
        )
        .filter("NOT deleted")
        .select("conv_id", "position", "role", "text")
    )


def _fold_effects_expr() -> str:
    """Build a SQL expression that reduces the ``effects`` array, in order, to its net effect."""
    return let(
        record(
            position="log[0].position",
            appends="live[0].appends",
            deleted="live[0].deleted",
            text="concat_ws('', live.text)",
            role="try_element_at(filter(log.role, role -> role IS NOT NULL), -1)",
        ),
        log="sort_array(effects)",
        restart="array_max(transform(log, (event, n) -> if(event.appends, 0, n)))",
        live="slice(log, restart + 1, size(log))",
    )


def render_conversations(
    messages_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_size: int | None = None,
) -> DataFrame:
    """Render each conversation as ``formatted`` text, with ``n_turns`` and ``loss_spans``.

    Each span holds the (start, end) code point offsets of the escaped text of a turn whose role is
    in ``trained_roles``. Every input row (conv_id, position, role, text) becomes a turn, including
    duplicates. Turns are sorted by position (nulls first), then by role and text. A null role or
    text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.

    Each output row must fit in a single task. For very long conversations, set ``part_size`` to
    emit one row per ``part`` of that many positions. Concatenating the parts in order gives the
    full text.
    """
    role_expr, text_expr = (
        f"make_valid_utf8(coalesce({name}, ''))" for name in ("role", "text")
    )
    turns_df = messages_df.selectExpr(
        "conv_id",
        *named(
            part=f"floor(position / {part_size})" if part_size else "0L",
            turn=record(position="position", role=role_expr, text=text_expr),
        ),
    )
    escaped_role_expr = _replaced("turn.role", _ROLE_ESCAPES)
    header_expr = (
        f"concat({literal(_OPEN)}, {escaped_role_expr}, {literal(_AFTER_ROLE)})"
    )
    span_expr = record(
        start="starts[n] + length(heads[n])", end=f"starts[n + 1] - {len(_CLOSE)}"
    )
    spans_expr = f"transform(turns, (turn, n) -> if({is_in('turn.role', trained_roles)}, {span_expr}, NULL))"
    turn_expr = (
        f"concat(heads[n], {_replaced('turn.text', _TEXT_ESCAPES)}, {literal(_CLOSE)})"
    )
    conversation_expr = let(
        record(
            n_turns="bigint(size(turns))",
            formatted="concat_ws('', pieces)",
            loss_spans=f"filter({spans_expr}, span -> span IS NOT NULL)",
        ),
        heads=f"transform(turns, turn -> {header_expr})",
        pieces=f"transform(turns, (turn, n) -> {turn_expr})",
        starts=prefix_sums("transform(pieces, piece -> length(piece))"),
    )
    return (
        turns_df.groupBy("conv_id", "part")
        .agg(*columns(turns="sort_array(collect_list(turn))"))
        .selectExpr("conv_id", "part", f"inline(array({conversation_expr}))")
    )


def parse_turns() -> Column:
    """Parse the ``formatted`` column into an array of (role, text) structs."""
    header_delimiter = literal(_AFTER_ROLE)
    turn_delimiter = literal(_CLOSE)
    turn_expr = let(
        record(
            role=_unescape(f"substring(halves[0], {len(_OPEN) + 1})", _ROLE_ESCAPES),
            text=_unescape("halves[1]", _TEXT_ESCAPES),
        ),
        halves=f"split(piece, {header_delimiter}, 2)",
    )
    raw_turns_expr = f"filter(split(formatted, {turn_delimiter}), piece -> piece != '')"
    return expr(f"transform({raw_turns_expr}, piece -> {turn_expr})")


def extract_loss_text() -> Column:
    """Extract, unescape and concatenate the ``loss_spans`` substrings of ``formatted``."""
    escaped_expr = extract_spans("formatted", "loss_spans")
    unescaped_expr = (
        f"transform({escaped_expr}, escaped -> {_unescape('escaped', _TEXT_ESCAPES)})"
    )
    return expr(f"concat_ws('', {unescaped_expr})")


def _replaced(text_expr: str, replacements: Sequence[tuple[str, str]]) -> str:
    for old, new in replacements:
        text_expr = f"replace({text_expr}, {literal(old)}, {literal(new)})"
    return text_expr


def _unescape(text_expr: str, escapes: Sequence[tuple[str, str]]) -> str:
    return _replaced(text_expr, [(escaped, raw) for raw, escaped in reversed(escapes)])
