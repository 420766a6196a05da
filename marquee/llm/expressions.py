"""Spark SQL expression builders for the words, lines and spans of a text column."""

from marquee.functions.sql import bind, literal

WHITE_SPACE = r"\x20\x09-\x0D"
_BLOCK = 256


def let(body: str, **bindings: str) -> str:
    """Bind named expressions in ``body``. Each is evaluated once and may reference earlier ones."""
    for name, expr in reversed(bindings.items()):
        body = bind(name, expr, body)
    return body


def matches(text_expr: str, pattern: str, group: int = 0) -> str:
    """Extract a capture group from each leftmost, non-overlapping match of a Java regex."""
    return f"regexp_extract_all({text_expr}, {literal(pattern)}, {group})"


def words(text_expr: str) -> str:
    """Split text into non-empty words on ASCII whitespace."""
    return matches(text_expr, f"[^{WHITE_SPACE}]+")


def extract_spans(text_expr: str, spans_expr: str) -> str:
    """Extract the substring for each span, given as (start, end) code point offsets.

    ``substring`` rescans a string from the start for every span, whereas UTF-32 allows random
    access. Each slice is prefixed with a byte order mark so that decoding keeps a leading U+FEFF.
    """
    slice_expr = "substring(wide, 4 * span.start + 1, 4 * (span.end - span.start))"
    decoded_expr = f"decode(concat(X'0000FEFF', {slice_expr}), 'UTF-32')"
    return let(
        f"transform({spans_expr}, span -> {decoded_expr})",
        wide=f"encode({text_expr}, 'UTF-32')",
    )


def total(array_expr: str, term_expr: str = "item") -> str:
    """Sum ``term_expr`` over an array, with each element bound to ``item``."""
    return f"aggregate({array_expr}, 0L, (so_far, item) -> so_far + {term_expr})"


def prefix_sums(sizes_expr: str) -> str:
    """Compute the exclusive prefix sums of an array of sizes, followed by the total.

    ``array_append`` copies the array, so the sums are built in blocks to limit copying.
    """

    def running_sums_expr(array_expr: str, initial_expr: str) -> str:
        merge_expr = "(sums, size) -> array_append(sums, element_at(sums, -1) + size)"
        return f"aggregate({array_expr}, array({initial_expr}), {merge_expr})"

    block_indices = f"sequence(0, int(size(all_sizes) / {_BLOCK}))"
    block_sums = (
        f"slice({running_sums_expr('block', 'block_starts[number]')}, 1, {_BLOCK})"
    )
    return let(
        f"flatten(transform(blocks, (block, number) -> {block_sums}))",
        all_sizes=sizes_expr,
        blocks=f"transform({block_indices}, n -> slice(all_sizes, n * {_BLOCK} + 1, {_BLOCK}))",
        block_starts=running_sums_expr(
            f"transform(blocks, block -> {total('block')})", "0L"
        ),
    )
