"""Quality rules for repetition within a document and boilerplate shared across a host's documents.

All logic is expressed in Spark SQL. Only line hashes are shuffled for counting.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marquee.functions.sql import columns, to_column_map, literal, quoted, record
from marquee.llm.expressions import WHITE_SPACE, let, total, words
from marquee.llm.frames import checkpoint, unique_column_name, with_struct_fields
from marquee.operators.lookups import salted_join

_TEXT_EXPR = "coalesce(text, '')"
_LINES_EXPR = f"split({_TEXT_EXPR}, '\\n')"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them fall in repeated windows of ``repeat_window`` words. A line is
    boilerplate if it appears in more than ``max_line_docs`` and more than ``max_line_share`` of a
    host's documents. The share threshold is capped at ``max_spared_docs`` documents, regardless of
    host size. A document is also rejected if boilerplate removal leaves fewer than ``min_words``
    words or less than ``min_kept_share`` of its original words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_docs: int = 10
    max_line_share: float = 0.005
    min_kept_share: float = 0.3
    max_spared_docs: int = 1000


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a boilerplate-free ``clean_text`` and a ``kept`` flag to every row.

    Metrics are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``. ``kept`` is false if the document fails the base checks
    (``base_failed``) or too little remains after boilerplate removal, which is reported in
    ``n_removed_lines`` and ``n_removed_words``.

    Documents with identical text count once, so duplicates do not turn each other into boilerplate.
    Rows with a null host are grouped as one host. Null or empty text has no words and fails.
    """
    key_col = unique_column_name(docs, "key")
    boilerplate_col = unique_column_name(docs, "boilerplate")
    row_key = f"struct(doc_id, xxhash64({quoted(host_col)}, {_TEXT_EXPR}) AS content)"
    boilerplate_df = _find_boilerplate_lines(docs, host_col, row_key, rules).toDF(
        key_col, boilerplate_col
    )
    metrics_df = with_struct_fields(
        docs.withColumn(key_col, expr(row_key)), expr(_quality_metrics_expr(rules))
    )

    remaining_words = "(n_words - n_removed_words)"
    too_few_remaining = f"{remaining_words} < {rules.min_words} OR {remaining_words} < {rules.min_kept_share} * n_words"
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    retained_indices = (
        f"array_except(sequence(0, size(lines) - 1), {boilerplate_col}.number)"
    )
    clean_text_expr = let(
        f"concat_ws('\\n', transform({retained_indices}, n -> lines[n]))",
        lines=_LINES_EXPR,
    )
    return (
        metrics_df.join(boilerplate_df, key_col, "left")
        .withColumns(
            to_column_map(
                base_failed=f"n_words < {rules.min_words} OR {is_repetitive}",
                n_removed_lines=f"bigint(coalesce(array_size({boilerplate_col}), 0))",
                n_removed_words=f"coalesce({total(boilerplate_col, 'item.n_words')}, 0)",
                clean_text=f"if({boilerplate_col} IS NULL, text, {clean_text_expr})",
            )
        )
        .withColumn("kept", expr(f"NOT (base_failed OR {too_few_remaining})"))
        .drop(key_col, boilerplate_col)
    )


def _quality_metrics_expr(rules: QualityRules) -> str:
    return let(
        record(
            n_words="bigint(size(words))",
            word_chars="bigint(length(concat_ws('', words)))",
            n_symbols=f"bigint(regexp_count({_TEXT_EXPR}, {literal(_SYMBOL_PATTERN)}))",
            n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
            n_repeat_words=_count_repeated_words(rules.repeat_window),
        ),
        words=words(_TEXT_EXPR),
        lines=f"filter({_LINES_EXPR}, line -> line RLIKE {literal(f'[^{WHITE_SPACE}]')})",
    )


def _count_repeated_words(window_size: int) -> str:
    """Return a SQL expression counting the ``words`` covered by a repeated window.

    A hash check rules out most texts. For the rest, windows are sorted so duplicates are adjacent.
    """
    starts = f"sequence(0, size(words) - {window_size})"
    word_hashes = ", ".join(
        f"hashes[start + {offset}]" for offset in range(window_size)
    )
    all_distinct = let(
        f"size(array_distinct(transform({starts}, start -> xxhash64({word_hashes}))))"
        f" > size(words) - {window_size}",
        hashes="transform(words, word -> xxhash64(word))",
    )
    phrase = f"concat_ws(' ', slice(words, start + 1, {window_size}))"
    is_duplicate = (
        "this.phrase IN (get(sorted, n - 1).phrase, get(sorted, n + 1).phrase)"
    )
    newly_covered = f"least({window_size}, start - get(repeats, n - 1))"
    covered_count = let(
        total(f"transform(repeats, (start, n) -> {newly_covered})"),
        sorted=f"sort_array(transform({starts}, start -> {record(phrase=phrase, start='start')}))",
        repeats=f"sort_array(filter(sorted, (this, n) -> {is_duplicate}).start)",
    )
    return f"CASE WHEN size(words) <= {window_size} THEN 0L WHEN {all_distinct} THEN 0L ELSE {covered_count} END"


def _find_boilerplate_lines(
    docs: DataFrame, host_col: str, row_key: str, rules: QualityRules
) -> DataFrame:
    """Return the (number, n_words) of each boilerplate line, for every row that has any.

    Lines are compared after lowercasing, replacing every number with 0 and collapsing whitespace.
    """
    whitespace_pattern = literal(f"[{WHITE_SPACE}]{{2,}}|[\\x09-\\x0D]")
    masked_line = "regexp_replace(lower(line), '[0-9]+', '0')"
    line_struct = let(
        record(
            line="nullif(xxhash64(normal), xxhash64(''))",
            n_words="octet_length(normal) - octet_length(replace(normal, ' ')) + 1",
        ),
        normal=f"trim(regexp_replace({masked_line}, {whitespace_pattern}, ' '))",
    )
    hashed_df = checkpoint(
        docs.selectExpr(
            f"{row_key} AS key",
            f"xxhash64({quoted(host_col)}) AS host",
            f"transform({_LINES_EXPR}, line -> {line_struct}) AS lines",
        )
    )
    deduplicated_df = hashed_df.selectExpr(
        "host", "key.content", "lines.line AS lines"
    ).distinct()
    line_counts_df = (
        deduplicated_df.selectExpr("host", "explode(array_distinct(lines)) AS line")
        .groupBy("host", "line")
        .count()
        .filter(f"count > {rules.max_line_docs}")
    )
    host_sizes_df = hashed_df.groupBy("host").agg(
        *columns(n_docs="count(DISTINCT key.content)")
    )
    threshold = f"least({rules.max_line_share} * n_docs, {rules.max_spared_docs})"
    frequent_lines_df = line_counts_df.join(host_sizes_df, "host").filter(
        f"count > {threshold}"
    )
    lines_df = hashed_df.selectExpr(
        "key", "host", "posexplode(lines) AS (number, described)"
    )
    lines_df = lines_df.select("key", "host", "number", "described.*").filter(
        "line IS NOT NULL"
    )
    return (
        salted_join(
            lines_df,
            frequent_lines_df.select("host", "line"),
            ["host", "line"],
            ["key"],
            "inner",
        )
        .groupBy("key")
        .agg(*columns(found="collect_set(struct(number, n_words))"))
    )
