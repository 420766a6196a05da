"""Key lookups: skew-tolerant joins, key filters and code-to-name resolution."""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from marquee.functions.sql import columns, typed_literal, to_column_map, literal, quoted
from marquee.session import shuffle_partitions
from marquee.sources.scratch import materialize

MAX_HOT_KEYS = 1000
HOT_KEY_ROWS = 10_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 10 * 2**20
MAX_INLINED_NAMES = 5000

_SAMPLE_MODULUS = 64
# Salts are hash-partitioned, so with too few they could still land in the same task.
_MIN_SALTS = 64

# Spark map lookups are linear scans, so inlined names are bucketed into many small maps.
_NUM_BUCKETS = 64
_CODE_BUCKET_EXPR = f"pmod(hash(code), {_NUM_BUCKETS})"


def sample_by_hash(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Sample rows whose ``spread_by`` hash falls in a fixed range, for estimating hot keys."""
    return rows.filter(
        f"xxhash64({', '.join(spread_by)}) BETWEEN 0 AND {2**64 // _SAMPLE_MODULUS}"
    )


def hot_keys(
    probe: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys, estimated from a :func:`sample_by_hash` sample."""
    counts = (
        probe.groupBy(*keys)
        .count()
        .filter(f"count * {_SAMPLE_MODULUS} >= {hot_key_rows}")
    )
    return counts.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS).selectExpr(*keys)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, distributing hot keys across all tasks.

    Rows with a hot key are salted by a hash of ``spread_by``, and only the table rows of hot keys
    are replicated for every salt. Hot keys are estimated from a hash sample; the estimate affects
    only partitioning, never the result. At most ``MAX_HOT_KEYS`` keys are broadcast as hot, so any
    other key accounts for no more than about a thousandth of the rows.
    """
    num_salts = max(shuffle_partitions(rows.sparkSession), _MIN_SALTS)
    hot_keys_df = hot_keys(sample_by_hash(rows, spread_by), keys, hot_key_rows)
    hot_flags = broadcast(hot_keys_df.selectExpr(*keys, "true AS _hot"))

    # Salt null keys too: they match nothing, but would still all be shuffled to one task.
    needs_salt = " OR ".join(["_hot", *(f"{key} IS NULL" for key in keys)])
    salt_expr = f"if({needs_salt}, pmod(hash({', '.join(spread_by)}), {num_salts}), 0)"
    all_salts_expr = f"explode(if(_hot, sequence(0, {num_salts - 1}), array(0)))"
    left = (
        rows.join(hot_flags, list(keys), "left")
        .withColumns(to_column_map(_salt=salt_expr))
        .drop("_hot")
    )
    right = (
        table.join(hot_flags, list(keys), "left")
        .withColumns(to_column_map(_salt=all_salts_expr))
        .drop("_hot")
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table is backed by files totalling at most ``MAX_BROADCAST_BYTES``."""
    if not (paths := [unquote(uri) for uri in table.inputFiles()]):
        return False
    files_df = table.sparkSession.read.format("binaryFile").load(paths)
    return files_df.selectExpr("sum(length)").first()[0] <= MAX_BROADCAST_BYTES


def join_stored_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a stored ``table``, optionally filtered or projected, with one row per key.

    Uses a broadcast join if the table's files total at most ``MAX_BROADCAST_BYTES``, and
    :func:`salted_join` otherwise. Neither shuffles all rows of a hot key to a single task.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)


class KeyFilter:
    """A filter for the keys a job should process, given by ``rows`` and materialized once.

    An incremental run needs only a few keys from large tables. Up to ``max_broadcast`` keys are
    broadcast to the scans; larger sets use a salted join. Either way, rows with other keys never
    reach downstream steps.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        max_broadcast: int = MAX_BROADCAST_KEYS,
    ):
        self.rows = materialize(rows)
        self._keys = list(keys)
        self._are_few = self.rows.count() <= max_broadcast

    def narrow(self, table: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Filter the table to the selected keys, using ``spread_by`` to salt hot keys."""
        keys = self.rows.selectExpr(*self._keys)
        if self._are_few:
            filtered = table.join(broadcast(keys), self._keys, "left_semi")
        else:
            filtered = salted_join(table, keys, self._keys, spread_by, "left_semi")
        return filtered.selectExpr(*map(quoted, table.columns))


class CodeNameLookup:
    """A code-to-name lookup built from (kind, code, name) rows that are unique by kind and code.

    Up to ``max_inlined`` names are inlined into the plan as map literals, so arrays of codes are
    resolved without a shuffle. Larger lookups fall back to a join.
    """

    def __init__(self, entries: DataFrame, max_inlined: int = MAX_INLINED_NAMES):
        self._entries = entries
        self._maps: dict[str, list[dict[str, str]]] | None = None
        head = entries.selectExpr("*", f"{_CODE_BUCKET_EXPR} AS bucket").take(
            max_inlined + 1
        )
        if len(head) <= max_inlined:
            self._maps = defaultdict(lambda: [{} for _ in range(_NUM_BUCKETS)])
            for entry in head:
                self._maps[entry.kind][entry.bucket][entry.code] = entry.name

    def resolve(self, rows: DataFrame, **wanted: tuple[str, str]) -> DataFrame:
        """Add an array of names for each ``column=(kind, SQL array of codes)``, preserving order.

        An unknown code resolves to a null name, and a null or empty array to a null array.
        """
        if self._maps is not None:
            return rows.withColumns(
                to_column_map(**{c: self._inlined(*wanted[c]) for c in wanted})
            )
        resolved = rows
        for column, (kind, codes) in wanted.items():
            names = self._joined(rows, kind, codes).withColumnRenamed("names", column)
            resolved = resolved.withColumns(to_column_map(_codes=codes)).join(
                names, "_codes", "left"
            )
        return resolved.drop("_codes")

    def _inlined(self, kind: str, codes: str) -> str:
        buckets = typed_literal(self._maps[kind], "ARRAY<MAP<STRING, STRING>>")
        lookup_expr = (
            f"transform({codes}, code -> {buckets}[{_CODE_BUCKET_EXPR}][code])"
        )
        return f"CASE WHEN size({codes}) > 0 THEN {lookup_expr} END"

    def _joined(self, rows: DataFrame, kind: str, codes: str) -> DataFrame:
        return (
            rows.selectExpr(f"{codes} AS _codes")
            .distinct()
            .selectExpr("_codes", "posexplode(_codes) AS (position, code)")
            .join(self._entries.filter(f"kind = {literal(kind)}"), "code", "left")
            .groupBy("_codes")
            .agg(
                *columns(names="sort_array(collect_list(struct(position, name))).name")
            )
        )
