"""Greedy budget allocation: an item is admitted if it fits, and rejected items cost nothing.

The rule is sequential, but it can only admit a few items. The remaining budget never increases, so
once an item is rejected, all later items with the same cost are too. Only the first
``budget // cost`` items of each cost are therefore candidates: about ``budget * ln(budget)`` per
run, regardless of the run's size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from marquee.functions.sql import columns, to_column_map, named
from marquee.operators.lookups import MAX_BROADCAST_KEYS
from marquee.session import shuffle_partitions
from marquee.sources.scratch import materialize


def build_budget_ledger(
    items: DataFrame, run_keys: Sequence[str], budget: int
) -> DataFrame:
    """Build a ``ledger`` per run with each admitted item's ``turn`` and the ``remaining`` budget.

    Items must have a positive integer ``cost`` and a sortable ``turn`` that is unique within a run.
    """
    salt_expr = f"pmod(hash(turn), {shuffle_partitions(items.sparkSession)})"
    candidates = items.selectExpr(*run_keys, "turn", "cost").filter(f"cost <= {budget}")
    # The salted pass prunes heavily skewed costs before their rows are shuffled to a single task.
    for partition_by in (["cost", *run_keys, salt_expr], ["cost", *run_keys]):
        rank_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY turn)"
        )
        candidates = candidates.withColumns(to_column_map(place=rank_expr))
        candidates = candidates.filter(f"place <= {budget} DIV cost")

    remaining_expr = f"coalesce(try_element_at(ledger, -1).remaining, {budget})"
    entry_expr = f"struct(item.turn AS turn, {remaining_expr} - item.cost AS remaining)"
    entry_type = (
        f"STRUCT<turn {items.schema['turn'].dataType.simpleString()}, remaining INT>"
    )
    ledger_expr = f"""aggregate(
        sort_array(collect_list(struct(turn, cost))),
        CAST(array() AS ARRAY<{entry_type}>),
        (ledger, item) -> if(item.cost <= {remaining_expr}, array_append(ledger, {entry_expr}), ledger))"""
    return candidates.groupBy(*run_keys).agg(*columns(ledger=ledger_expr))


def apply_budget(items: DataFrame, run_keys: Sequence[str], budget: int) -> DataFrame:
    """Add an ``admitted`` flag to each item, along with the budget ``remaining`` after its turn.

    A range join finds the balance in effect at each item's turn. A run has at most ``budget``
    balances, so they are broadcast unless there are very many runs, which keeps a large run
    distributed across tasks.
    """
    ledgers = build_budget_ledger(items, run_keys, budget)
    entries = ledgers.selectExpr("*", "posexplode(ledger) AS (place, entry)")
    balances = materialize(
        entries.selectExpr(
            *(f"{key} AS _run_{key}" for key in run_keys),
            *named(_since="entry.turn", _until="get(ledger, place + 1).turn"),
            "entry.remaining AS _balance",
        )
    )
    if balances.count() <= MAX_BROADCAST_KEYS:
        balances = broadcast(balances)
    key_conditions = [f"{key} <=> _run_{key}" for key in run_keys]
    join_condition = " AND ".join(
        [*key_conditions, "turn >= _since", "(_until IS NULL OR turn < _until)"]
    )
    decision_exprs = named(
        admitted="turn <=> _since", remaining=f"coalesce(_balance, {budget})"
    )
    return items.join(balances, expr(join_condition), "left").selectExpr(
        *items.columns, *decision_exprs
    )
