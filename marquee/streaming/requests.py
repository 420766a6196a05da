"""Incremental updates to rate-limit decisions and per-client totals from the request log."""

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map, literal
from marquee.operators.lookups import KeyFilter
from marquee.plans.run import Run
from marquee.plans.usage.limits import RATE_LIMIT_KEY, RATE_LIMITS, evaluate_rate_limits
from marquee.sources.schemas import declare_table
from marquee.streaming.runner import process_available_batches
from marquee.streaming.versions import VersionedTable

_REQUEST_COLUMNS = [*RATE_LIMIT_KEY, "request_id", "ts"]
_DECISION_COLUMNS = (
    "client_ip, kind, request_id BIGINT, ts TIMESTAMP_NTZ, admitted BOOLEAN"
)
_TOTALS_COLUMNS = (
    "client_ip, kind, admitted BIGINT, refused BIGINT, last_admitted_at TIMESTAMP_NTZ"
)
_LONGEST_WINDOW = (
    f"INTERVAL {max(limit.seconds for limit in RATE_LIMITS.values())} SECONDS"
)

DECISIONS = VersionedTable(
    declare_table(
        "live/request_decisions",
        f"{_DECISION_COLUMNS}, batch BIGINT, day DATE",
        ["day"],
    ),
    ["request_id"],
    ["batch"],
)
DAILY_TOTALS = VersionedTable(
    declare_table(
        "live/daily_client_totals", f"{_TOTALS_COLUMNS}, batch BIGINT, day DATE"
    ),
    [*RATE_LIMIT_KEY, "day"],
    ["batch"],
)
CLIENT_TOTALS = VersionedTable(
    declare_table("live/client_totals", f"{_TOTALS_COLUMNS}, batch BIGINT"),
    RATE_LIMIT_KEY,
    ["batch"],
)


def follow_rate_limits(run: Run, requests: DataFrame) -> None:
    """Maintain per-request rate-limit decisions and per-client admitted and refused totals.

    Requests are evaluated in event-time order, so a late one may change later decisions. Each batch
    therefore replays its clients' requests from each client's earliest new request, seeded with
    the requests admitted in the preceding window. Nothing is written for other clients, and
    decision partitions older than the lookback window are not read.
    """
    warehouse = run.warehouse
    daily_aggs = columns(
        admitted="count_if(admitted)",
        refused="count_if(NOT admitted)",
        last_admitted_at="max(ts) FILTER (WHERE admitted)",
    )
    total_aggs = columns(
        admitted="sum(admitted)",
        refused="sum(refused)",
        last_admitted_at="max(last_admitted_at)",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        client_filter = KeyFilter(
            batch_df.groupBy(*RATE_LIMIT_KEY).agg(*columns(since="min(ts)")),
            RATE_LIMIT_KEY,
        )
        start_date = client_filter.rows.selectExpr(
            f"date(min(since) - {_LONGEST_WINDOW})"
        ).first()[0]
        if start_date is None:
            return

        def read_recent_decisions() -> DataFrame:
            decisions_df = DECISIONS.current(
                warehouse, client_filter, f"day >= {literal(start_date)}"
            )
            return decisions_df.join(client_filter.rows, RATE_LIMIT_KEY)

        def append_with_batch_id(table: VersionedTable, df: DataFrame) -> None:
            table.append(warehouse, df.withColumns(to_column_map(batch=str(batch_id))))

        replay_predicate = f"ts >= since OR admitted AND ts > since - {_LONGEST_WINDOW}"
        replay_df = (
            read_recent_decisions()
            .filter(replay_predicate)
            .selectExpr(*_REQUEST_COLUMNS)
            .unionByName(batch_df)
        )
        append_with_batch_id(
            DECISIONS,
            evaluate_rate_limits(replay_df).withColumns(to_column_map(day="date(ts)")),
        )
        affected_days_df = read_recent_decisions().filter("day >= date(since)")
        append_with_batch_id(
            DAILY_TOTALS,
            affected_days_df.groupBy("day", *RATE_LIMIT_KEY).agg(*daily_aggs),
        )
        daily_totals_df = DAILY_TOTALS.current(warehouse, client_filter)
        append_with_batch_id(
            CLIENT_TOTALS, daily_totals_df.groupBy(*RATE_LIMIT_KEY).agg(*total_aggs)
        )

    process_available_batches(
        warehouse, "rate_limits", requests.selectExpr(*_REQUEST_COLUMNS), process_batch
    )
