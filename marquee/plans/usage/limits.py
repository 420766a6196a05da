"""Rate limits per client and request kind. The log may be heavily skewed toward one client."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from marquee.functions.dates import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from marquee.functions.sql import named, is_in, map_codes_to_labels
from marquee.operators.admission import apply_rate_limit
from marquee.operators.timelines import trailing_counts


class RateLimit(NamedTuple):
    requests: int
    seconds: int


# Maximum requests per client and window length in seconds, by request kind.
RATE_LIMITS = {
    "search": RateLimit(15, 3600),
    "transcribe": RateLimit(30, 3600),
    "login_failed": RateLimit(3, 60),
    "reset_code": RateLimit(1, 60),
}
RATE_LIMIT_KEY = ["client_ip", "kind"]

_MAX_REQUESTS = map_codes_to_labels(
    "kind", {kind: limit.requests for kind, limit in RATE_LIMITS.items()}, "NULL"
)
_WINDOW_SECONDS = map_codes_to_labels(
    "kind", {kind: limit.seconds for kind, limit in RATE_LIMITS.items()}, "NULL"
)
_WINDOW_MICROS = f"bigint({_WINDOW_SECONDS}) * {MICROS_PER_SECOND}"
_SECONDS_UNTIL_OLDEST_EXPIRES = f"int((oldest_at + {_WINDOW_MICROS} - at + {MICROS_PER_SECOND - 1}) DIV {MICROS_PER_SECOND})"


def _build_request_events(requests: DataFrame) -> DataFrame:
    limited = requests.filter(is_in("kind", RATE_LIMITS))
    events = limited.selectExpr(
        *RATE_LIMIT_KEY, *named(event_id="request_id", at=epoch_micros("ts"))
    )
    return events.distinct().selectExpr(
        "*", *named(slots=_MAX_REQUESTS, span=_WINDOW_MICROS)
    )


def compute_window_counts(requests: DataFrame) -> DataFrame:
    """Count the client's earlier attempts in each request's window, including rejected ones."""
    return trailing_counts(_build_request_events(requests), RATE_LIMIT_KEY).selectExpr(
        "event_id AS request_id",
        *RATE_LIMIT_KEY,
        "recent",
        *named(
            at_limit=f"recent >= {_MAX_REQUESTS}",
            expires_in=f"coalesce({_SECONDS_UNTIL_OLDEST_EXPIRES}, 0)",
        ),
    )


def evaluate_rate_limits(requests: DataFrame) -> DataFrame:
    """Return the admission decision, remaining quota and wait time for each request.

    Rejected requests do not count toward the limit.
    """
    return apply_rate_limit(
        _build_request_events(requests).selectExpr("*", "true AS eligible"),
        RATE_LIMIT_KEY,
    ).selectExpr(
        "event_id AS request_id",
        *RATE_LIMIT_KEY,
        *named(
            ts=from_epoch_micros("at"),
            admitted="admitted",
            remaining=f"{_MAX_REQUESTS} - held - if(admitted, 1, 0)",
            wait_seconds=f"if(admitted, 0, {_SECONDS_UNTIL_OLDEST_EXPIRES})",
        ),
    )
