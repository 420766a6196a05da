"""Filter cache that avoids a model call when any client repeats a wish within one hour."""

from pyspark.sql import DataFrame

from marquee.functions.dates import MICROS_PER_SECOND, epoch_micros
from marquee.functions.sql import named
from marquee.functions.text import strip
from marquee.operators.admission import apply_rate_limit

# Maximum length of the app's input field. Longer wishes are truncated to build the cache key.
MAX_WISH_CHARS = 150
CACHE_TTL_SECONDS = 3600

NORMALIZED_WISH = f"lower({strip(f'left(preference, {MAX_WISH_CHARS})')})"
CACHE_KEY = f"md5({NORMALIZED_WISH})"


def compute_cache_hits(requests: DataFrame) -> DataFrame:
    """Return whether each search with a wish hit the cache, and which request created the entry.

    A miss creates an entry if the model generated a filter, and hits do not refresh the TTL. The
    cache is therefore modelled as a rate limit of one request per TTL, with an inclusive expiry.
    """
    searches = requests.filter("kind = 'search' AND preference IS NOT NULL").selectExpr(
        *named(
            cache_key=CACHE_KEY,
            event_id="request_id",
            at=epoch_micros("ts"),
            eligible="where_clause IS NOT NULL",
        )
    )
    limit = named(
        slots="1", span=f"bigint({CACHE_TTL_SECONDS * MICROS_PER_SECOND + 1})"
    )
    return apply_rate_limit(
        searches.distinct().selectExpr("*", *limit), ["cache_key"]
    ).selectExpr(
        "event_id AS request_id",
        "cache_key",
        *named(hit="held > 0", cached_request_id="oldest_id"),
    )
