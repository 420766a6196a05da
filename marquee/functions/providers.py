"""SQL expressions for the provider directory."""

import re
from collections.abc import Mapping

from marquee.functions.json import is_json_object
from marquee.functions.sql import literal, map_codes_to_labels
from marquee.functions.text import strip

REGION = "BR"

# Suffixes that identify a provider's subscription plan or reseller channel, in match order.
PLAN_SUFFIXES = (
    " Amazon Channels",
    " Amazon Channel",
    " Apple TV Channels",
    " Apple TV Channel",
    " Apple Channels",
    " Apple Channel",
    " Plus Premium",
    " Premium",
    " Standard with Ads",
    " with Ads",
)


def canonical_name(name: str, overrides: Mapping[str, str]) -> str:
    """Normalize a provider name by removing one plan suffix, then applying the overrides."""
    suffix_pattern = rf"(?iu)(?:{'|'.join(map(re.escape, PLAN_SUFFIXES))})\z"
    return map_codes_to_labels(
        f"regexp_replace({strip(name)}, {literal(suffix_pattern)}, '')", overrides
    )


def regional_priority(priorities: str) -> str:
    """Extract the region's integer display priority from a JSON object; null if absent or invalid."""
    priority = f"from_json({priorities}, '{REGION} INT').{REGION}"
    return f"CASE WHEN {is_json_object(priorities)} THEN {priority} END"
