"""Sequential reference implementations for checking Spark logic that SQL cannot express."""

import json
import math
from collections import defaultdict
from datetime import timedelta

LIMITS = {
    "search": (15, 3600),
    "transcribe": (30, 3600),
    "login_failed": (3, 60),
    "reset_code": (1, 60),
}


def deduplicate_and_sort_requests(requests: list[dict]) -> list[dict]:
    requests_by_id = {request["request_id"]: request for request in requests}
    return sorted(
        requests_by_id.values(),
        key=lambda request: (request["ts"], request["request_id"]),
    )


def rate_limit_decisions(requests: list[dict]) -> list[dict]:
    history, decisions = defaultdict(list), []
    for request in deduplicate_and_sort_requests(requests):
        limit, window_seconds = LIMITS[request["kind"]]
        now, window = request["ts"], timedelta(seconds=window_seconds)
        admissions = history[request["client_ip"], request["kind"]]
        in_window = [ts for ts in admissions if now - ts < window]
        admitted = len(in_window) < limit
        retry_after = timedelta() if admitted else in_window[0] + window - now
        if admitted:
            admissions.append(now)
        decisions.append(
            {name: request[name] for name in ("request_id", "client_ip", "kind", "ts")}
            | {
                "admitted": admitted,
                "remaining": limit - len(in_window) - admitted,
                "wait_seconds": math.ceil(retry_after.total_seconds()),
            }
        )
    return decisions


def client_totals(requests: list[dict]) -> list[dict]:
    totals = {}
    for decision in rate_limit_decisions(requests):
        client = {name: decision[name] for name in ("client_ip", "kind")}
        total = totals.setdefault(
            tuple(client.values()), client | {"admitted": 0, "refused": 0}
        )
        total["admitted" if decision["admitted"] else "refused"] += 1
        if decision["admitted"]:
            total["last_admitted_at"] = decision["ts"]
    return list(totals.values())


def spend(costs: list[int], budget: int) -> list[tuple[bool, int]]:
    decisions = []
    for cost in costs:
        admitted = cost <= budget
        budget -= cost if admitted else 0
        decisions.append((admitted, budget))
    return decisions


def components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    component_by_node = {}
    for u, v in edges:
        merged = component_by_node.get(u, frozenset([u])) | component_by_node.get(
            v, frozenset([v])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_nearest_sources(edges: list[tuple], sources: list) -> dict:
    """Map each reachable node to its minimum (hops, source), relaxing edges until convergence."""
    nearest = {source: (0, source) for source in sources}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                if dst not in nearest or candidate < nearest[dst]:
                    nearest[dst], changed = candidate, True
    return nearest


def parse_reply_reasons(reply: str | None) -> dict[int, str]:
    text = (reply or "").strip()
    if text.startswith("```"):
        text = text[text.find("\n") + 1 :]
        text = text[: text.rfind("```")] if "```" in text else text
    try:
        parsed = json.loads(text)
    except ValueError:
        return {}
    items = parsed.get("titles") if isinstance(parsed, dict) else parsed
    reasons = {}
    for item in items if isinstance(items, list) else []:
        position = str(item.get("id")) if isinstance(item, dict) else ""
        if position.isascii() and position.isdigit() and int(position) < 15:
            reason = item.get("reason")
            reasons[int(position)] = reason if isinstance(reason, str) else ""
    return reasons
