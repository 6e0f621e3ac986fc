"""Pure-Python reference implementations for verifying Spark results, written for clarity over speed."""

import re
from collections import defaultdict
from collections.abc import Hashable, Iterable

from tests.support import read_table_rows

DETAIL_FIELDS = ("bank_account", "email", "phone")

# Extraction patterns for the four invoice fields, using Python's Unicode-aware regex semantics.
PATTERNS = {
    "name": r"^([^\n\r]+)",
    "phone": r"(\d{3}-\d{3}-\d{4})",
    "email": r"(\S+@\S+)",
    "bank_account": r"IBAN (\d+)",
}


def fields_of(text: str | None) -> dict[str, str | None]:
    return {
        field: next(iter(re.findall(f"(?m){pattern}", text or "")), None)
        for field, pattern in PATTERNS.items()
    }


def normalize_detail(row: dict, field: str) -> str:
    value = str(row[field]).strip()
    return value.lower() if field == "email" else value


def usable_details(row: dict) -> set[tuple[str, str]]:
    normalized = {(field, normalize_detail(row, field)) for field in DETAIL_FIELDS}
    return {
        (field, value)
        for field, value in normalized
        if re.search("@" if field == "email" else "[1-9]", value)
    }


def invoices(data_dir: str, table_name: str = "invoice_fields") -> dict[int, dict]:
    """Return invoices by ID, each with its four fields, join ``key``, matched ``vendor`` and result ``code``."""
    vendors = sorted(
        read_table_rows(data_dir, "vendor_master"), key=lambda row: -row["vendor_id"]
    )
    vendors_by_key = {
        row["name"].lower(): row for row in vendors if row["name"] is not None
    }
    invoices_by_id = {
        row["invoice_id"]: row for row in read_table_rows(data_dir, table_name)
    }
    for row in invoices_by_id.values():
        row.update(fields_of(row["text"]) if "text" in row else {})
        row["key"] = None if row["name"] is None else row["name"].strip().lower()
        row["vendor"] = vendor = vendors_by_key.get(row["key"])
        if vendor:
            matches = [
                normalize_detail(row, field) == normalize_detail(vendor, field)
                for field in DETAIL_FIELDS
            ]
            row["code"] = 1 if all(matches) else 2 + matches.index(False)
        else:
            row["code"] = 0 if row["key"] is None else -1
    return invoices_by_id


def edit_distance(a: str, b: str, limit: int = 3) -> int:
    """Return the Levenshtein distance between two strings, capped at ``limit``."""
    first_mismatch = next(
        (i for i, pair in enumerate(zip(a, b, strict=False)) if pair[0] != pair[1]),
        None,
    )
    if first_mismatch is None or not limit:
        return min(abs(len(a) - len(b)), limit)
    a, b = a[first_mismatch:], b[first_mismatch:]
    suffix_pairs = [(a[1:], b[1:]), (a[1:], b), (a, b[1:])]
    return 1 + min(edit_distance(*suffixes, limit - 1) for suffixes in suffix_pairs)


def build_adjacency(memberships: Iterable[tuple[int, Hashable]]) -> dict[int, set[int]]:
    nodes_by_key = defaultdict(set)
    adjacency = defaultdict(set)
    for node, key in memberships:
        nodes_by_key[key].add(node)
    for nodes in nodes_by_key.values():
        for node in nodes:
            adjacency[node] |= nodes - {node}
    return adjacency


def nearest(
    graph: dict[int, set[int]], sources: Iterable[int]
) -> dict[int, tuple[int, int]]:
    """Return ``(hops, nearest source)`` for each reachable node, using multi-source breadth-first search."""
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for neighbor in graph.get(node, set()) - visited.keys():
            visited[neighbor] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbor)
    return visited


def components(graph: dict[int, set[int]], nodes: Iterable[int]) -> list[set[int]]:
    connected_components, visited = [], set()
    for node in nodes:
        if node not in visited:
            connected_components.append(set(nearest(graph, [node])))
            visited |= connected_components[-1]
    return connected_components
