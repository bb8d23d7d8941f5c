"""A plain-Python statement of how landed pages are judged and unpacked.

Slow and single-threaded on purpose: it is the brute-force counterpart of
the Spark page readers, used only by the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from cadence.schemas import RAW_NODE_KINDS

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$")


def parse_time(text: str) -> dt.datetime:
    t = text.replace("Z", "+00:00")
    v = dt.datetime.fromisoformat(t)
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _get(obj, path: str):
    cur = obj
    for part in path.split(".") if path else []:
        if not isinstance(cur, dict):
            return None
        cur = cur.get(part)
    return cur


def _kind_ok(v, kind: str) -> bool:
    if v is None:
        return True
    if kind == "string":
        return isinstance(v, str)
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "object":
        return isinstance(v, dict)
    if kind == "array":
        return isinstance(v, list)
    if kind == "time":
        if not isinstance(v, str) or not _ISO.match(v):
            return False
        try:
            parse_time(v)
            return True
        except ValueError:
            return False
    raise ValueError(kind)


def node_ok(node) -> bool:
    for path, kind in RAW_NODE_KINDS.items():
        if "[]" in path:
            continue
        if not _kind_ok(_get(node, path), kind):
            return False
    for list_path in ("commits.nodes", "labels.nodes"):
        elems = _get(node, list_path)
        if not isinstance(elems, list):
            continue
        inner = {p[len(list_path) + 3:]: k for p, k in RAW_NODE_KINDS.items() if p.startswith(list_path + "[]")}
        for e in elems:
            for sub, kind in inner.items():
                if not _kind_ok(_get(e, sub) if sub else e, kind):
                    return False
    return True


def _wrapped(page: dict, path: str):
    top = _get(page, path)
    if isinstance(top, list):
        return top
    data = _get(page, "data." + path)
    return data if isinstance(data, list) else None


def _errors(page: dict) -> bool:
    e = page.get("errors")
    if e is None:
        return False
    if isinstance(e, bool):
        return e
    if isinstance(e, (int, float)):
        return True
    return len(e) > 0


def classify(body: str, nodes_path: str = "search.nodes", info_path: str = "search.pageInfo", check=True):
    """(status, nodes or None, hasNextPage or None)."""
    try:
        page = json.loads(body)
    except (ValueError, TypeError):
        return "malformed", None, None
    if not isinstance(page, dict):
        return "malformed", None, None
    nodes = _wrapped(page, nodes_path)
    if _errors(page) or nodes is None:
        return "error", None, None
    if check and not all(node_ok(n) for n in nodes):
        return "type_mismatch", None, None
    info = _get(page, info_path)
    if info is None:
        info = _get(page, "data." + info_path)
    has_next = info.get("hasNextPage") if isinstance(info, dict) else None
    return "ok", nodes, has_next if isinstance(has_next, bool) else None


def normalize(node: dict) -> dict:
    """The 15 stored columns of one raw node."""
    def t(v):
        return None if v is None else parse_time(v)

    author = node.get("author")
    commits = _get(node, "commits.nodes") or []
    first = commits[0] if commits else None
    labels = _get(node, "labels.nodes")
    return {
        "id": node.get("id"),
        "title": node.get("title"),
        "author": None if author is None else (author.get("login"), author.get("__typename")),
        "url": node.get("url"),
        "createdAt": t(node.get("createdAt")),
        "mergedAt": t(node.get("mergedAt")),
        "additions": node.get("additions"),
        "deletions": node.get("deletions"),
        "firstCommittedAt": t(_get(first, "commit.authoredDate")) if isinstance(first, dict) else None,
        "number": node.get("number"),
        "repository": None if node.get("repository") is None else (_get(node, "repository.nameWithOwner"),),
        "baseRefName": node.get("baseRefName"),
        "headRefName": node.get("headRefName"),
        "reviews": None if node.get("reviews") is None else (_get(node, "reviews.totalCount"),),
        "labelNames": [] if labels is None else [x.get("name") if isinstance(x, dict) else None for x in labels],
    }


def usable_nodes(pages):
    """(page_id, fetched_at, run_id, node) for every node of every usable page."""
    out = []
    for p in pages:
        status, nodes, _ = classify(p["body"])
        if status == "ok":
            for n in nodes:
                out.append((p["page_id"], p["fetched_at"], p["run_id"], n))
    return out


def in_scope(row: dict, org: str, lo=None, hi=None) -> bool:
    repo = (row["repository"] or (None,))[0]
    if repo is None or repo.split("/", 1)[0] != org or row["mergedAt"] is None:
        return False
    return (lo is None or row["mergedAt"] >= lo) and (hi is None or row["mergedAt"] <= hi)


def latest_by_id(items):
    """items: (order key, id, row) -> {id: row} keeping the greatest order key."""
    best = {}
    for key, pid, row in items:
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, row)
    return {pid: row for pid, (key, row) in best.items()}
