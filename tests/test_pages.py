"""Page readers against a brute-force Python version, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.plans import ingest
from cadence.sources import tables
from tests import brute_pages as R


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def page_rows(spark, folder):
    return [r.asDict() for r in tables.pr_pages(spark, folder).collect()]


def test_validate_pr_pages(spark, folder, page_rows):
    got = {r["page_id"]: tuple(r)[1:] for r in ingest.validate_pr_pages(tables.pr_pages(spark, folder)).collect()}
    status = {}
    for p in page_rows:
        s, nodes, has_next = R.classify(p["body"])
        status[p["page_id"]] = (s, None if nodes is None else len(nodes), has_next if s == "ok" else None)
    ok_at = {}
    for p in page_rows:
        if status[p["page_id"]][0] == "ok":
            key = (p["fetch_id"], p["page_no"])
            ok_at[key] = max(ok_at.get(key, p["fetched_at"]), p["fetched_at"])
    want = {}
    for p in page_rows:
        last_ok = ok_at.get((p["fetch_id"], p["page_no"]))
        want[p["page_id"]] = status[p["page_id"]] + (last_ok is not None and last_ok > p["fetched_at"],)
    assert got == want
    assert {v[0] for v in want.values()} >= {"ok"}


def test_read_and_normalize_pr_pages(spark, folder, page_rows):
    pages = tables.pr_pages(spark, folder)
    want = sorted((pid, R.normalize(n)["id"], R.normalize(n)["mergedAt"], tuple(R.normalize(n)["labelNames"]),
                   R.normalize(n)["firstCommittedAt"]) for pid, _, _, n in R.usable_nodes(page_rows))
    got = sorted((r["page_id"], r["id"], r["mergedAt"], tuple(r["labelNames"]), r["firstCommittedAt"])
                 for r in ingest.normalize_pull_requests(pages).collect())
    assert got == want
    raw = ingest.read_pr_pages(pages)
    assert raw.count() == len(want)
    assert "commits" in raw.columns and "labels" in raw.columns


def test_filter_merged_scope(spark, folder, page_rows):
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 30, 23, 59, 59)
    items = []
    for pid, fetched, _, n in R.usable_nodes(page_rows):
        row = R.normalize(n)
        if R.in_scope(row, "orbitfox", lo, hi):
            items.append(((fetched, pid), row["id"], (pid, row["repository"][0], row["mergedAt"])))
    want = sorted((k,) + v for k, v in R.latest_by_id(items).items())
    got = sorted(tuple(r) for r in ingest.filter_merged_scope(
        tables.pr_pages(spark, folder), "orbitfox", "2024-01-01T00:00:00Z", "2024-06-30T23:59:59Z").collect())
    assert got == want
    assert len(want) > 0


def test_team_pages(spark, folder):
    team_pages = tables.team_pages(spark, folder)
    rows = [r.asDict() for r in team_pages.collect()]
    want = []
    for p in rows:
        s, nodes, _ = R.classify(p["body"], "organization.teams.nodes", "organization.teams.pageInfo", check=False)
        if s == "ok":
            for n in nodes:
                repos = R._get(n, "repositories.nodes")
                want.append((p["page_id"], n.get("name"), None if repos is None else
                             tuple(x.get("nameWithOwner") for x in repos)))
    got = [(r["page_id"], r["name"], None if r["repositories"] is None else
            tuple(x["nameWithOwner"] for x in r["repositories"]["nodes"]))
           for r in ingest.read_team_pages(team_pages).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(len(x[2] or ()) > 100 for x in got)


def test_schema_drift_flags_string_counts(spark, folder):
    report = {(r["field_path"], r["json_kind"]): r for r in
              ingest.schema_drift_report(tables.pr_pages(spark, folder)).collect()}
    assert report[("id", "string")]["declared"] is True
    assert report[("labels.nodes[].name", "string")]["conflict"] is False
    for (path, kind), r in report.items():
        if path == "additions" and kind == "string":
            assert r["conflict"] is True
    extra = [k for k, r in report.items() if not r["declared"]]
    assert ("isDraft", "boolean") in extra or ("repository.isPrivate", "boolean") in extra


def test_change_history(spark, folder, page_rows):
    items = []
    for pid, fetched, _, n in R.usable_nodes(page_rows):
        row = R.normalize(n)
        if R.in_scope(row, "orbitfox"):
            items.append((row["id"], fetched, pid, tuple(str(row[c]) for c in sorted(row))))
    items.sort()
    want = []
    by_id = {}
    for pid_, fetched, page, st in items:
        by_id.setdefault(pid_, []).append((fetched, page, st))
    for pid_, occ in by_id.items():
        versions = []
        prev = None
        for fetched, page, st in occ:
            if st != prev:
                versions.append((fetched, page))
            prev = st
        for i, (fetched, page) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append((pid_, i + 1, fetched, nxt, page))
    got = [(r["id"], r["version"], r["valid_from"], r["valid_to"], r["page_id"])
           for r in ingest.pull_request_change_history(tables.pr_pages(spark, folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(v[1] > 1 for v in want)


def _stored_bag(rows):
    return sorted((r["id"], r["mergedAt"], r["reviews"][0] if r["reviews"] else None,
                   tuple(r["labelNames"] or ()), r["title"]) for r in rows)


def test_import_and_upsert_match_brute_force(spark, folder, page_rows):
    from cadence.jobs import ingest as jobs
    from cadence.sources import store

    stored = tables.pull_requests(spark, folder).collect()
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59)
    items, every = [], []
    for pid, fetched, _, n in R.usable_nodes(page_rows):
        row = R.normalize(n)
        if R.in_scope(row, "orbitfox"):
            every.append(((fetched, pid), row["id"], row))
            if R.in_scope(row, "orbitfox", lo, hi):
                items.append(((fetched, pid), row["id"], row))
    batch = R.latest_by_id(items)
    kept = [r for r in stored if r["mergedAt"] is None or r["mergedAt"] < lo or r["mergedAt"] > hi]
    want = _stored_bag([r.asDict() for r in kept] + list(batch.values()))
    got = _stored_bag(jobs.import_pull_requests(spark, folder).collect())
    assert got == want

    fetched = R.latest_by_id(every)
    want_up = _stored_bag([r.asDict() for r in stored if r["id"] not in fetched] + list(fetched.values()))
    path = jobs.working_copy(spark, folder)
    from cadence.sources import pages as Pg

    got_up = _stored_bag(store.upsert_by_id(spark, path, Pg.fetched_pull_requests(tables.pr_pages(spark, folder))).collect())
    assert got_up == want_up


def test_reconcile_matches_brute_force(spark, folder, page_rows):
    stored = [r.asDict(recursive=True) for r in tables.pull_requests(spark, folder).collect()]
    every = []
    for pid, fetched, _, n in R.usable_nodes(page_rows):
        row = R.normalize(n)
        if R.in_scope(row, "orbitfox"):
            every.append(((fetched, pid), row["id"], row))
    fetched = R.latest_by_id(every)

    def canon(r):
        a = r["author"]
        author = None if a is None else (tuple(a.values()) if isinstance(a, dict) else a)
        repo = r["repository"]
        repo = None if repo is None else (tuple(repo.values()) if isinstance(repo, dict) else repo)
        rev = r["reviews"]
        rev = None if rev is None else (tuple(rev.values()) if isinstance(rev, dict) else rev)
        out = dict(r)
        out.update(author=author, repository=repo, reviews=rev,
                   labelNames=None if r["labelNames"] is None else tuple(r["labelNames"]))
        return out

    by_id = {}
    for r in stored:
        by_id.setdefault(r["id"], []).append(canon(r))
    want = {}
    for pid, row in fetched.items():
        f = canon(row)
        copies = by_id.get(pid, [])
        changed = sorted({c for s in copies for c in f if c != "id" and s[c] != f[c]})
        status = "missing" if not copies else ("same" if not changed else "changed")
        want[pid] = (len(copies), status, changed)
    got = {r["id"]: (r["stored_copies"], r["status"], list(r["changed_columns"])) for r in
           ingest.reconcile_stored_with_pages(tables.pull_requests(spark, folder), tables.pr_pages(spark, folder)).collect()}
    assert got == want
    assert {v[1] for v in want.values()} >= {"same"}


def test_incomplete_fetches(spark, folder, page_rows):
    fetches = {}
    for p in page_rows:
        fetches.setdefault(p["fetch_id"], []).append(p)
    want = {}
    for fid, pages in fetches.items():
        top = max(p["page_no"] for p in pages)
        usable = [(p, R.classify(p["body"])) for p in pages]
        usable = [(p, c) for p, c in usable if c[0] == "ok"]
        have = {p["page_no"] for p, _ in usable}
        missing = [n for n in range(1, top + 1) if n not in have]
        truncated = False
        if usable:
            last = max(usable, key=lambda pc: (pc[0]["page_no"], pc[0]["fetched_at"], pc[0]["page_id"]))
            truncated = bool(last[1][2])
        if missing or truncated:
            want[fid] = (pages[0]["run_id"], len(pages), missing, truncated)
    got = {r["fetch_id"]: (r["run_id"], r["pages_landed"], list(r["missing_pages"]), r["truncated"])
           for r in ingest.incomplete_fetches(tables.pr_pages(spark, folder)).collect()}
    assert got == want and want


def test_team_listing_and_diff(spark, folder):
    team_pages = [r.asDict() for r in tables.team_pages(spark, folder).collect()]
    latest = {}
    for p in team_pages:
        status, nodes, has_next = R.classify(p["body"], "organization.teams.nodes", "organization.teams.pageInfo",
                                             check=False)
        if status != "ok":
            continue
        key = (p["fetch_id"], p["page_no"])
        if key not in latest or (p["fetched_at"], p["page_id"]) > latest[key][0]:
            latest[key] = ((p["fetched_at"], p["page_id"]), nodes, has_next)
    by_fetch = {}
    for (fid, no), (_, nodes, has_next) in latest.items():
        by_fetch.setdefault(fid, {})[no] = (nodes, has_next)
    complete = [fid for fid, pages in by_fetch.items()
                if sorted(pages) == list(range(1, len(pages) + 1))
                and all(pages[n][1] is True for n in range(1, len(pages)))
                and pages[len(pages)][1] is False]
    want = {}
    if complete:
        for nodes, _ in by_fetch[max(complete)].values():
            for n in nodes:
                repos = R._get(n, "repositories.nodes") or []
                want[n["name"]] = [x["nameWithOwner"] for x in repos]
    got = {r["name"]: [x["nameWithOwner"] for x in r["repositories"]["nodes"]]
           for r in ingest.latest_complete_team_listing(tables.team_pages(spark, folder)).collect()}
    assert got == want
    stored = {r["name"]: {x["nameWithOwner"] for x in r["repositories"]["nodes"] or [] if x and x["nameWithOwner"]}
              for r in tables.teams(spark, folder).collect()}
    diff = set()
    for name in set(stored) | set(want):
        if name not in stored:
            diff.add((name, "team_added", None))
        elif name not in want:
            diff.add((name, "team_removed", None))
        else:
            new = {x for x in want[name] if x}
            diff |= {(name, "repository_added", x) for x in new - stored[name]}
            diff |= {(name, "repository_removed", x) for x in stored[name] - new}
    got_diff = {tuple(r) for r in ingest.team_snapshot_diff(
        tables.teams(spark, folder), ingest.latest_complete_team_listing(tables.team_pages(spark, folder))).collect()}
    assert got_diff == diff


def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def test_schema_drift_report_counts(spark, folder, page_rows):
    import json

    seen = {}
    for p in page_rows:
        try:
            page = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(page, dict):
            continue
        nodes = R._wrapped(page, "search.nodes")
        if nodes is None:
            continue
        for pos, n in enumerate(nodes):
            found = set()

            def walk(value, path):
                if path:
                    found.add((path, _kind(value)))
                if isinstance(value, dict):
                    for k, v in value.items():
                        walk(v, f"{path}.{k}" if path else k)
                elif isinstance(value, list):
                    for v in value:
                        walk(v, f"{path}[]")

            walk(n, "")
            for key in found:
                seen.setdefault(key, set()).add((p["page_id"], pos))
    want = {k: (len(v), len({pid for pid, _ in v})) for k, v in seen.items()}
    got = {(r["field_path"], r["json_kind"]): (r["node_count"], r["page_count"])
           for r in ingest.schema_drift_report(tables.pr_pages(spark, folder)).collect()}
    assert got == want
