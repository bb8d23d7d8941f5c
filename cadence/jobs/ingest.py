"""Entry points for page reading, loading and table maintenance.

Jobs that change a table never write into ``folder``. By default their
result goes to a new table location under the session's
``spark.checkpoint.dir`` and is read back; jobs that run again and again
take the location of a table to keep up to date. The range jobs default to calendar year 2024 (UTC).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.teams import teams_repositories_relation
from cadence.plans import ingest, refresh, runs
from cadence.schemas import PULL_REQUEST_COLUMNS, PULL_REQUEST_SCHEMA, RAW_NODE_SCHEMA, TEAM_SCHEMA, conform
from cadence.session import new_work_dir, prepare
from cadence.sources import layers, ndjson, store, tables
from cadence.sources import pages as P

DEFAULT_ORG = "orbitfox"
DEFAULT_START = "2024-01-01T00:00:00Z"
DEFAULT_END = "2024-12-31T23:59:59Z"


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.pr_pages(spark, folder)


def read_pr_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per node of every usable search page, raw API shape, tagged with its page."""
    return ingest.read_pr_pages(_pages(spark, folder))


def normalize_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every node occurrence of usable pages mapped to the 15 stored columns."""
    return ingest.normalize_pull_requests(_pages(spark, folder))


def quarantine_of(spark: SparkSession, table: str | None) -> str:
    """Where a load puts unusable pages: beside the table that it keeps up to date, else in a new place."""
    return f"{table}_quarantine" if table else new_work_dir(spark, "quarantine")


def quarantine(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Write unusable pages, with their page_id, reason and body, to a quarantine folder."""
    bad = P.parse_pr_pages(pages).where(F.col("status") != P.OK)
    bad.select("page_id", F.col("status").alias("reason"), "run_id", "fetch_id", "page_no", "fetched_at",
               "body").write.mode("overwrite").parquet(path)


def staged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of ``folder`` parsed once into a staging table (see ``stage_pages``)."""
    return P.stage_pages(_pages(spark, folder), new_work_dir(spark, "parsed-pages"))


def validate_pr_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landed search page: ok, malformed, error or type_mismatch."""
    pages = staged_pages(spark, folder)
    quarantine(spark, pages, new_work_dir(spark, "quarantine"))
    return ingest.validate_pr_pages(pages)


def filter_merged_scope(spark: SparkSession, folder: str, org: str = DEFAULT_ORG,
                        start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row per id of one organisation merged in [start, end], from its latest copy."""
    return ingest.filter_merged_scope(_pages(spark, folder), org, start, end)


def read_team_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per team node of every usable team page, tagged with its fetch and page."""
    prepare(spark)
    return ingest.read_team_pages(tables.team_pages(spark, folder))


def incomplete_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Slice fetches with a page number lacking a usable copy, or whose last usable page says more follow."""
    return ingest.incomplete_fetches(staged_pages(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every field path seen in nodes with its JSON kinds, flagged against the declared schema."""
    pages = _pages(spark, folder)
    from cadence.session import checkpoint_root

    checkpoint_root(spark)
    return ingest.schema_drift_report(pages)


def reconcile_stored_with_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetched id: stored copies, and whether storage misses it, matches it or differs."""
    return ingest.reconcile_stored_with_pages(tables.pull_requests(spark, folder), _pages(spark, folder))


def pull_request_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each pull request across successive fetches, with the period each was current."""
    return ingest.pull_request_change_history(_pages(spark, folder))


def team_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Teams and repositories the fresh listing adds to or removes from the stored snapshot."""
    prepare(spark)
    fresh = ingest.latest_complete_team_listing(tables.team_pages(spark, folder))
    return ingest.team_snapshot_diff(tables.teams(spark, folder), fresh)


def refresh_teams(spark: SparkSession, team_pages: DataFrame, path: str) -> DataFrame:
    """Overwrite the team table whole with the latest complete listing (empty, with schema, if none)."""
    fresh = conform(ingest.latest_complete_team_listing(team_pages), TEAM_SCHEMA)
    stage = new_work_dir(spark, "stage-teams")
    fresh.write.parquet(stage)
    spark.read.schema(TEAM_SCHEMA).parquet(stage).write.mode("overwrite").parquet(path)
    return conform(spark.read.parquet(path), TEAM_SCHEMA)


def import_teams(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Refresh the team table at ``table``, or at a new location, from the latest complete team listing, replacing it whole."""
    prepare(spark)
    return refresh_teams(spark, tables.team_pages(spark, folder), table or new_work_dir(spark, "teams"))


def scheduled_team_import(spark: SparkSession, folder: str, table: str | None = None, record: str | None = None,
                          as_of: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Bring the team table at ``table`` up to the newest complete listing fetched before as_of.

    The table and the record of the listings it has held outlive the call, and
    start at new locations by default; an absent table starts as the stored one.
    Nothing is written unless a newer listing is complete. A listing is recorded
    once it is in the table, so a call after a stop loads it again.
    """
    prepare(spark)
    table, record = table or new_work_dir(spark, "teams"), record or new_work_dir(spark, "team-listings")
    listings = "fetch_id bigint"
    if not store.path_exists(spark, table):
        spark.createDataFrame([], listings).write.mode("overwrite").parquet(record)
        tables.teams(spark, folder).write.parquet(table)
    pages = tables.team_pages(spark, folder).where(F.col("fetched_at") < F.lit(store.to_instant(as_of)))
    newest = ingest.complete_team_fetches(pages).agg(F.max("fetch_id")).first()[0]
    held = spark.read.schema(listings).parquet(record).agg(F.max("fetch_id")).first()[0] if store.path_exists(spark, record) else None
    if newest is not None and (held is None or newest > held):
        refresh_teams(spark, pages, table)
        spark.createDataFrame([(newest,)], listings).coalesce(1).write.mode("append").parquet(record)
    return conform(spark.read.parquet(table), TEAM_SCHEMA)


def working_copy(spark: SparkSession, folder: str, path: str | None = None) -> str:
    """The location of a month-partitioned table that jobs may change.

    A table that ``path`` already holds is kept as it is. Otherwise the stored
    pull requests of ``folder`` are copied there, or to a new location.
    """
    path = path or new_work_dir(spark, "pull_requests")
    if not store.path_exists(spark, path):
        store.write_stored(tables.pull_requests(spark, folder), path, mode="error")
    return path


def _with_range(spark: SparkSession, folder: str, batch: DataFrame, start, end, table: str | None = None) -> DataFrame:
    """The stored rows with a merge-time range replaced by batch: in a kept table, or written once to a new one."""
    if table is not None:
        return store.replace_range(spark, working_copy(spark, folder, table), batch, start, end)
    path = new_work_dir(spark, "pull_requests")
    kept = store.outside_range(tables.pull_requests(spark, folder), start, end)
    store.write_stored(kept.select(*PULL_REQUEST_COLUMNS).unionByName(batch.select(*PULL_REQUEST_COLUMNS)), path)
    return store.read_stored(spark, path)


# The stored table after deleting the default range, and the NDJSON round
# trip, stated in DuckDB SQL over the given tables.
DELETE_MERGED_RANGE_SQL = f"""
SELECT * FROM pull_requests
WHERE mergedAt IS NULL OR mergedAt < TIMESTAMPTZ '{DEFAULT_START}' OR mergedAt > TIMESTAMPTZ '{DEFAULT_END}'
"""
EXPORT_PULL_REQUESTS_NDJSON_SQL = "SELECT * FROM pull_requests"


def delete_merged_range(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, table: str | None = None) -> DataFrame:
    """Remove rows merged in [start, end] from the table at ``table``, or from a new copy of the stored one."""
    prepare(spark)
    return _with_range(spark, folder, spark.createDataFrame([], PULL_REQUEST_SCHEMA), start, end, table)


def load_range(spark: SparkSession, pages: DataFrame, path: str, start, end, org: str = DEFAULT_ORG) -> DataFrame:
    """Load one merge-time range from pages into a stored table, replacing what it held there.

    Unusable pages go to ``{path}_quarantine``.
    """
    quarantine(spark, pages, quarantine_of(spark, path))
    batch = P.fetched_pull_requests(pages, org, start, end)
    return store.replace_range(spark, path, batch, start, end)


def import_pull_requests(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, org: str = DEFAULT_ORG, table: str | None = None) -> DataFrame:
    """Load one merge-time range from the landed pages.

    With ``table``, the table there is updated in place, and created from the
    stored one on first use; unusable pages go to ``{table}_quarantine``.
    Otherwise the result goes to a new location.
    """
    pages = staged_pages(spark, folder)
    quarantine(spark, pages, quarantine_of(spark, table))
    return _with_range(spark, folder, P.fetched_pull_requests(pages, org, start, end), start, end, table)


def scheduled_daily_import(spark: SparkSession, folder: str, first_day: str = "2024-12-01", as_of: str = "2025-01-01",
                           table: str | None = None, record: str | None = None, org: str = DEFAULT_ORG) -> DataFrame:
    """Load every UTC day from first_day to the day before as_of that the record of loaded days lacks.

    The table and the record are kept between calls and start at new locations
    by default; an absent table starts as the stored one. Days are recorded
    once they are loaded, so a call after a stop loads them again, with the
    same result. The table is as if each day had been loaded on its own.
    """
    prepare(spark)
    table, record = working_copy(spark, folder, table), record or new_work_dir(spark, "loaded-days")
    first, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(as_of)
    done = {r["day"] for r in spark.read.parquet(record).collect()} if store.path_exists(spark, record) else set()
    missing = [day for day in (first + dt.timedelta(days=i) for i in range((end - first).days)) if day not in done]
    if missing:
        pages = staged_pages(spark, folder)
        quarantine(spark, pages, quarantine_of(spark, table))
        store.replace_days(spark, table, P.fetched_by_day(pages, missing, org), missing)
        spark.createDataFrame([(day,) for day in missing], "day date").coalesce(1).write.mode("append").parquet(record)
    return store.read_stored(spark, table)


def reindex_and_promote(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                        org: str = DEFAULT_ORG, table: str | None = None) -> DataFrame:
    """Backfill the range into a fresh staging table, then promote it into the live table.

    The live table is the one at ``table``, made from the stored one on first
    use, or a new copy. To look at the backfill before it counts, call
    ``load_range`` and ``promote`` one after the other.
    """
    pages = staged_pages(spark, folder)
    live, staging = working_copy(spark, folder, table), new_work_dir(spark, "pull_requests_reindex")
    load_range(spark, pages, staging, start, end, org)
    return promote(spark, staging, live, start, end)


def promote(spark: SparkSession, staging: str, live: str, start, end) -> DataFrame:
    """Replace the range in the live table with the staging table's rows of that range."""
    lo, hi = store.to_instant(start), store.to_instant(end)
    rows = store.read_stored(spark, staging).where(
        F.col("mergedAt").between(F.lit(lo.isoformat()).cast("timestamp"), F.lit(hi.isoformat()).cast("timestamp"))
    )
    return store.replace_range(spark, live, rows, start, end)


def upsert_pull_requests(spark: SparkSession, folder: str, org: str = DEFAULT_ORG, table: str | None = None) -> DataFrame:
    """Merge the latest copy of every fetched id into the table at ``table``, or into a new copy of the stored one."""
    pages = staged_pages(spark, folder)
    path = working_copy(spark, folder, table)
    return store.upsert_by_id(spark, path, P.fetched_pull_requests(pages, org))


def export_pull_requests_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored rows as NDJSON files and read them back with the declared schema."""
    prepare(spark)
    out = new_work_dir(spark, "export-ndjson")
    ndjson.export_ndjson(tables.pull_requests(spark, folder), out)
    return ndjson.read_ndjson(spark, out)


EXTENDED_NODE = RAW_NODE_SCHEMA.simpleString().replace(
    "repository:struct<nameWithOwner:string>", "repository:struct<nameWithOwner:string,isPrivate:boolean>"
)[:-1] + ",isDraft:boolean>"


def newly_fetched_with_new_fields(pages: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Node occurrences of usable pages, normalised, keeping the fields the API added."""
    parsed = P.parse_pr_pages(pages).where(F.col("status") == P.OK)
    nodes = parsed.select(F.explode("_nodes").alias("_node")).select(
        F.variant_get(F.col("_node"), "$", EXTENDED_NODE).alias("_n")
    ).select("_n.*")
    norm = P.normalize(nodes.withColumn("_private", F.col("repository.isPrivate")), ("isDraft", "_private"))
    scoped = P.in_scope(norm, org)
    repo = F.when(F.col("repository").isNotNull(),
                  F.struct(F.col("repository.nameWithOwner").alias("nameWithOwner"), F.col("_private").alias("isPrivate")))
    cols = [repo.alias("repository") if c == "repository" else F.col(c) for c in PULL_REQUEST_COLUMNS]
    return scoped.select(*cols, "isDraft")


def append_with_schema_evolution(spark: SparkSession, folder: str, org: str = DEFAULT_ORG, table: str | None = None) -> DataFrame:
    """Append fetched rows, with fields the API added, to the table at ``table``, or to a new copy of the stored one.

    Only the new rows are written; older files stay as they are and read the added fields as NULL.
    """
    pages = _pages(spark, folder)
    path = working_copy(spark, folder, table)
    out = store.append_evolving(spark, path, newly_fetched_with_new_fields(pages, org))
    repo = F.struct(F.col("repository.nameWithOwner").alias("nameWithOwner"),
                    F.col("repository.isPrivate").alias("isPrivate"))
    return out.select(*[repo.alias("repository") if c == "repository" else F.col(c) for c in PULL_REQUEST_COLUMNS],
                      F.col("isDraft").cast("boolean"))


def apply_import_runs(spark: SparkSession, folder: str, batch_size: int | None = None, work: str | None = None,
                      stop_after: int | None = None) -> DataFrame:
    """Replay the recorded import requests of ``folder``.

    The live table, the staging table and the list of finished requests lie
    under ``work``, a new location by default. A later call with the same
    ``work`` goes on after the last finished request.
    """
    pages = staged_pages(spark, folder)
    work = work or new_work_dir(spark, "import-runs")
    live = working_copy(spark, folder, f"{work}/pull_requests")
    return runs.replay_import_runs(spark, tables.import_runs(spark, folder), pages, live, f"{work}/pull_requests_reindex",
                                   f"{work}/state", batch_size, stop_after)


TEAM_METRICS = ("process_time_by_team_name", "process_time_history_by_team_name", "deploy_count_by_team_name")


def daily_refresh(spark: SparkSession, folder: str, day: dt.date | None = None, work: str | None = None) -> DataFrame:
    """Load one UTC day's pages, yesterday's by default, refresh the teams, and bring the metric tables and the bridge up to date.

    All tables are kept under ``work``, a new location by default. The first
    call makes them from the stored pull requests; later calls write only what
    the day can affect. If the teams' repositories have changed, the team
    tables are built anew. Returns one row per table with its row count.
    """
    work = work or new_work_dir(spark, "daily-refresh")
    day = day or (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1))
    end = day + dt.timedelta(days=1)
    prs = import_pull_requests(spark, folder, day, end, table=f"{work}/pull_requests")
    teams = import_teams(spark, folder, f"{work}/teams")
    relation, names = f"{work}/teams_repositories_relation", (*refresh.SERIES, refresh.ROWS)
    bridge = teams_repositories_relation(teams, tables.teams_to_show(spark, folder))
    if not layers.exists(spark, f"{work}/{names[-1]}"):
        refresh.store_metrics(spark, prs, bridge, end, work)
    else:
        before = spark.read.parquet(relation)
        moved = TEAM_METRICS if not (before.exceptAll(bridge).isEmpty() and bridge.exceptAll(before).isEmpty()) else ()
        refresh.refresh_metrics(spark, prs, bridge, day, end, end, work, tuple(name for name in names if name not in moved))
        refresh.store_metrics(spark, prs, bridge, end, work, moved)
    bridge.write.mode("overwrite").parquet(relation)
    counts = [(name, layers.read(spark, f"{work}/{name}").count()) for name in names]
    counts += [("teams_repositories_relation", spark.read.parquet(relation).count()), ("pull_requests", prs.count()), ("teams", teams.count())]
    return spark.createDataFrame(counts, "table string, rows bigint")
