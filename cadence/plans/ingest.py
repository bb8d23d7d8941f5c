"""Plans over landed pages: what a load would read, check, apply or change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.quantiles import with_previous
from cadence.schemas import PULL_REQUEST_COLUMNS, RAW_NODE_KINDS
from cadence.sources import pages as P

DEFAULT_ORG = "orbitfox"


def read_pr_pages(pages: DataFrame) -> DataFrame:
    """One row per node of every usable search page, raw API shape, tagged with its page."""
    return P.pr_nodes(pages, ("page_id", "fetched_at"))


def validate_pr_pages(pages: DataFrame) -> DataFrame:
    """Status of every landed search page: ok, malformed, error or type_mismatch."""
    return P.classify_pr_pages(pages)


def normalize_pull_requests(pages: DataFrame) -> DataFrame:
    """Every node occurrence of usable pages mapped to the 15 stored columns, with its page_id."""
    return P.normalize(P.pr_nodes(pages, ("page_id",)), ("page_id",))


def filter_merged_scope(pages: DataFrame, org: str = DEFAULT_ORG, start=None, end=None) -> DataFrame:
    """One row per id of one organisation merged in [start, end], from its latest copy."""
    nodes = P.pr_nodes(pages, ("page_id", "fetched_at")).select(
        "id", "page_id", "fetched_at", "repository", "mergedAt"
    )
    scoped = P.in_scope(nodes, org, start, end)
    latest = P.latest_per_id(scoped, columns=["page_id", "fetched_at", "repository", "mergedAt"])
    return latest.select("id", "page_id", F.col("repository.nameWithOwner").alias("repositoryNameWithOwner"), "mergedAt")


def read_team_pages(team_pages: DataFrame) -> DataFrame:
    """One row per team node of every usable team page, tagged with its fetch and page."""
    return P.team_nodes(team_pages)


def complete_team_fetches(team_pages: DataFrame) -> DataFrame:
    """The pages of every complete team fetch: ``fetch_id, page_id, fetched_at``.

    Pages repeated within a fetch count once (latest usable copy). A fetch is
    complete when pages 1..n are all present, every page but n reports a
    next page, and page n reports none.
    """
    parsed = P.parse_team_pages(team_pages).where(F.col("status") == P.OK)
    latest = (
        parsed.groupBy("fetch_id", "page_no")
        .agg(F.max_by(F.struct("page_id", "has_next_page", "fetched_at"), F.struct("fetched_at", "page_id")).alias("_p"))
        .select("fetch_id", "page_no", "_p.*")
    )
    fetches = latest.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("page_no").alias("_lo"),
        F.max("page_no").alias("_hi"),
        F.max_by("has_next_page", "page_no").alias("_last_next"),
        F.count_if(~F.coalesce(F.col("has_next_page"), F.lit(False))).alias("_stops"),
    )
    complete = fetches.where(
        (F.col("_lo") == 1) & (F.col("_n") == F.col("_hi")) & (F.col("_last_next") == F.lit(False))
        & (F.col("_stops") == 1)
    )
    return latest.join(complete.select("fetch_id"), "fetch_id").select("fetch_id", "page_id", "fetched_at")


def latest_complete_team_listing(team_pages: DataFrame) -> DataFrame:
    """Teams of the newest complete fetch."""
    pages = complete_team_fetches(team_pages)
    chosen_pages = pages.join(pages.agg(F.max("fetch_id").alias("fetch_id")), "fetch_id").select("page_id")
    nodes = P.team_nodes(team_pages, ("page_id",))
    return nodes.join(chosen_pages, "page_id", "left_semi").select(
        "name", F.coalesce("repositories", F.struct(F.array().cast("array<struct<nameWithOwner:string>>")
                                                    .alias("nodes"))).alias("repositories")
    )


def repository_ownership_history(team_pages: DataFrame) -> DataFrame:
    """Periods in which each team listed each repository, one row per pair and unbroken run of complete fetches.

    ``valid_to`` is the time of the first complete fetch without the pair,
    NULL while the newest one still lists it.
    """
    pages = complete_team_fetches(team_pages)
    # One row per fetch: a listing of all teams is fetched about once a day.
    in_order = Window.orderBy("fetch_id")
    fetches = pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("at")).select(
        "fetch_id", "at", F.row_number().over(in_order).alias("_no"), F.lead("at").over(in_order).alias("next_at"))
    listed = P.team_nodes(team_pages, ("page_id",)).join(pages.select("page_id", "fetch_id"), "page_id").select(
        "fetch_id", F.col("name").alias("teamName"), F.explode("repositories.nodes.nameWithOwner").alias("repositoryNameWithOwner"))
    pair = ["teamName", "repositoryNameWithOwner"]
    owned = listed.dropna(subset=pair).distinct().join(fetches, "fetch_id")
    run = F.col("_no") - F.row_number().over(Window.partitionBy(*pair).orderBy("_no"))
    return owned.withColumn("_run", run).groupBy(*pair, "_run").agg(
        F.min("fetch_id").alias("first_fetch_id"), F.min_by("at", "_no").alias("valid_from"), F.max_by("next_at", "_no").alias("valid_to"),
    ).drop("_run")


def team_snapshot_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Teams and repositories the fresh listing adds to or removes from the stored snapshot."""
    old_names = stored.select(F.col("name").alias("_old")).distinct()
    new_names = fresh.select(F.col("name").alias("_new")).distinct()
    teams = old_names.join(new_names, F.col("_old") == F.col("_new"), "full_outer")
    team_changes = teams.where(F.col("_old").isNull() | F.col("_new").isNull()).select(
        F.coalesce("_new", "_old").alias("name"),
        F.when(F.col("_old").isNull(), F.lit("team_added")).otherwise(F.lit("team_removed")).alias("change"),
        F.lit(None).cast("string").alias("repositoryNameWithOwner"),
    )
    both = teams.where(F.col("_old").isNotNull() & F.col("_new").isNotNull()).select(F.col("_old").alias("name"))

    def repos(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.join(both, "name", "left_semi")
            .select("name", F.explode("repositories.nodes.nameWithOwner").alias("_r"))
            .where(F.col("_r").isNotNull())
            .distinct()
            .withColumn(tag, F.lit(True))
        )

    r = repos(stored, "_in_old").join(repos(fresh, "_in_new"), ["name", "_r"], "full_outer")
    repo_changes = r.where(F.col("_in_old").isNull() | F.col("_in_new").isNull()).select(
        "name",
        F.when(F.col("_in_old").isNull(), F.lit("repository_added")).otherwise(F.lit("repository_removed"))
        .alias("change"),
        F.col("_r").alias("repositoryNameWithOwner"),
    )
    return team_changes.unionByName(repo_changes)


def incomplete_fetches(pages: DataFrame) -> DataFrame:
    """Slice fetches with a page number lacking a usable copy, or whose last usable page says more follow.

    Expected page numbers are generated per fetch and anti-joined with the
    usable ones, so no fetch's pages are gathered into one list to compare.
    """
    status = P.parse_pr_pages(pages).select(
        "page_id", "run_id", "fetch_id", "slice_start", "slice_end", "page_no", "fetched_at", "status", "has_next_page"
    )
    per_fetch = status.groupBy("fetch_id").agg(
        F.first("run_id").alias("run_id"),
        F.min("slice_start").alias("slice_start"),
        F.max("slice_end").alias("slice_end"),
        F.count(F.lit(1)).alias("pages_landed"),
        F.max("page_no").alias("_m"),
        # The last usable page's flag; among copies of that page, the latest.
        F.max_by(F.col("has_next_page"), F.when(F.col("status") == P.OK,
                                                F.struct("page_no", "fetched_at", "page_id"))).alias("_last_next"),
    )
    ok_pages = status.where(F.col("status") == P.OK).select("fetch_id", "page_no").distinct()
    expected = per_fetch.select("fetch_id", F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("page_no"))
    missing = (
        expected.join(ok_pages, ["fetch_id", "page_no"], "left_anti")
        .groupBy("fetch_id")
        .agg(F.array_sort(F.collect_list("page_no")).alias("missing_pages"))
    )
    out = per_fetch.join(missing, "fetch_id", "left").select(
        "fetch_id", "run_id", "slice_start", "slice_end", "pages_landed",
        F.coalesce("missing_pages", F.array().cast("array<int>")).alias("missing_pages"),
        F.coalesce(F.col("_last_next"), F.lit(False)).alias("truncated"),
    )
    return out.where((F.size("missing_pages") > 0) | F.col("truncated"))


# JSON kinds the declared node schema allows, in the vocabulary of the drift report.
_DECLARED_JSON_KIND = {"string": "string", "time": "string", "integer": "number", "object": "object", "array": "array"}


def schema_drift_report(pages: DataFrame) -> DataFrame:
    """Every field path seen in nodes with its JSON kinds, flagged against the declared schema.

    Nodes are walked level by level: objects expand to their members
    (``path.member``) and arrays to their elements (``path[]``). The loop
    runs on the driver over nesting depth only; each level is a Spark plan
    over all nodes, and stops when no container is left.
    """
    parsed = P.parse_pr_pages(pages).where(F.col("_nodes").isNotNull())
    nodes = parsed.select("page_id", F.posexplode("_nodes").alias("_pos", "_val"))
    level = nodes.select("page_id", "_pos", F.lit("").alias("_path"), "_val", P.json_kind(F.col("_val")).alias("_kind"))
    found = []
    while True:
        objects = level.where(F.col("_kind") == "object").select(
            "page_id", "_pos", "_path",
            F.explode(F.try_variant_get(F.col("_val"), "$", "map<string,variant>")).alias("_key", "_child"),
        ).select(
            "page_id", "_pos",
            F.when(F.col("_path") == "", F.col("_key")).otherwise(F.concat_ws(".", "_path", "_key")).alias("_path"),
            F.col("_child").alias("_val"),
        )
        arrays = level.where(F.col("_kind") == "array").select(
            "page_id", "_pos", F.concat(F.col("_path"), F.lit("[]")).alias("_path"),
            F.explode(F.try_variant_get(F.col("_val"), "$", "array<variant>")).alias("_val"),
        )
        level = objects.unionByName(arrays).withColumn("_kind", P.json_kind(F.col("_val")))
        level = level.checkpoint() if level.sparkSession.sparkContext.getCheckpointDir() else level
        found.append(level.select("page_id", "_pos", "_path", "_kind"))
        if level.where(F.col("_kind").isin("object", "array")).limit(1).count() == 0:
            break
    seen = found[0]
    for extra in found[1:]:
        seen = seen.unionByName(extra)
    per_node = seen.distinct()
    report = per_node.groupBy(F.col("_path").alias("field_path"), F.col("_kind").alias("json_kind")).agg(
        F.count(F.lit(1)).alias("node_count"), F.count_distinct("page_id").alias("page_count")
    )
    declared = F.create_map(*[x for path, kind in RAW_NODE_KINDS.items()
                              for x in (F.lit(path), F.lit(_DECLARED_JSON_KIND[kind]))])
    want = declared[F.col("field_path")]
    return report.select(
        "field_path", "json_kind", "node_count", "page_count",
        want.isNotNull().alias("declared"),
        (want.isNotNull() & (F.col("json_kind") != F.lit("null")) & (F.col("json_kind") != want)).alias("conflict"),
    )


def reconcile_stored_with_pages(prs: DataFrame, pages: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Per fetched id: stored copies, and whether storage misses it, matches it or differs."""
    fetched = P.fetched_pull_requests(pages, org)
    f = fetched.select("id", *[F.col(c).alias(f"_f_{c}") for c in PULL_REQUEST_COLUMNS[1:]])
    stored = prs.select("id", *PULL_REQUEST_COLUMNS[1:]).withColumn("_stored", F.lit(True))
    joined = f.join(stored, "id", "left")
    names = sorted(PULL_REQUEST_COLUMNS[1:])
    aggs = [F.count_if(F.col("_stored")).alias("stored_copies")]
    for c in names:
        differs = F.col("_stored") & ~F.col(c).eqNullSafe(F.col(f"_f_{c}"))
        aggs.append(F.max(F.coalesce(differs, F.lit(False))).alias(f"_d_{c}"))
    per_id = joined.groupBy("id").agg(*aggs)
    changed = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in names]), lambda x: x.isNotNull())
    status = (
        F.when(F.col("stored_copies") == 0, F.lit("missing"))
        .when(F.size(changed) == 0, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per_id.select("id", "stored_copies", status.alias("status"), changed.alias("changed_columns"))


def pull_request_change_history(pages: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Versions of each pull request across successive fetches, with the period each was current.

    A copy starts a version when its 15 values differ from the previous copy
    in fetch order. The previous copy is found over range partitions
    (``with_previous``), so an id fetched very many times is spread over many
    tasks; the versions that remain are few per id and are numbered with an
    ordinary window.
    """
    occ = P.in_scope(
        P.normalize(P.pr_nodes(pages, ("page_id", "fetched_at")), ("page_id", "fetched_at")), org
    )
    state = F.struct(*[F.col(c) for c in PULL_REQUEST_COLUMNS])
    copies = occ.select("id", "page_id", "fetched_at", "reviews", "labelNames", state.alias("_s"))
    marked = with_previous(copies, ["id"], ["fetched_at", "page_id"], ["_s"])
    starts = marked.where(~F.col("_prev__s").eqNullSafe(F.col("_s")))
    wv = Window.partitionBy("id").orderBy("fetched_at", "page_id")
    return starts.select(
        "id",
        F.row_number().over(wv).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        "page_id",
        F.col("reviews.totalCount").alias("review_count"),
        "labelNames",
    )
