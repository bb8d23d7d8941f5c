"""Replaying recorded import requests against the live and staging tables.

Each request replaces the merge-time range [start, end] of its target
table with the deduplicated pull requests of its own pages. Applying
requests r1 < r2 < ... in order is the same as one rewrite in which

* a stored row survives unless some request of that target covers its
  merge time, and
* a row loaded by request r survives unless a later request r' > r of the
  same target covers its merge time,

so a batch of requests becomes one declarative plan and one rewrite of
the months it touches. Finished requests are recorded after each batch,
and a restart skips them, so stopping after any batch and starting again
gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import repo_owner, utc_day
from cadence.operators.sizing import broadcast_if_small
from cadence.schemas import PULL_REQUEST_COLUMNS, PULL_REQUEST_SCHEMA, conform
from cadence.session import new_work_dir
from cadence.sources import pages as P
from cadence.sources import store

LIVE, STAGING = "live", "staging"
_ISO = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_SECONDS_PER_DAY = 86_400


def _midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(_SECONDS_PER_DAY))


def _parse_instant(text: Column) -> Column:
    s = F.trim(text)
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit("T00:00:00Z"))).otherwise(s)
    return F.try_to_timestamp(iso, F.lit(_ISO))


def parse_runs(runs: DataFrame) -> DataFrame:
    """Resolve each request: its UTC range, target table, and a rejection reason if any.

    NULL or empty dates take the defaults: end is the UTC midnight starting
    the day of ``requested_at`` and start is one day earlier. Bare dates are
    UTC midnights; offsets convert to UTC. ``use_reindex_table`` exactly "1"
    targets the staging table.
    """
    default_end = _midnight(utc_day("requested_at"))
    default_start = default_end - F.expr("INTERVAL 1 DAY")

    def resolve(col: str, default: Column) -> tuple[Column, Column]:
        given = F.col(col).isNotNull() & (F.col(col) != F.lit(""))
        parsed = _parse_instant(F.col(col))
        return F.when(given, parsed).otherwise(default), given & parsed.isNull()

    start, bad_start = resolve("start_date", default_start)
    end, bad_end = resolve("end_date", default_end)
    reason = (
        F.when(bad_start & bad_end, F.lit("unparseable start_date and end_date"))
        .when(bad_start, F.lit("unparseable start_date"))
        .when(bad_end, F.lit("unparseable end_date"))
    )
    target = F.when(F.coalesce(F.col("use_reindex_table") == F.lit("1"), F.lit(False)), F.lit(STAGING)).otherwise(
        F.lit(LIVE)
    )
    return runs.select("run_id", "requested_at", start.alias("start"), end.alias("end"), target.alias("target"),
                       reason.alias("reason"))


def run_batches(runs: DataFrame, pages: DataFrame, org: str) -> DataFrame:
    """The rows each accepted request loads: latest copy per id among its own usable pages."""
    accepted = runs.where(F.col("reason").isNull() & (F.col("start") <= F.col("end"))).select(
        "run_id", "start", "end", "target"
    )
    nodes = P.normalize(P.pr_nodes(pages, ("page_id", "fetched_at", "run_id")), ("page_id", "fetched_at", "run_id"))
    scoped = nodes.where((repo_owner(F.col("repository.nameWithOwner")) == F.lit(org)) & F.col("mergedAt").isNotNull())
    joined = scoped.join(broadcast_if_small(accepted), "run_id").where(
        (F.col("mergedAt") >= F.col("start")) & (F.col("mergedAt") <= F.col("end"))
    )
    best = F.max_by(F.struct(*[F.col(c) for c in PULL_REQUEST_COLUMNS[1:]]), F.struct("fetched_at", "page_id"))
    return joined.groupBy("target", "run_id", "id").agg(best.alias("_b")).select(
        "target", "run_id", "id", *[F.col(f"_b.{c}").alias(c) for c in PULL_REQUEST_COLUMNS[1:]]
    )


def _coverage(runs: DataFrame) -> DataFrame:
    """Every UTC day each accepted request's range touches, for an equi-join on day."""
    accepted = runs.where(F.col("reason").isNull() & (F.col("start") <= F.col("end")))
    return accepted.select(
        F.col("target").alias("_target"), F.col("run_id").alias("_by"), F.col("start").alias("_s"),
        F.col("end").alias("_e"), F.explode(F.sequence(utc_day("start"), utc_day("end"))).alias("_day"),
    )


def surviving(rows: DataFrame, coverage: DataFrame, target: str) -> DataFrame:
    """Rows (tagged ``_src`` = loading request, -1 for stored rows) no later request removes."""
    cov = broadcast_if_small(coverage.where(F.col("_target") == F.lit(target)))
    cond = (
        (utc_day("mergedAt") == F.col("_day"))
        & (F.col("_by") > F.col("_src"))
        & (F.col("mergedAt") >= F.col("_s"))
        & (F.col("mergedAt") <= F.col("_e"))
    )
    return rows.join(cov, cond, "left_anti")


def apply_runs(spark: SparkSession, runs: DataFrame, pages: DataFrame, live_path: str, staging_path: str,
               org: str = "orbitfox") -> None:
    """Apply a batch of parsed requests to the live and staging tables in one rewrite each."""
    loaded = run_batches(runs, pages, org)
    coverage = _coverage(runs)
    bounds = {
        r["target"]: (r["lo"], r["hi"])
        for r in runs.where(F.col("reason").isNull() & (F.col("start") <= F.col("end")))
        .groupBy("target").agg(F.min("start").alias("lo"), F.max("end").alias("hi")).collect()
    }
    for target, path in ((LIVE, live_path), (STAGING, staging_path)):
        if target not in bounds:
            continue
        lo, hi = bounds[target]
        new_rows = loaded.where(F.col("target") == F.lit(target)).select(
            F.col("run_id").alias("_src"), *PULL_REQUEST_COLUMNS
        )
        exists = store.path_exists(spark, path)
        m_lo, m_hi = f"{lo.year:04d}-{lo.month:02d}", f"{hi.year:04d}-{hi.month:02d}"
        if exists:
            touched = spark.read.parquet(path).where(F.col(store.PARTITION).between(m_lo, m_hi))
            months_before = {r[0] for r in touched.select(store.PARTITION).distinct().collect()}
            old = conform(touched, PULL_REQUEST_SCHEMA).withColumn("_src", F.lit(-1).cast("bigint"))
            candidates = old.unionByName(new_rows)
        else:
            months_before = set()
            candidates = new_rows
        kept = surviving(candidates, coverage, target).drop("_src")
        stage = new_work_dir(spark, "stage-runs")
        store.write_stored(kept, stage)
        if exists:
            store._swap(spark, path, stage, months_before, PULL_REQUEST_SCHEMA)
        else:
            store.write_stored(store.read_staged(spark, stage).drop(store.PARTITION), path)


def replay_import_runs(spark: SparkSession, runs: DataFrame, pages: DataFrame, live_path: str,
                       staging_path: str, state_path: str, batch_size: int | None = None,
                       stop_after: int | None = None, org: str = "orbitfox") -> DataFrame:
    """Replay requests in run_id order, resuming after the last finished one.

    Rejected requests are written to ``{state_path}/rejected``; finished
    run ids to ``{state_path}/finished`` after each committed batch.
    ``batch_size`` requests are applied per rewrite (all pending by default);
    ``stop_after`` stops after that many batches, as an interrupted run would.
    Returns the live table.
    """
    parsed = parse_runs(runs)
    parsed.where(F.col("reason").isNotNull()).select("run_id", "reason").write.mode("overwrite").parquet(
        f"{state_path}/rejected"
    )
    finished_path = f"{state_path}/finished"
    done = -1
    if store.path_exists(spark, finished_path):
        last = spark.read.parquet(finished_path).agg(F.max("run_id")).first()[0]
        done = -1 if last is None else last
    pending_ids = [r[0] for r in parsed.where(F.col("run_id") > F.lit(done)).select("run_id").orderBy("run_id").collect()]
    size = batch_size or max(len(pending_ids), 1)
    for n, i in enumerate(range(0, len(pending_ids), size)):
        if stop_after is not None and n >= stop_after:
            break
        chunk = pending_ids[i:i + size]
        batch = parsed.where(F.col("run_id").between(chunk[0], chunk[-1]))
        apply_runs(spark, batch, pages, live_path, staging_path, org)
        spark.createDataFrame([(chunk[-1],)], "run_id bigint").write.mode("append").parquet(finished_path)
    return store.read_stored(spark, live_path)
