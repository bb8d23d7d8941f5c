"""Ownership and contribution graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import is_human
from cadence.operators.graph import connected_components, weighted_ranks
from cadence.operators.teams import flatten_team_repositories

_TEAM, _REPO, _AUTHOR = "t", "r", "a"


def _node(kind: str, name) -> F.Column:
    return F.concat(F.lit(kind + "\u0001"), name)


def team_repository_clusters(teams: DataFrame) -> DataFrame:
    """Teams joined through shared repositories, directly or through other teams.

    The cluster is named by its smallest team name; it counts its teams and
    distinct repositories. A team without repositories is its own cluster.
    """
    pairs = flatten_team_repositories(teams).where(F.col("repositoryNameWithOwner").isNotNull()).distinct()
    edges = pairs.select(_node(_TEAM, F.col("teamName")).alias("src"),
                         _node(_REPO, F.col("repositoryNameWithOwner")).alias("dst"))
    team_nodes = teams.select(_node(_TEAM, F.col("name")).alias("node"), F.col("name").alias("label"))
    repo_nodes = pairs.select(_node(_REPO, F.col("repositoryNameWithOwner")).alias("node"),
                              F.lit(None).cast("string").alias("label")).distinct()
    comp = connected_components(edges, team_nodes.unionByName(repo_nodes))
    kinds = comp.select(
        F.substring_index("node", "\u0001", 1).alias("_kind"),
        F.expr("substring(node, 3)").alias("_name"),
        F.col("label").alias("cluster"),
    )
    sizes = kinds.groupBy("cluster").agg(
        F.count_if(F.col("_kind") == _TEAM).alias("cluster_teams"),
        F.count_if(F.col("_kind") == _REPO).alias("cluster_repositories"),
    )
    return (
        kinds.where(F.col("_kind") == _TEAM)
        .select(F.col("_name").alias("name"), "cluster")
        .join(sizes, "cluster")
        .select("name", "cluster", "cluster_teams", "cluster_repositories")
    )


def contributor_repository_components(prs: DataFrame) -> DataFrame:
    """Repositories grouped into components joined by shared human contributors.

    Each component is named by its smallest repository name and counts its
    repositories and logins. A repository with only bot or authorless rows
    is alone with no authors.
    """
    repos = prs.select(F.col("repository.nameWithOwner").alias("repo")).where(F.col("repo").isNotNull()).distinct()
    pairs = (
        prs.where(is_human() & F.col("author.login").isNotNull() & F.col("repository.nameWithOwner").isNotNull())
        .select(F.col("author.login").alias("login"), F.col("repository.nameWithOwner").alias("repo"))
        .distinct()
    )
    edges = pairs.select(_node(_AUTHOR, F.col("login")).alias("src"), _node(_REPO, F.col("repo")).alias("dst"))
    nodes = repos.select(_node(_REPO, F.col("repo")).alias("node"), F.col("repo").alias("label")).unionByName(
        pairs.select(_node(_AUTHOR, F.col("login")).alias("node"), F.lit(None).cast("string").alias("label")).distinct()
    )
    comp = connected_components(edges, nodes)
    kinds = comp.select(
        F.substring_index("node", "\u0001", 1).alias("_kind"),
        F.expr("substring(node, 3)").alias("_name"),
        F.col("label").alias("component"),
    )
    sizes = kinds.groupBy("component").agg(
        F.count_if(F.col("_kind") == _REPO).alias("component_repositories"),
        F.count_if(F.col("_kind") == _AUTHOR).alias("component_authors"),
    )
    return (
        kinds.where(F.col("_kind") == _REPO)
        .select(F.col("_name").alias("repositoryNameWithOwner"), "component")
        .join(sizes, "component")
        .select("repositoryNameWithOwner", "component", "component_repositories", "component_authors")
    )


def reviews_given(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """``author, reviewer, id``: who reviewed whose pull request before its merge, once each. Bots and unknown people are left out."""
    rows = prs.where(is_human() & F.col("author.login").isNotNull()).groupBy("id", F.col("author.login").alias("author")).agg(
        F.max("mergedAt").alias("_merged"))
    first = reviews.where(is_human("reviewer") & F.col("reviewer.login").isNotNull()).groupBy(
        F.col("pullRequestId").alias("id"), F.col("reviewer.login").alias("reviewer")).agg(F.min("submittedAt").alias("_first"))
    return rows.join(first, "id").where((F.col("_first") <= F.col("_merged")) & (F.col("author") != F.col("reviewer"))).select(
        "author", "reviewer", "id")


def reviewer_bottlenecks(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """How much of all work waits for each person's reviews, directly or through the people whose work they review.

    Every author passes their score on to their reviewers, by the number of pull
    requests that each reviewed.
    """
    given = reviews_given(prs, reviews)
    edges = given.groupBy("author", "reviewer").agg(F.count(F.lit(1)).alias("weight"))
    authors = prs.where(is_human()).select(F.col("author.login").alias("login")).where(F.col("login").isNotNull())
    people = authors.unionByName(given.select(F.col("reviewer").alias("login"))).distinct()
    scores = weighted_ranks(people.withColumnRenamed("login", "node"), edges.toDF("src", "dst", "weight"))
    counts = given.groupBy("reviewer").agg(F.count_distinct("author").alias("authors"), F.count_distinct("id").alias("reviewed_prs"))
    return scores.join(counts, F.col("node") == F.col("reviewer"), "left").select(
        F.col("node").alias("login"), "score", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("authors", "reviewed_prs")])
