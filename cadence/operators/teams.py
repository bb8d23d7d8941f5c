"""Team ownership: the allow-list, the team-to-repository bridge and its joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.sizing import broadcast_if_small


def flatten_team_repositories(teams: DataFrame) -> DataFrame:
    """One row per team and listed repository, for every stored team.

    A team whose list is empty or NULL gives no row; a repository listed twice
    gives two rows; a NULL element gives a NULL repository name.
    """
    return teams.select(
        F.col("name").alias("teamName"),
        F.explode(F.col("repositories.nodes")).alias("_node"),
    ).select("teamName", F.col("_node.nameWithOwner").alias("repositoryNameWithOwner"))


def teams_in_scope(teams: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Stored teams whose name equals an allow-listed name exactly.

    A left-semi join: a name listed twice still selects its team once, and
    names matching no team add nothing. The allow-list is a hand-kept list,
    so it is broadcast after a size check.
    """
    names = allowlist.select(F.col("teamName").alias("_name")).where(F.col("_name").isNotNull())
    return teams.join(broadcast_if_small(names), teams["name"] == F.col("_name"), "left_semi")


def teams_repositories_relation(teams: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Repositories of each allow-listed team: (teamName, repositoryNameWithOwner)."""
    return flatten_team_repositories(teams_in_scope(teams, allowlist))


def attach_teams(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Pair each pull request with each team owning its repository (inner join).

    The bridge is one row per team and repository, so it is broadcast when a
    size check allows; otherwise the join shuffles both sides, and adaptive
    execution splits the partition of a hot repository.
    """
    side = broadcast_if_small(bridge.select("teamName", F.col("repositoryNameWithOwner").alias("_repo")))
    return prs.join(side, prs["repository.nameWithOwner"] == F.col("_repo"), "inner").drop("_repo")
