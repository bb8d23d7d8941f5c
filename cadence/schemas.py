"""Declared schemas of the stored tables and of the raw API nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, TS, I, B = StringType(), LongType(), TimestampType(), IntegerType(), BooleanType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _array_of(*fields: tuple[str, DataType]) -> ArrayType:
    return ArrayType(_struct(*fields), True)


# The stored pull-request table: one nested row per merged pull request.
PULL_REQUEST_SCHEMA = _struct(
    ("id", S),
    ("title", S),
    ("author", _struct(("login", S), ("typename", S))),
    ("url", S),
    ("createdAt", TS),
    ("mergedAt", TS),
    ("additions", L),
    ("deletions", L),
    ("firstCommittedAt", TS),
    ("number", L),
    ("repository", _struct(("nameWithOwner", S))),
    ("baseRefName", S),
    ("headRefName", S),
    ("reviews", _struct(("totalCount", L))),
    ("labelNames", ArrayType(S, True)),
)
PULL_REQUEST_COLUMNS = [f.name for f in PULL_REQUEST_SCHEMA.fields]

# A pull-request node as the search API returns it.
RAW_NODE_SCHEMA = _struct(
    ("id", S),
    ("title", S),
    ("author", _struct(("__typename", S), ("login", S))),
    ("url", S),
    ("number", L),
    ("repository", _struct(("nameWithOwner", S))),
    ("createdAt", TS),
    ("mergedAt", TS),
    ("additions", L),
    ("deletions", L),
    ("commits", _struct(("nodes", _array_of(("commit", _struct(("authoredDate", TS))))))),
    ("baseRefName", S),
    ("headRefName", S),
    ("reviews", _struct(("totalCount", L))),
    ("labels", _struct(("nodes", _array_of(("name", S))))),
)

# JSON kind each known field path of a raw node must have (or be null).
# 'time' is a string holding an ISO-8601 instant.
RAW_NODE_KINDS = {
    "id": "string",
    "title": "string",
    "author": "object",
    "author.__typename": "string",
    "author.login": "string",
    "url": "string",
    "number": "integer",
    "repository": "object",
    "repository.nameWithOwner": "string",
    "createdAt": "time",
    "mergedAt": "time",
    "additions": "integer",
    "deletions": "integer",
    "commits": "object",
    "commits.nodes": "array",
    "commits.nodes[]": "object",
    "commits.nodes[].commit": "object",
    "commits.nodes[].commit.authoredDate": "time",
    "baseRefName": "string",
    "headRefName": "string",
    "reviews": "object",
    "reviews.totalCount": "integer",
    "labels": "object",
    "labels.nodes": "array",
    "labels.nodes[]": "object",
    "labels.nodes[].name": "string",
}

TEAM_SCHEMA = _struct(("name", S), ("repositories", _struct(("nodes", _array_of(("nameWithOwner", S))))))

PR_PAGES_SCHEMA = _struct(
    ("page_id", L), ("run_id", L), ("fetch_id", L), ("slice_start", TS), ("slice_end", TS),
    ("page_no", I), ("fetched_at", TS), ("body", S),
)

TEAM_PAGES_SCHEMA = _struct(("page_id", L), ("fetch_id", L), ("page_no", I), ("fetched_at", TS), ("body", S))

IMPORT_RUNS_SCHEMA = _struct(
    ("run_id", L), ("requested_at", TS), ("start_date", S), ("end_date", S), ("use_reindex_table", S),
)

FIXES_SCHEMA = _struct(("fix_id", L), ("repositoryNameWithOwner", S), ("landedAt", TS), ("kind", S), ("fixedPullRequestId", S))

PR_REVIEWS_SCHEMA = _struct(
    ("review_id", L), ("pullRequestId", S), ("reviewer", _struct(("login", S), ("typename", S))), ("state", S), ("submittedAt", TS),
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, fitted to their declared types.

    Tables written by other tools may carry timestamps without a zone,
    narrower integers or extra nested fields; fitting here keeps every plan
    on one schema. Columns or nested fields the frame lacks come out as
    typed NULLs; extra nested fields are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_fit(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _fit(col: Column, have: DataType, want: DataType) -> Column:
    if have == want:
        return col
    if isinstance(want, StructType) and isinstance(have, StructType):
        inner = {f.name: f.dataType for f in have.fields}
        parts = [
            (_fit(col.getField(f.name), inner[f.name], f.dataType) if f.name in inner
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in want.fields
        ]
        return F.when(col.isNotNull(), F.struct(*parts))
    if isinstance(want, ArrayType) and isinstance(have, ArrayType) and isinstance(want.elementType, StructType):
        return F.transform(col, lambda x: _fit(x, have.elementType, want.elementType))
    return col.cast(want)
