"""Input tables: declared schemas, schema validation and loading by folder.

Every input is a table ``<root>/<name>.parquet`` (or ``.json`` for raw JSON
exports). Schemas are declared here and checked on read, so a changed export
fails loudly instead of silently producing nulls further down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LABELS = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

SCHEMAS: dict[str, T.StructType] = {
    "pr_details": T.StructType(
        [
            T.StructField("pr_id", T.LongType()),
            T.StructField("repo", T.StringType()),
            T.StructField("number", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("draft", T.BooleanType()),
            T.StructField("created_at", T.TimestampType()),
            T.StructField("updated_at", T.TimestampType()),
            T.StructField("merged_at", T.TimestampType()),
            T.StructField("merge_commit_sha", T.StringType()),
            T.StructField("base_ref", T.StringType()),
            T.StructField("author_login", T.StringType()),
            T.StructField("labels", _LABELS),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "pr_issues": T.StructType(
        [
            T.StructField("issue_id", T.LongType()),
            T.StructField("repo", T.StringType()),
            T.StructField("number", T.LongType()),
            T.StructField("body", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "log_lines": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("repo", T.StringType()),
            T.StructField("branch", T.StringType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "commit_prs": T.StructType(
        [
            T.StructField("link_id", T.LongType()),
            T.StructField("repo", T.StringType()),
            T.StructField("sha", T.StringType()),
            T.StructField("number", T.LongType()),
        ]
    ),
    "repo_tags": T.StructType(
        [
            T.StructField("repo", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("sha", T.StringType()),
        ]
    ),
    "release_plans": T.StructType(
        [
            T.StructField("repo", T.StringType()),
            T.StructField("branch", T.StringType()),
            T.StructField("prev_release_ver", T.StringType()),
            T.StructField("prev_release_sha", T.StringType()),
            T.StructField("new_release_ver", T.StringType()),
        ]
    ),
    "type_rules": T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("label", T.StringType()),
            T.StructField("checkbox_text", T.StringType()),
        ]
    ),
    "category_rules": T.StructType(
        [
            T.StructField("label", T.StringType()),
            T.StructField("section", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("rank", T.IntegerType()),
        ]
    ),
    "severity_ranks": T.StructType(
        [
            T.StructField("severity", T.StringType()),
            T.StructField("rank", T.IntegerType()),
        ]
    ),
}


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or carries it with another type."""


def validate_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Check ``df`` against ``expected`` and return exactly the declared columns.

    Extra columns are dropped; a missing column or a different type raises
    :class:`SchemaMismatch` naming every difference.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fa = {f.name: f.dataType for f in a.fields}
        return all(f.name in fa and _same_type(fa[f.name], f.dataType) for f in b.fields)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return a == b


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<root>/<name>.<fmt>`` and validate it against its declared schema.

    Parquet tables are checked against the declared schema; JSON exports
    (one record per line) are read with it, so timestamps are parsed as
    instants and missing fields become nulls instead of being inferred.
    """
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "json":
        df = spark.read.schema(SCHEMAS[name]).option("mode", "PERMISSIVE").json(path)
    else:
        raise ValueError(f"unsupported table format {fmt}")
    return validate_schema(df, SCHEMAS[name], name)


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]
