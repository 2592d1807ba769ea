"""Helpers for building document keys and adding result columns while preserving the other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.operators.basics import join_skew_aware


def document_key() -> Column:
    """Return the composite key that identifies and orders documents. It is never null, so it is safe as a join key."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("digest"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once. Inside a lambda it would be re-evaluated for every element."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def with_column_in_steps(df: DataFrame, name: str, *exprs: Column) -> DataFrame:
    """Set the column `name` to each expression in turn. A single-row explode stops Catalyst from inlining each step."""
    for expr in exprs:
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case and prefixes added by joins."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join `findings` to `docs` and add the columns returned by `build_columns`.

    `build_columns` receives the document's `findings` row as a struct, which is null if there is no match.
    `findings` must have at most one row per `key`, which is a `document_key`.
    """
    key_col = unique_column_name(docs, "_key")
    finding_col = unique_column_name(docs, "_found")
    finding_structs = findings.select(
        F.col("key").alias(key_col),
        F.struct(*findings.drop("key").columns).alias(finding_col),
    )
    joined = join_skew_aware(
        docs.withColumn(key_col, document_key()), finding_structs, [key_col], "left"
    )
    return joined.withColumns(dict(build_columns(F.col(finding_col)))).drop(
        key_col, finding_col
    )
