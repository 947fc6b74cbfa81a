"""Parse and patch the claim documents stored in a DataFrame's ``content`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.documents import parse_document, patch_document
from claimyard.partitioning import repartition_if_needed


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    With a plain ``withColumn`` the optimizer inlines the expression into every filter that references it, so three
    predicates on a document would parse it four times. Expressions inside a generator are never inlined.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_document(df: DataFrame) -> DataFrame:
    """Parse ``content`` into a ``document`` column, which is null if the content is null or malformed."""
    return with_column_evaluated_once(
        repartition_if_needed(df), "document", parse_document(F.col("content"))
    )


def with_fields(df: DataFrame, *keys: str) -> DataFrame:
    """Extract fields of ``document`` into columns, so that the document can be pruned before later shuffles."""
    return df.selectExpr("*", *[f"document['{key}'] AS `{key}`" for key in keys])


def apply_patches(
    df: DataFrame, patches: DataFrame, key: str, *, keep_others: bool = False
) -> DataFrame:
    """Join ``patches`` on ``key`` and merge each ``patch`` into the matching row's ``content``.

    ``patches`` must have one row per key; its other columns are passed through. Rows without a patch are dropped unless
    ``keep_others`` is set, in which case they are returned unchanged.
    """
    joined_df = repartition_if_needed(df).join(
        patches, key, "left" if keep_others else "inner"
    )
    return joined_df.withColumn(
        "content", patch_document(F.col("content"), F.col("patch"))
    ).drop("patch")
