"""Data-quality checks that return findings as DataFrames.

Each check is one or two aggregation passes per table; results are small (one row per table,
column and rule) and are combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_FINDING = "table_name string, column_name string, rule string, violations bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def constraint_violations(
    tables: Mapping[str, DataFrame],
    nullable: Mapping[str, Sequence[str]],
    unique: Mapping[str, Sequence[str]],
    max_length: Mapping[str, int],
) -> DataFrame:
    """NOT NULL, unique-key and text-length rules checked before a table is written.

    ``nullable[t]`` lists the columns of table ``t`` that may be NULL (every other column is
    required); ``unique[t]`` the columns that must be unique; ``max_length`` maps column names to a
    character limit wherever they occur.  One row per table, column and rule with at least one
    violation; for ``unique`` the count is of rows whose value occurs more than once.
    """
    frames = []
    for name, df in tables.items():
        checks = []
        for c in df.columns:
            if c not in set(nullable.get(name, ())):
                checks.append((c, "not_null", F.count_if(F.col(c).isNull())))
            if c in max_length:
                checks.append((c, "max_length", F.count_if(F.length(F.col(c)) > max_length[c])))
        if checks:
            row = df.agg(*[expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
            stacked = row.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.lit(rule).alias("rule"),
                                F.col(f"_{i}").cast("bigint").alias("violations"),
                            )
                            for i, (c, rule, _) in enumerate(checks)
                        ]
                    )
                )
            )
            frames.append(stacked)
        for c in unique.get(name, ()):
            dup = (
                df.groupBy(c)
                .agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit("unique").alias("rule"),
                    "violations",
                )
            )
            frames.append(dup)
    return _union(frames).filter(F.col("violations") > 0)


def foreign_key_violations(
    child: DataFrame, relations: Sequence[tuple[str, str, DataFrame, str]]
) -> DataFrame:
    """Per relation (name, child column, parent table, parent column): child rows whose non-NULL
    key matches no parent key.  NULL keys pass.  One row per relation, also when the count is 0."""
    frames = []
    for name, col, parent, parent_col in relations:
        keys = parent.select(F.col(parent_col).alias("_pk")).distinct()
        missing = child.select(F.col(col).alias("_ck")).filter(F.col("_ck").isNotNull()).join(
            keys, F.col("_ck") == F.col("_pk"), "left_anti"
        )
        frames.append(
            missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(name).alias("relation"), "violations"
            )
        )
    return _union(frames)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: total_rows and the NULL count of each column (0 on an empty table)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct non-NULL values and min/max (as text) of every column.

    Counts and ranges take one aggregation pass.  Distinct counts stack the columns as
    (column, value-as-text) pairs and count distinct pairs per column, a two-phase aggregation
    whose shuffle holds each distinct value once per map task; text keeps equality exact for the
    text, integer, date and timestamp columns profiled here.
    """
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
        *[F.min(F.col(c)).cast("string").alias(f"_min_{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c)).cast("string").alias(f"_max_{i}") for i, c in enumerate(cols)],
    )
    per_column = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").alias("row_count"),
                        F.col(f"_null_{i}").cast("bigint").alias("null_count"),
                        F.col(f"_min_{i}").alias("min_value"),
                        F.col(f"_max_{i}").alias("max_value"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    # Adding 0.0 makes -0.0 and 0.0 one value.
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.col(c) + 0.0 if kind in ("double", "float") else F.col(c)).cast("string").alias("value"),
                    )
                    for c, kind in df.select(*cols).dtypes
                ]
            )
        ).alias("_p")
    ).select("_p.column_name", "_p.value")
    distinct = (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count_distinct("value").alias("distinct_count"))
    )
    return (
        per_column.join(distinct, "column_name", "left")
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )


def labelled_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One labelled row count per table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias(label), "row_count")
            for n, df in tables.items()
        ]
    )
