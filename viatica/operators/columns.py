"""DataFrame reshaping helpers: schema casts, optional columns, and summaries with a fixed set of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from viatica.tables import Field, Table


def conform_to_schema(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Select the given fields by name, in order, and cast them to their declared types.

    Fractional values cast to bigint are rounded half away from zero; a plain cast would truncate them.
    """
    fractional_cols = {
        column.name
        for column in df.schema
        if isinstance(column.dataType, FractionalType)
    }
    cast_exprs = []
    for field in fields:
        quoted_name = f"`{field.name}`"
        value_expr = (
            f"round({quoted_name})"
            if field.type == "bigint" and field.name in fractional_cols
            else quoted_name
        )
        cast_exprs.append(f"cast({value_expr} AS {field.type}) AS {quoted_name}")
    return df.selectExpr(*cast_exprs)


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to double. Call this only after any exact comparisons on them."""
    return df.withColumns({name: F.expr(f"double(`{name}`)") for name in columns})


def add_missing_columns(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add a typed null column for each field missing from the DataFrame."""
    return df.withColumns(
        {
            field.name: F.lit(None).cast(field.type)
            for field in fields
            if field.name not in df.columns
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    table_dfs: Mapping[Table, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames as in ``union_all``, adding the source table name as the first column."""
    return union_all(
        df.select(F.lit(table.name).alias(source_col), "*")
        for table, df in table_dfs.items()
    )


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``value_cols`` into ``measure`` (the column name) and ``value``.

    Unlike ``unpivot``, this passes the ID columns through unchanged, so two consumers of an aggregate
    of the result get the same filters and share one scan.
    """
    exploded_df = df.select(
        *id_cols, F.posexplode(F.array(*value_cols)).alias("measure", "value")
    )
    return exploded_df.withColumn(
        "measure", F.coalesce(F.get(F.lit(list(value_cols)), "measure"), F.lit(""))
    )


def add_missing_labels(
    summary_df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each label missing from a summary that has one row per label."""
    labels_df = summary_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    agg_exprs = (
        F.max(column).alias(column)
        for column in summary_df.columns
        if column != label_col
    )
    return union_all([summary_df, labels_df]).groupBy(label_col).agg(*agg_exprs)


def summarize(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates in one pass and return one labelled row for each set.

    All sets must use the same column names. The rows are returned even if the input is empty.
    """
    summary_structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(expr.alias(column) for column, expr in agg_exprs.items()),
        )
        for label, agg_exprs in aggregates.items()
    ]
    return df.agg(F.array(*summary_structs).alias("summaries")).select(
        F.inline("summaries")
    )
