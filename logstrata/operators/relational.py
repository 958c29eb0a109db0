"""Common relational operations, implemented to tolerate key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.measures import sum_columns
from logstrata.functions.text import ColumnOrName, as_column


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_counts_by_key(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Sum count columns by name into one row per key, including null keys. Missing counts are treated as 0."""
    unioned = union_all(*count_dfs)
    count_cols = unioned.drop(*keys).columns
    return unioned.fillna(0, count_cols).groupBy(*keys).agg(*sum_columns(*count_cols))


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Keep the first row by ``order_by`` for each key (null-safe), adding ``agg_exprs`` over all rows of that key.

    Partial aggregation means each task shuffles at most one row per key, regardless of the number of duplicates.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    # The aggregate sorts by its grouping keys. A leading hash avoids nearly all string comparisons.
    aggregated = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("_lowest"), *agg_exprs
    )
    agg_cols = aggregated.columns[len(keys) + 2 :]
    return aggregated.select(*keys, "_lowest.*", *agg_cols).select(
        *df.columns, *agg_cols
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def split_by_range(
    df: DataFrame, column: ColumnOrName, num_splits: int
) -> list[DataFrame]:
    """Split rows into ``num_splits`` ascending ranges of roughly equal size on a non-null integer column."""
    quantiles = [i / num_splits for i in range(1, num_splits + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(column, quantiles, 100)).first()[0]
        or [0] * num_splits
    )
    splits, remaining = [], df
    for upper_bound in upper_bounds[:-1]:
        splits.append(remaining.filter(as_column(column) <= upper_bound))
        remaining = df.filter(as_column(column) > upper_bound)
    return [*splits, remaining]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, dropping the right side's join key columns."""
    aliases = {name: f"_other_{name}" for name in keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, using null-safe equality."""
    return null_safe_join(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    return null_safe_join(left, right, keys, "left_anti")


def unseen(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in a much larger ``history``.

    The history is first filtered to the batch's keys, so it is not shuffled if the batch is small enough to broadcast.
    """
    return anti_join(batch, semi_join(history.select(*keys), batch, keys), keys)
