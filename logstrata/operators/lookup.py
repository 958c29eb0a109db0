"""Lookup joins that handle large lookup tables and heavy skew, such as one key with a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.functions.measures import row_count
from logstrata.sources.scratch import materialize

# Maximum uncompressed size of a table to broadcast.
BROADCAST_BYTES = 32 * 2**20

# In a salted join, no single key sends more than about 1 / _SHARES of all rows to one task.
_SHARES = 1000


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``rows`` with a lookup ``table`` that has one row per join key.

    The table is broadcast if its estimated size is small enough, and joined with ``salted_lookup_join`` otherwise.
    Both sides are read more than once, so they should be materialized or cheap to compute.
    """
    size_bytes = (
        table.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(key), "left")
    return salted_lookup_join(rows, table, key, spread_by)


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Left-join like ``lookup_join``, using salting for a table that is known to be large.

    Each hot key gets salt buckets in proportion to its row count, and only the lookup rows of hot keys are replicated.
    The salt is a hash of the ``spread_by`` columns (all columns by default), which must vary between rows.
    """
    # A hot key has more than 1 / _SHARES of the rows, so there are fewer than _SHARES hot keys.
    key_hash = F.xxhash64(*key).alias("_key")
    num_salts = F.ceil(F.count("*") * _SHARES / rows.agg(row_count()).scalar())
    hot_keys = F.broadcast(
        materialize(
            rows.groupBy(key_hash)
            .agg(num_salts.alias("_salts"))
            .filter(F.col("_salts") > 1)
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.select("*", key_hash).join(hot_keys, "_key", "left")
    salted = salted.select(
        *rows.columns,
        F.pmod(F.xxhash64(*spread_by or rows.columns), num_salts).alias("_salt")
    )
    replicated = table.select("*", key_hash).join(hot_keys, "_key", "left")
    replicated = replicated.select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [*key, "_salt"], "left").drop("_salt")


def with_share(rows: DataFrame, value_col: str, group_col: str, name: str) -> DataFrame:
    """Add column ``name`` with each row's share of its group's ``value_col`` total, or null if the total is 0.

    A window would process each group in a single task, so the rows are materialized once and joined to the totals.
    """
    materialized = materialize(rows)
    totals = materialized.groupBy(group_col).agg(F.sum(value_col).alias("_total"))
    return lookup_join(materialized, totals, [group_col]).select(
        *rows.columns, F.try_divide(value_col, "_total").alias(name)
    )
