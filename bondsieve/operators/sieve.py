"""Bloom filter joins for large, wide tables with few matches, e.g. to remove cancelled trades.

Half a percent of a large table is too big to broadcast, but does not justify shuffling the rest.
A Bloom filter therefore selects the candidate matches at scan time. Only these enter the exact
join, which salts hot keys. All other rows skip the shuffle at the cost of a second scan, so the
input should be a persisted table. The filter is skipped if the keys would saturate it even at its
maximum size: it would barely reduce the shuffle and still require the extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bondsieve.functions.frames import with_column_once, make_unique_name
from bondsieve.operators.bloom import is_selective, might_contain_hash
from bondsieve.operators.joins import join_on, key_hash
from bondsieve.operators.skew import SaltedJoin
from bondsieve.storage.scratch import (
    Materialized,
    get_broadcast_row_limit,
    is_broadcastable,
    materialize,
)


def bloom_join(
    rows: DataFrame,
    right: DataFrame | Materialized,
    keys: Sequence[str],
    how: str = "inner",
    only: str = "true",
) -> DataFrame:
    """Run an inner, left, semi or anti `join_on`, limiting matches by the SQL predicate `only`.

    `right` is materialized and counted first, unless Spark estimates that it can be broadcast.
    """
    if isinstance(right, DataFrame):
        if is_broadcastable(right):
            return join_on(rows, right, keys, how, only)
        right = materialize(right)
    if right.rows <= get_broadcast_row_limit(rows.sparkSession):
        return join_on(rows, right.lookup, keys, how, only)
    may_match = expr(f"({only}) IS TRUE")
    hash_col = make_unique_name("_digest", rows.columns)
    if is_selective(right):
        rows = with_column_once(rows, hash_col, key_hash(right.frame, keys))
        may_match &= might_contain_hash(right, keys, hash_col)
    joined = SaltedJoin(rows.filter(may_match).drop(hash_col), keys).join_on(
        right.frame, how
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        rows.filter(~may_match).drop(hash_col), allowMissingColumns=True
    )


def bloom_anti_join(
    rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose keys do not appear in `exclusions`."""
    return bloom_join(rows, exclusions.selectExpr(*keys).distinct(), keys, "anti")
