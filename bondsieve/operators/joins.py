"""Null-safe equi-joins used by all matching operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bondsieve.functions.frames import quoted


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join on null-safe `keys` and an extra SQL `condition`, keeping the key columns of `left`.

    Null-safe keys also give each side its own shuffle, which is the plan shape that adaptive
    query execution needs to split a skewed partition of `left`.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        expr(f"{keys_match} AND ({condition})"),
        how,
    )
    return joined if how in ("semi", "anti") else joined.drop(*right_aliases.values())


def key_hash(reference_df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes `keys` cast to their types in `reference_df`, for either join side.

    Without the cast, equal numbers of different types would hash differently.
    """
    dtypes = dict(reference_df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {dtypes[key]})' for key in keys)})"


def join_by_partition_key(
    left: DataFrame,
    right: DataFrame,
    partition_key: str,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like `join_on`, but shuffle and sort by `partition_key` only.

    Rows with equal `keys` must have the same `partition_key`. A side that is already partitioned
    by it is not shuffled again.
    """
    right_aliases = {name: f"_right_{name}" for name in (partition_key, *keys)}
    # Wrap the comparisons in least() so Spark doesn't treat them as additional shuffle keys.
    keys_match = (
        f"least(true, {', '.join(f'{key} <=> {right_aliases[key]}' for key in keys)})"
    )
    condition = expr(
        f"{partition_key} = {right_aliases[partition_key]} AND {keys_match}"
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `left` rows with a match in `right`, deduplicating the right keys first."""
    return join_on(left, right.selectExpr(*keys).distinct(), keys, "semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `left` rows with no match in `right`, deduplicating the right keys first."""
    return join_on(left, right.selectExpr(*keys).distinct(), keys, "anti")
