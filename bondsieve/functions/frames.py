"""Helpers for naming columns and applying SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_REPEAT_CHUNK_SIZE = 1 << 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to `candidate` until it is not in `existing_names`, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def alias_conflicting_names(
    names: Iterable[str], existing_names: Iterable[str]
) -> dict[str, str]:
    """Return unique aliases for extra source columns whose `names` conflict with internal ones."""
    aliases: dict[str, str] = {}
    reserved_names = list(existing_names)
    for name in sorted(names):
        aliases[name] = make_unique_name(
            f"delivered_{name}", [*reserved_names, *aliases.values()]
        )
    return aliases


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return frame.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_column_once(frame: DataFrame, name: str, sql: str) -> DataFrame:
    """Like `with_columns`, but evaluate an expensive column only once when later filters use it.

    Predicate pushdown inlines a derived column's expression at every reference in a filter. The
    generated method soon exceeds the JVM's 8,000-byte JIT limit and runs interpreted. Spark never
    pushes a filter below a generator whose output it references, so the value is exploded from a
    single-element array.
    """
    return with_columns(frame, **{name: f"explode(array({sql}))"})


def aggregate_by(
    frame: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` (column names or `expression AS name`) and compute the named aggregates."""
    return frame.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def repeat_rows(frame: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row `count_expr` times, exploding in chunks to bound memory use."""
    remaining_column, copy_column = (
        make_unique_name(name, frame.columns) for name in ("_left", "_copy")
    )
    remaining_counts = f"IF({count_expr} > 0, sequence(BIGINT({count_expr}), 1L, -{_REPEAT_CHUNK_SIZE}L), NULL)"
    chunks = with_columns(frame, **{remaining_column: f"explode({remaining_counts})"})
    copies = with_columns(
        chunks,
        **{
            copy_column: f"explode(sequence(1, least({remaining_column}, {_REPEAT_CHUNK_SIZE})))"
        },
    )
    return copies.drop(remaining_column, copy_column)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), frames)
