"""Skew-tolerant lag/lead, running totals and row numbers for groups of any size.

A standard window sorts each group in a single task, and one bond, dealer or heavily duplicated
report can account for a third of a table. This module splits each group into consecutive *blocks*,
such as months. Window functions run within each block, and a second pass over one or two rows per
block combines the results. A block that is still too large for one task is *skewed*, and is range
partitioned into sub-blocks. The results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from bondsieve.functions.frames import with_columns, quoted, aggregate_by
from bondsieve.operators.joins import join_by_partition_key, join_on
from bondsieve.session import get_shuffle_partitions
from bondsieve.storage.scratch import materialize

GROUP_ROWS_SETTING = "spark.bondsieve.maxGroupRows"
DEFAULT_GROUP_ROWS = 250_000

BLOCK_COLUMN = "_block"
"""Name of the partition key column added by `in_blocks`."""

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Ordering:
    """Window specification: partition by `keys` and sort by `blocks`, then `order`, nulls last.

    Rows that tie on all of these columns must be interchangeable, so that task retries give the
    same result. `crowded` holds the key and block values with too many rows for one task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[str] = ()
    crowded: DataFrame | None = None

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, *self.blocks]

    def measured(
        self, rows: DataFrame, size_upper_bound: int | None = None
    ) -> Ordering:
        """This ordering with the crowded blocks of `rows` filled in; see `crowded_groups`."""
        return replace(
            self, crowded=find_skewed_groups(rows, self.block_keys, size_upper_bound)
        )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], size_upper_bound: int | None = None
) -> DataFrame | None:
    """Return the values of `keys` with too many rows for one task, or None if there are none.

    Runs a count job unless `size_upper_bound`, a known bound on group size, rules out skew.
    """
    limit = get_max_group_rows(rows.sparkSession)
    if size_upper_bound is not None and size_upper_bound <= limit:
        return None
    group_sizes = aggregate_by(rows, keys, _size="count(*)")
    skewed_groups = materialize(group_sizes.filter(f"_size > {limit}").drop("_size"))
    return skewed_groups.lookup if skewed_groups.rows else None


def over(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL window clause that sorts ascending with nulls last."""
    order_by = ", ".join(f"{quoted(column)} NULLS LAST" for column in order)
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def get_first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's first row. Spark keeps one row per group and task before the shuffle."""
    ranked = rows.selectExpr("*", f"row_number() {over(keys, order)} AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")


def with_neighbours(
    rows: DataFrame,
    ordering: Ordering,
    value: str,
    offsets: Mapping[str, int],
    condition: str = "true",
) -> DataFrame:
    """Add a column per offset with the lead of `value` (lag if negative), or null if out of range.

    The SQL `condition` is applied afterwards, limiting both the output and the second shuffle.
    """
    return _apply_with_skew_handling(
        rows,
        ordering,
        lambda df, block_ordering: _add_neighbours(
            df, block_ordering, value, offsets, condition
        ),
    )


def in_blocks(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Cut the crowded blocks into pieces, and add `BLOCK`, a hash of each row's block and piece."""
    if ordering.crowded is None:
        sub_blocks = with_columns(rows, _piece="0")
    else:
        non_skewed_rows, skewed_rows = _split_skewed_blocks(rows, ordering)
        sub_blocks = with_columns(non_skewed_rows, _piece="0").unionByName(skewed_rows)
    return with_columns(
        sub_blocks,
        **{BLOCK_COLUMN: f"xxhash64({', '.join(ordering.block_keys)}, _piece)"},
    )


def build_lag_lead_transform(
    blocked_rows: DataFrame,
    ordering: Ordering,
    value: str,
    lag_column: str,
    lead_column: str,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds the lag and lead of `value` to complete blocks from `in_blocks`.

    Boundary values from adjacent blocks are computed first and joined in. The full data is thus
    shuffled only once, by `BLOCK_COLUMN`, or not at all if already stored by it, and later steps
    can reuse that partitioning. Skewed blocks are transformed separately from the rest, so if there
    are any, the boundary values are materialized for both branches to share.
    """
    keys = [*ordering.block_keys, "_piece"]
    nulls_last_fields = (
        f"{name} IS NULL, {name}" for name in map(quoted, ordering.order)
    )
    sort_struct = f"struct({', '.join(nulls_last_fields)}, {value} AS _value)"
    boundaries = aggregate_by(
        blocked_rows,
        [BLOCK_COLUMN, *keys],
        _first=f"min({sort_struct})",
        _last=f"max({sort_struct})",
    )
    cross_block_window = over(ordering.keys, [*ordering.blocks, "_piece"])
    adjacent_values = boundaries.selectExpr(
        BLOCK_COLUMN,
        *keys,
        f"lag(_last._value) {cross_block_window} AS {lag_column}",
        f"lead(_first._value) {cross_block_window} AS {lead_column}",
    )
    if ordering.crowded is not None:
        adjacent_values = materialize(adjacent_values).frame.hint("merge")
    block_window = over([BLOCK_COLUMN, *keys], ordering.order)
    lag_lead_exprs = {
        name: f"IF({function}(true) {block_window}, {function}({value}) {block_window}, {name})"
        for name, function in [(lag_column, "lag"), (lead_column, "lead")]
    }

    def with_lag_lead(blocks: DataFrame) -> DataFrame:
        return with_columns(
            join_by_partition_key(blocks, adjacent_values, BLOCK_COLUMN, keys, "left"),
            **lag_lead_exprs,
        ).drop("_piece")

    return with_lag_lead


def with_nearest_values(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add the previous and next non-null values as `<column>_before` and `<column>_after`."""
    return _apply_with_skew_handling(
        rows,
        ordering,
        lambda df, block_ordering: _add_nearest_values(df, block_ordering, columns),
    )


def with_running_totals(
    rows: DataFrame, ordering: Ordering, weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total `<weight>_so_far` and the group total `<weight>_total`."""
    return _apply_with_skew_handling(
        rows,
        ordering,
        lambda df, block_ordering: _add_running_totals(df, block_ordering, weights),
    )


def with_row_numbers(
    rows: DataFrame, ordering: Ordering, output_column: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    numbered = with_running_totals(
        rows.selectExpr("*", "1 AS _one"), ordering, ["_one"]
    )
    return numbered.drop("_one", "_one_total").withColumnRenamed(
        "_one_so_far", output_column
    )


def number_occurrences(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str = "seq",
) -> DataFrame:
    """Add a 1-based row number among rows with equal `keys`. Evaluates `rows` only once."""
    materialized = materialize(rows)
    ordering = Ordering(keys, order).measured(materialized.frame, materialized.rows)
    return with_row_numbers(materialized.frame, ordering, output_column)


def _apply_with_skew_handling(
    rows: DataFrame,
    ordering: Ordering,
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Run `step` with the crowded blocks cut into pieces."""
    if ordering.crowded is None:
        return transform(rows, ordering)
    non_skewed_rows, skewed_rows = _split_skewed_blocks(rows, ordering)
    sub_block_ordering = replace(ordering, blocks=[*ordering.blocks, "_piece"])

    def transform_sub_blocks(df: DataFrame, *partition_keys: str) -> DataFrame:
        # Set the partition count explicitly: duplicate rows compress so well that Spark would
        # otherwise coalesce the sub-blocks again.
        repartitioned = df.repartition(
            get_shuffle_partitions(rows.sparkSession), *partition_keys
        )
        return transform(repartitioned, sub_block_ordering).drop("_piece")

    if ordering.blocks:
        return transform_sub_blocks(
            with_columns(non_skewed_rows, _piece="0").unionByName(skewed_rows),
            *sub_block_ordering.block_keys,
        )
    return transform(non_skewed_rows, ordering).unionByName(
        transform_sub_blocks(skewed_rows, "_piece")
    )


def _split_skewed_blocks(
    rows: DataFrame, ordering: Ordering
) -> tuple[DataFrame, DataFrame]:
    """Return the non-skewed rows, and the skewed rows split into sub-blocks."""
    non_skewed_rows = join_on(rows, ordering.crowded, ordering.block_keys, "anti")
    return non_skewed_rows, _cut(
        join_on(rows, ordering.crowded, ordering.block_keys, "semi"), ordering
    )


def _cut(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Range partition rows into similarly sized sub-blocks, numbered in sort order by `_piece`.

    The row id allows identical rows to span partitions. The first checkpoint fixes the ids and the
    second fixes the sampled range boundaries, so that neither changes on a task retry.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    rows_with_id = materialize(
        with_columns(rows, _row="monotonically_increasing_id()")
    ).frame
    sort_columns = map(quoted, [*ordering.block_keys, *ordering.order, "_row"])
    partitioned = rows_with_id.repartitionByRange(
        num_partitions, *map(asc_nulls_last, sort_columns)
    )
    return materialize(
        with_columns(partitioned, _piece="spark_partition_id()").drop("_row")
    ).frame


def _add_neighbours(
    rows: DataFrame,
    ordering: Ordering,
    value: str,
    offsets: Mapping[str, int],
    condition: str,
) -> DataFrame:
    def lag_lead_expr(offset: int, window: str) -> str:
        return f"{'lead' if offset > 0 else 'lag'}({value}, {abs(offset)}) {window}"

    def in_block_expr(offset: int) -> str:
        return f"_place + {offset} BETWEEN 1 AND _size"

    block_window = over(ordering.block_keys, ordering.order)
    neighbour_exprs = [
        f"{lag_lead_expr(offset, block_window)} AS {name}"
        for name, offset in offsets.items()
    ]
    if not ordering.blocks:
        return rows.selectExpr("*", *neighbour_exprs).filter(condition)

    block_results = rows.selectExpr(
        "*",
        *neighbour_exprs,
        f"row_number() {block_window} AS _place",
        f"count(*) {over(ordering.block_keys, ordering.order, _UNBOUNDED_FRAME)} AS _size",
    )
    max_offset = max(map(abs, offsets.values()))
    is_interior = f"{in_block_expr(-max_offset)} AND {in_block_expr(max_offset)}"
    # A group's block boundary rows share one window partition; interior rows are salted by block.
    salted = block_results.filter(f"NOT ({is_interior}) OR {condition}").selectExpr(
        "*", f"IF({is_interior}, xxhash64({', '.join(ordering.blocks)}), NULL) AS _lane"
    )
    cross_block_window = over([*ordering.keys, "_lane"], [*ordering.blocks, "_place"])
    fill_exprs = {
        name: f"IF({in_block_expr(offset)}, {name}, {lag_lead_expr(offset, cross_block_window)})"
        for name, offset in offsets.items()
    }
    return (
        with_columns(salted, **fill_exprs)
        .filter(condition)
        .drop("_place", "_size", "_lane")
    )


def _add_nearest_values(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    lag_lead_specs = [
        (column, function, f"{column}_{side}", f"{column}_{other_side}")
        for column in columns
        for function, side, other_side in [
            ("lag", "before", "after"),
            ("lead", "after", "before"),
        ]
    ]
    block_window = over(ordering.block_keys, ordering.order)
    block_results = with_columns(
        rows,
        **{
            name: f"{function}({column}) IGNORE NULLS {block_window}"
            for column, function, name, _ in lag_lead_specs
        },
    )
    if not ordering.blocks:
        return block_results

    # Forward-fill each block's last non-null value and backward-fill its first across blocks.
    boundary_exprs = {
        f"_{name}": f"max(IF({opposite_name} IS NULL, {column}, NULL))"
        for column, _, name, opposite_name in lag_lead_specs
    }
    cross_block_window = over(ordering.keys, ordering.blocks)
    fill_values = with_columns(
        aggregate_by(block_results, ordering.block_keys, **boundary_exprs),
        **{
            f"_{name}": f"{function}(_{name}) IGNORE NULLS {cross_block_window}"
            for _, function, name, _ in lag_lead_specs
        },
    )
    joined = join_on(
        block_results, materialize(fill_values).lookup, ordering.block_keys
    )
    fill_exprs = {
        name: f"coalesce({name}, _{name})" for _, _, name, _ in lag_lead_specs
    }
    return with_columns(joined, **fill_exprs).drop(*boundary_exprs)


def _add_running_totals(
    rows: DataFrame, ordering: Ordering, weights: Sequence[str]
) -> DataFrame:
    keys, blocks = ordering.keys, ordering.blocks
    block_window = over(ordering.block_keys, ordering.order, _CUMULATIVE_FRAME)
    running_total_exprs = [
        f"sum({weight}) {block_window} AS {weight}_so_far" for weight in weights
    ]
    group_window = over(keys, blocks or ordering.order, _UNBOUNDED_FRAME)
    total_exprs = [
        f"sum({weight}) {group_window} AS {weight}_total" for weight in weights
    ]
    if not blocks:
        return rows.selectExpr("*", *running_total_exprs, *total_exprs)

    block_sums = aggregate_by(
        rows, ordering.block_keys, **{weight: f"sum({weight})" for weight in weights}
    )
    preceding_window = over(keys, blocks, _PRECEDING_FRAME)
    offsets = block_sums.selectExpr(
        *ordering.block_keys,
        *total_exprs,
        *(
            f"coalesce(sum({weight}) {preceding_window}, 0) AS {weight}_before"
            for weight in weights
        ),
    )
    joined = join_on(
        rows.selectExpr("*", *running_total_exprs),
        materialize(offsets).lookup,
        [*keys, *blocks],
    )
    return with_columns(
        joined,
        **{
            f"{weight}_so_far": f"{weight}_before + {weight}_so_far"
            for weight in weights
        },
    ).drop(*(f"{weight}_before" for weight in weights))
