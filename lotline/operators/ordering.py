"""Skew-tolerant window functions for keys that have too many rows for a single task.

Non-skewed keys use a standard window. Rows with hot keys are range-partitioned into blocks: the window
is evaluated within each block, and one summary row per block carries values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotline.operators.skew import HotKeys, get_hot_key_threshold
from lotline.session import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over the rows of a key that can be computed block by block.

    ``over`` is the window function, applied both to the rows within a block and to the key's block summaries.
    ``summarize`` aggregates a block into its summary, given each row's sort key. ``combine`` merges the
    within-block result with the value carried over from the summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null ``value`` in the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    )


def following(value: Column) -> RunningAggregate:
    """Build an aggregate for the next row's ``value``, which must be non-null. Wrap nullable columns in a struct."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summarize=lambda sort_key: F.min_by(value, sort_key),
    )


def sum_preceding(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of ``value`` over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_rows(window)), F.lit(0)
        ),
        summarize=lambda sort_key: F.sum(value),
        combine=lambda block_value, carryover: block_value + carryover,
    )


def total(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of ``value`` over all rows with the same key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningAggregate(
        value,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda sort_key: F.sum(value),
        combine=lambda block_value, carryover: carryover,
    )


def _assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into evenly sized, numbered blocks. The bounds are sampled, so materialize to pin them."""
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key with a deterministic sort order, for computing ``RunningAggregate`` columns."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] | HotKeys,
        order: Sequence[str],
        filter_keys_df: DataFrame | None = None,
    ) -> OrderedGroups:
        """Deduplicate ``df`` and partition it by key. Keys must be non-null, and distinct rows must not tie on ``order``.

        ``keys`` may be ``HotKeys`` detected on a DataFrame that is cheaper to count than ``df``.
        If ``filter_keys_df``, a DataFrame of distinct keys, is given, only rows with those keys are kept.
        """
        hot_keys = keys if isinstance(keys, HotKeys) else HotKeys.find(df, keys)
        ordinary_df, hot_df = (
            hot_keys.split(df)
            if filter_keys_df is None
            else hot_keys.split_join(df, filter_keys_df, "left_semi")
        )
        if hot_df is not None:
            hot_df = _assign_range_blocks(hot_df.distinct(), [*hot_keys.keys, *order])
        return cls(
            hot_keys.keys,
            tuple(order),
            ordinary_df.repartition(*hot_keys.keys).distinct(),
            hot_df,
        )

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per named running aggregate."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary_df = self.ordinary.withColumns(
            {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
        )
        return replace(
            self,
            ordinary=ordinary_df,
            hot=None if self.hot is None else self._across_blocks(aggregates),
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``. Running aggregates added afterwards only cover the remaining rows."""
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(BLOCK_COLUMN))
        )

    def rows_with_neighbors(self, column: str, radius: int) -> DataFrame:
        """Return all rows with ``neighbors``: ``column`` from the current row and up to ``radius`` rows on each side."""

        def collect_neighbors(*partition_columns: str) -> Column:
            window = (
                Window.partitionBy(*partition_columns)
                .orderBy(*self.order)
                .rowsBetween(-radius, radius)
            )
            return F.collect_list(column).over(window)

        ordinary_df = self.ordinary.withColumn(
            "neighbors", collect_neighbors(*self.keys)
        )
        if self.hot is None:
            return ordinary_df
        # Split hot keys into fixed-size tiles. Rows near a boundary are replicated into the adjacent tile.
        tile_size = max(get_hot_key_threshold(self.hot), 2 * radius + 1)
        first_tile, current_tile, last_tile = (
            F.floor((F.col("_rank") + offset) / tile_size)
            for offset in (-radius, 0, radius)
        )
        hot_df = (
            self._across_blocks({"_rank": sum_preceding(F.lit(1))})
            .withColumn("_tile", F.explode(F.sequence(first_tile, last_tile)))
            .withColumn("neighbors", collect_neighbors(*self.keys, "_tile"))
            .where(F.col("_tile") == current_tile)
        )
        return ordinary_df.unionByName(hot_df.select(ordinary_df.columns))

    def _across_blocks(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        block_keys = [*self.keys, BLOCK_COLUMN]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        summary_df = self.hot.groupBy(*block_keys).agg(
            *(
                agg.summarize(F.struct(*self.order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carryover = F.struct(
            *(
                agg.over(F.col(name), summary_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        # Safe to broadcast: blocks are key ranges, so this has at most one row per hot key plus one per partition.
        carryover_df = F.broadcast(
            summary_df.select(*block_keys, carryover.alias("_carried"))
        )
        result_columns = {
            name: agg.combine(
                agg.over(agg.value, block_window), F.col("_carried")[name]
            )
            for name, agg in aggregates.items()
        }
        return (
            self.hot.join(carryover_df, block_keys)
            .withColumns(result_columns)
            .drop("_carried")
        )


def sort_and_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ``df`` globally by ``order`` and add a 1-based row number as ``position``.

    An unpartitioned window would move all rows into a single task. Instead, each sorted partition numbers
    its own rows, and only the partition sizes are collected to the driver.
    """
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {BLOCK_COLUMN: F.spark_partition_id(), "position": row_index}
        )
    )
    block_sizes = dict(sorted_df.groupBy(BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (
            block_sizes.get(block_id, 0)
            for block_id in range(max(block_sizes, default=0))
        ),
        initial=1,
    )
    return sorted_df.withColumn(
        "position", F.lit(list(offsets))[F.col(BLOCK_COLUMN)] + F.col("position")
    ).drop(BLOCK_COLUMN)
