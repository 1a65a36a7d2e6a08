"""Skew-aware window operations on keyed series that may be too long for a single task.

A window partitioned by site sends all of a site's rows to one task, and one site can hold a large share of a
table. `Series` counts the rows per key first. Short series use a regular window. Long ones are range-partitioned
into evenly sized blocks, and each block gets overlap rows from the preceding blocks: either their running totals
or their last few rows. The result is identical to that of a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tsrisk.operators.skew import compute_block_count, find_skewed_keys
from tsrisk.storage import checkpoint_rows, materialise

BLOCK_COLUMN = "_block"

_OVERLAP_COLUMN = "_lent"
_CONSTANT_KEY_COLUMN = "_series"
_SERIAL_COLUMN = "_serial"

type Aggregate = Callable[[str], Column]
type WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class SeriesBlocks:
    """Long series split into blocks, and their keys, which are few enough to broadcast (see `skew.MAX_BLOCKS`).

    Within a key, `BLOCK_COLUMN` is non-decreasing in sort order.
    """

    rows: DataFrame
    keys: DataFrame
    count: int
    cheap_to_reread: bool = True

    @classmethod
    def cut(
        cls, df: DataFrame, keys: DataFrame, order: Sequence[str], num_blocks: int
    ) -> Self:
        # Range boundaries are sampled and differ between evaluations, so checkpoint the result.
        partitioned = df.repartitionByRange(num_blocks, *order)
        return cls(
            checkpoint_rows(
                partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id())
            ),
            keys,
            num_blocks,
        )

    def settled(self) -> Self:
        """Checkpoint the blocks if needed, so they can be reread without repeating a shuffle."""
        return (
            self
            if self.cheap_to_reread
            else replace(self, rows=checkpoint_rows(self.rows), cheap_to_reread=True)
        )

    def after_shuffle(self, df: DataFrame) -> Self:
        return replace(self, rows=df, cheap_to_reread=False)


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a key.

    `short` holds the unsplit series and `long` those split into blocks. `hidden` keys are excluded from results.
    """

    keys: list[str]
    order: list[str]
    short: DataFrame
    long: SeriesBlocks | None = None
    hidden: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Build one series per key, splitting skewed keys into blocks.

        If `df` is expensive to compute, pass its source table as `sized_by` to detect skew on that instead.
        That table does not need to have all the key columns.
        """
        keys, order = list(keys), list(order)
        sized_by = df if sized_by is None else sized_by
        sizing_keys = [key for key in keys if key in sized_by.columns]
        skewed = find_skewed_keys(sized_by, sizing_keys)
        if skewed is None:
            return cls(keys, order, df.repartition(*keys))
        long_keys = F.broadcast(skewed.sizes.select(*sizing_keys))
        blocks = SeriesBlocks.cut(
            df.join(long_keys, sizing_keys, "left_semi"),
            long_keys,
            [*keys, *order],
            skewed.blocks,
        )
        return cls(
            keys,
            order,
            df.join(long_keys, sizing_keys, "left_anti").repartition(*keys),
            blocks,
        )

    @classmethod
    def single(
        cls, df: DataFrame, order: Sequence[str], sized_by: DataFrame | None = None
    ) -> Self:
        """Build a single series from all rows. It is always split into blocks."""
        spark = df.sparkSession
        total_rows = (df if sized_by is None else sized_by).count()
        df = df.withColumn(_CONSTANT_KEY_COLUMN, F.lit(0))
        constant_key = F.broadcast(spark.sql(f"SELECT 0 AS {_CONSTANT_KEY_COLUMN}"))
        blocks = SeriesBlocks.cut(
            df, constant_key, order, compute_block_count(spark, total_rows)
        )
        return cls(
            [_CONSTANT_KEY_COLUMN],
            list(order),
            df.limit(0),
            blocks,
            hidden=(_CONSTANT_KEY_COLUMN,),
        )

    def to_frame(self) -> DataFrame:
        if self.long is None:
            return self.short
        return self.short.unionByName(self.long.rows.drop(BLOCK_COLUMN)).drop(
            *self.hidden
        )

    def aggregate(self, *columns: Column) -> DataFrame:
        """Aggregate each series to one row."""
        return (
            self.to_frame()
            .groupBy(*(key for key in self.keys if key not in self.hidden))
            .agg(*columns)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation, which must preserve the key, order and block columns."""
        long = self.long and replace(self.long, rows=func(self.long.rows))
        return replace(self, short=func(self.short), long=long)

    def where(self, condition: Column | str) -> Self:
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> Self:
        return self.transform(lambda df: df.drop(*columns))

    def join(self, lookup_df: DataFrame, how: str = "inner") -> Self:
        """Join a lookup table with a few rows per key. Only the rows matching the long series are broadcast."""
        short = self.short.join(lookup_df, self.keys, how)
        if self.long is None:
            return replace(self, short=short)
        long_lookup = F.broadcast(
            lookup_df.join(self.long.keys, self.long.keys.columns, "left_semi")
        )
        return replace(
            self,
            short=short,
            long=replace(
                self.long, rows=self.long.rows.join(long_lookup, self.keys, how)
            ),
        )

    def sorted_by(self, column: str) -> Self:
        """Sort each series by `column` ascending, then by the previous order. Keep only key and order columns."""
        order = [column, *self.order]
        columns = [*self.keys, *order]
        long = self.long and SeriesBlocks.cut(
            self.long.rows.select(columns), self.long.keys, columns, self.long.count
        )
        return replace(self, order=order, short=self.short.select(columns), long=long)

    def numbered(self, position_column: str, length_column: str | None = None) -> Self:
        """Add a 1-based row number per series and, if `length_column` is given, the series' row count."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {position_column: F.row_number().over(window).cast("bigint")}
        if length_column:
            columns[length_column] = F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        short = self.short.withColumns(columns)
        if self.long is None:
            return replace(self, short=short)
        source = self.settled()
        long = source.running(**{position_column: (F.sum, F.lit(1))}).long
        if length_column:
            lengths = F.broadcast(
                source.long.rows.groupBy(*self.keys).agg(
                    F.count("*").alias(length_column)
                )
            )
            long = replace(long, rows=long.rows.join(lengths, self.keys))
        return replace(self, short=short, long=long)

    def running(self, **aggregates: tuple[Aggregate, Column]) -> Self:
        """Add running aggregates up to and including each row, given as `name=(F.sum | F.min | F.max, value)`."""

        def build_running_columns(
            window: WindowSpec, frame_end: int = Window.currentRow
        ) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_fn(name).over(frame)
                for name, (agg_fn, _) in aggregates.items()
            }

        def aggregate_preceding_blocks(df: DataFrame) -> DataFrame:
            block_aggs = [
                agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
            ]
            per_block = df.groupBy(*self.keys, BLOCK_COLUMN).agg(*block_aggs)
            return per_block.withColumns(
                build_running_columns(
                    Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN), frame_end=-1
                )
            )

        with_values = self.with_columns(
            **{name: value for name, (_, value) in aggregates.items()}
        )
        return with_values._windowed(build_running_columns, aggregate_preceding_blocks)

    def look_back(self, max_lag: int, build_columns: WindowColumns) -> Self:
        """Add window columns that read at most `max_lag` rows before the current one."""

        def get_preceding_rows(df: DataFrame) -> DataFrame:
            newest_first = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(
                *map(F.desc, self.order)
            )
            block_tails = df.withColumn(
                "_age", F.row_number().over(newest_first)
            ).where(F.col("_age") <= max_lag)
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            tail = F.collect_list(F.struct(*df.drop(BLOCK_COLUMN).columns)).over(
                window.rowsBetween(1 - max_lag, 0)
            )
            return (
                block_tails.select(
                    "_age",
                    F.lead(BLOCK_COLUMN).over(window).alias("_next"),
                    tail.alias("_tail"),
                )
                .where("_age = 1 AND _next IS NOT NULL")
                .select(F.col("_next").alias(BLOCK_COLUMN), F.inline("_tail"))
            )

        return self._windowed(build_columns, get_preceding_rows)

    def settled(self) -> Self:
        """Checkpoint the long series' blocks if needed, so they can be reread. See `SeriesBlocks.settled`."""
        return replace(self, long=self.long and self.long.settled())

    def pinned(self) -> Self:
        """Checkpoint the series so it can be reused without recomputation."""
        return replace(self.settled(), short=checkpoint_rows(self.short))

    def _windowed(
        self,
        build_columns: WindowColumns,
        build_overlap: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Evaluate window columns per short series, and per block with the rows from `build_overlap` prepended."""
        short = self.short.withColumns(
            dict(build_columns(Window.partitionBy(*self.keys).orderBy(*self.order)))
        )
        if self.long is None:
            return replace(self, short=short)
        blocks_df = self.long.settled().rows
        overlap_df = build_overlap(blocks_df).withColumn(_OVERLAP_COLUMN, F.lit(True))
        combined = blocks_df.withColumn(_OVERLAP_COLUMN, F.lit(False)).unionByName(
            overlap_df, allowMissingColumns=True
        )
        window = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(
            F.desc(_OVERLAP_COLUMN), *self.order
        )
        result = (
            combined.withColumns(dict(build_columns(window)))
            .where(~F.col(_OVERLAP_COLUMN))
            .drop(_OVERLAP_COLUMN)
        )
        return replace(self, short=short, long=self.long.after_shuffle(result))


def with_global_row_number(
    df: DataFrame,
    order: Sequence[str],
    position_column: str,
    length_column: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a global row number and row count like `Series.single(...).numbered(...)`, in one shuffle instead of two.

    Each block is sorted and materialised with consecutive ids, which a per-block offset turns into row numbers.
    """
    num_blocks = compute_block_count(
        df.sparkSession, (df if sized_by is None else sized_by).count()
    )
    partitioned = df.repartitionByRange(num_blocks, *order).sortWithinPartitions(*order)
    with_ids = materialise(
        partitioned.withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                _SERIAL_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    block_stats = with_ids.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias(length_column), F.max(_SERIAL_COLUMN).alias(_SERIAL_COLUMN)
    )
    offset = F.sum(length_column).over(Window.orderBy(BLOCK_COLUMN)) - F.col(
        _SERIAL_COLUMN
    )
    offsets = materialise(
        block_stats.select(
            BLOCK_COLUMN,
            offset.alias(position_column),
            F.sum(length_column).over(Window.partitionBy()).alias(length_column),
        )
    )
    with_offsets = with_ids.join(F.broadcast(offsets), BLOCK_COLUMN)
    return with_offsets.select(
        *df.columns,
        (F.col(position_column) + F.col(_SERIAL_COLUMN)).alias(position_column),
        length_column,
    )
