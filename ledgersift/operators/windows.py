"""Exact running totals and trailing time windows that spread a skewed key's rows across many tasks."""

import math
import operator
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from ledgersift.functions.numbers import floor_div
from ledgersift.functions.times import HOUR, to_micros, period_index
from ledgersift.operators.joins import shuffle_partitions

# Up to this many shuffle partitions, one hour of a hot key with a third of a month's rows fills at most half a partition.
_PARTITIONS_PER_SPLIT = 1000


class Measure(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def row_count() -> Measure:
    """Return a measure that counts the rows in the window."""
    return total(lit(1))


def total(value: Column) -> Measure:
    """Return a measure that sums `value` over the window."""
    return Measure(value, F.sum, operator.add)


def min_measure(value: Column) -> Measure:
    """Return a measure for the minimum `value` in the window."""
    return Measure(value, F.min, least)


def highest(value: Column) -> Measure:
    """Return a measure for the maximum `value` in the window."""
    return Measure(value, F.max, greatest)


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows with the same `keys`. Keys must not be null.

    `block` splits the ordered rows into ranges and must be non-decreasing in `order`. Each block is summed in its
    own task, and only the block totals are combined. `df` is read twice, so it should be cheap or materialized.
    """
    rows = df.withColumn("_stretch", block)
    block_keys = [*keys, "_stretch"]
    totals = rows.groupBy(block_keys).agg(F.sum(value).alias("_total"))
    running_total = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_stretch"))
    offsets = totals.select(
        *block_keys, (running_total - col("_total")).alias("_offset")
    )
    window = (
        Window.partitionBy(block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = rows.join(offsets, block_keys).withColumn(
        output_col, col("_offset") + F.sum(value).over(window) - value
    )
    return summed.select(*df.columns, output_col)


def time_per_task(spark: SparkSession) -> timedelta:
    """Return the maximum time range per key and task. It shrinks as shuffle partitions, a proxy for data size, grow."""
    return HOUR / math.ceil(shuffle_partitions(spark) / _PARTITIONS_PER_SPLIT)


def trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    per_task: timedelta | None = None,
    **measures: Measure,
) -> DataFrame:
    """Aggregate each key's rows over the inclusive range `[t - span, t]` for every timestamp `t`.

    Returns one row per key and distinct timestamp, with one column per measure. Keys must not be null.

    A range frame would sort a key's whole history in one task and recompute every frame. Instead, time is
    bucketed into blocks of length `span`, so each window is a prefix of its own block plus a suffix of the
    previous one. Both are running aggregates (van Herk 1992), so the cost doesn't depend on the number of
    rows per window. Blocks longer than `per_task` (default: `time_per_task`) are split further into parts,
    and each part's results are merged with the partial aggregates of the other parts.
    """
    per_task = per_task or time_per_task(df.sparkSession)
    pre_agg = df.groupBy(*keys, time_col).agg(
        *(m.aggregate(m.value).alias(name) for name, m in measures.items())
    )
    is_carried = col("_carried")
    offset = pmod(unix_micros(time_col), lit(to_micros(span)))
    rows = pre_agg.withColumn("_carried", explode(array(lit(False), lit(True)))).select(
        *keys,
        time_col,
        is_carried,
        (period_index(time_col, span) + is_carried.cast("int")).alias("_block"),
        floor_div(offset, to_micros(per_task)).alias("_part"),
        offset.alias("_offset"),
        *(when(~is_carried, col(name)).alias(f"own_{name}") for name in measures),
        *(when(is_carried, col(name)).alias(f"carried_{name}") for name in measures),
    )
    block_keys = [*keys, "_block"]
    part_keys = [*keys, "_block", "_part"]
    part_windows = [
        Window.partitionBy(part_keys).orderBy(order("_offset")) for order in (asc, desc)
    ]
    results = _with_running_aggregates(rows, measures, *part_windows).filter(
        ~is_carried
    )
    if span > per_task:
        columns = {
            f"{side}_{name}": measure
            for name, measure in measures.items()
            for side in ("own", "carried")
        }
        totals = rows.groupBy(part_keys).agg(
            *(measure.aggregate(name).alias(name) for name, measure in columns.items())
        )
        block_windows = (
            Window.partitionBy(block_keys).orderBy(order("_part"))
            for order in (asc, desc)
        )
        frames = [
            window.rowsBetween(Window.unboundedPreceding, -1)
            for window in block_windows
        ]
        partials = _with_running_aggregates(totals, measures, *frames).select(
            *part_keys, struct(*measures).alias("_rest")
        )
        merged = {
            name: _merge_aggregates(measure, name, f"_rest.{name}")
            for name, measure in measures.items()
        }
        results = results.join(partials, part_keys).withColumns(merged)
    return results.select(*keys, time_col, *measures)


def _with_running_aggregates(
    df: DataFrame,
    measures: dict[str, Measure],
    asc_window: WindowSpec,
    desc_window: WindowSpec,
) -> DataFrame:
    """Add each measure by merging the current block's prefix aggregate with the previous block's suffix aggregate."""
    running_aggs = {
        f"{side}_{name}": measure.aggregate(f"{side}_{name}").over(window)
        for name, measure in measures.items()
        for side, window in (("own", asc_window), ("carried", desc_window))
    }
    merged = {
        name: _merge_aggregates(measure, f"own_{name}", f"carried_{name}")
        for name, measure in measures.items()
    }
    return df.withColumns(running_aggs).withColumns(merged)


def _merge_aggregates(measure: Measure, left: str, right: str) -> Column:
    return coalesce(measure.combine(col(left), col(right)), left, right)
