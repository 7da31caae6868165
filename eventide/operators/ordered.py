"""Scans in a global order without funnelling the data through one task.

A running maximum over the whole log in arrival order (the watermark) or a
dense row position over a sorted table cannot be written as a Spark window
without an unpartitioned ``Window``, which would put every row in one task.
Instead the rows are range-partitioned on the order key (Spark samples the
key, so even one hot second of arrivals is split across ranges), sorted within
each range and checkpointed so that every later pass sees the same ranges.
One pass computes a small per-range summary; a prefix over those summaries
(one row per range) is broadcast back as each range's carry-in, and a second
pass finishes every row inside its own range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import session

RANGE = "_range"

# Stand-in for "no earlier event" inside the vectorised scans.
_NONE = np.iinfo(np.int64).min


# Target rows per range: a range is sorted and scanned by one task, whose memory takes
# up to a kilobyte per row (ids, times and maps of features), so a million stay near a gigabyte.
ROWS_PER_RANGE = 1_000_000


def range_count(spark, rows_hint: int | None = None) -> int:
    """Number of ranges: one per core of the session, raised so that no range
    is expected to hold more than ``ROWS_PER_RANGE`` of ``rows_hint`` rows.

    Every range is one task in each scan and one row in the carried
    summaries, so the count follows the data volume and the cluster size,
    not the shuffle partition setting.
    """
    n = max(1, spark.sparkContext.defaultParallelism)
    if rows_hint:
        n = max(n, -(-int(rows_hint) // ROWS_PER_RANGE))
    return n


def arrival_ranges(
    df: DataFrame,
    order_cols: Sequence[str],
    num_ranges: int | None = None,
    rows_hint: int | None = None,
) -> DataFrame:
    """Rows split into contiguous, sorted ranges of ``order_cols``, checkpointed.

    The result carries ``_range``, the index of the range (ranges are numbered
    in key order).  The checkpoint goes to the session's shared checkpoint
    folder; it pins the sampled range bounds so recomputation after a lost
    executor sees exactly the same ranges.  ``rows_hint`` (an upper bound on
    the rows, e.g. from Parquet footers) sizes the ranges for large inputs.
    """
    spark = df.sparkSession
    session.checkpoint_dir(spark)
    n = num_ranges or range_count(spark, rows_hint)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(RANGE, F.spark_partition_id())
    )
    return ranged.checkpoint(eager=True)


def _exclusive_prefix_max(t: np.ndarray, carry: int) -> np.ndarray:
    """For each position, the maximum of ``carry`` and all earlier values."""
    out = np.empty_like(t)
    if len(t) == 0:
        return out
    out[0] = carry
    if len(t) > 1:
        np.maximum.accumulate(t[:-1], out=out[1:])
        np.maximum(out[1:], carry, out=out[1:])
    return out


def _runs(ranges: np.ndarray) -> list[tuple[int, int]]:
    """Start and stop of each run of equal range ids (normally a single run)."""
    if len(ranges) == 0:
        return []
    cuts = np.flatnonzero(ranges[1:] != ranges[:-1]) + 1
    starts = np.concatenate(([0], cuts))
    stops = np.concatenate((cuts, [len(ranges)]))
    return list(zip(starts.tolist(), stops.tolist()))


def _late_flags(t: np.ndarray, carry: int, offset_us: int) -> tuple[np.ndarray, np.ndarray]:
    prior = _exclusive_prefix_max(t, carry)
    has = prior != _NONE
    watermark = np.where(has, prior - offset_us, 0)
    late = has & (t < watermark)
    return watermark, late


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def _late_totals_scan(offset_us: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[int, list[int]] = {}
        for batch in batches:
            ranges = _column(batch, RANGE)
            t = _column(batch, "_t")
            carry_in = _column(batch, "_carry_max")
            for start, stop in _runs(ranges):
                r = int(ranges[start])
                running = state.setdefault(r, [int(carry_in[start]), 0])
                seg = t[start:stop]
                _, late = _late_flags(seg, running[0], offset_us)
                running[0] = max(running[0], int(seg.max()))
                running[1] += int(late.sum())
        if state:
            keys = sorted(state)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int32()), pa.array([state[k][1] for k in keys], pa.int64())],
                names=[RANGE, "_late_total"],
            )

    return scan


def _late_rows_scan(offset_us: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[int, list[int]] = {}
        for batch in batches:
            ranges = _column(batch, RANGE)
            t = _column(batch, "_t")
            carry_in = _column(batch, "_carry_max")
            wm = np.zeros(len(t), dtype=np.int64)
            has = np.zeros(len(t), dtype=bool)
            late = np.zeros(len(t), dtype=bool)
            count = np.zeros(len(t), dtype=np.int64)
            for start, stop in _runs(ranges):
                r = int(ranges[start])
                running = state.setdefault(r, [int(carry_in[start]), 0])
                seg = t[start:stop]
                prior = _exclusive_prefix_max(seg, running[0])
                seg_has = prior != _NONE
                seg_wm = np.where(seg_has, prior - offset_us, 0)
                seg_late = seg_has & (seg < seg_wm)
                wm[start:stop] = seg_wm
                has[start:stop] = seg_has
                late[start:stop] = seg_late
                count[start:stop] = np.cumsum(seg_late) + running[1]
                running[0] = max(running[0], int(seg.max()))
                running[1] += int(seg_late.sum())
            arrays = list(batch.columns) + [
                pa.array(wm, pa.int64(), mask=~has),
                pa.array(late, pa.bool_()),
                pa.array(count, pa.int64()),
            ]
            names = list(batch.schema.names) + ["_watermark_us", "is_late", "_local_late"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return scan


def running_watermark(
    ranged: DataFrame,
    order_cols: Sequence[str],
    time_col: str,
    offset_ms: int,
    initial_max_us: int | None = None,
    initial_late: int = 0,
) -> DataFrame:
    """Per-row watermark, late flag and running late count in range order.

    ``ranged`` comes from :func:`arrival_ranges` over ``order_cols``.  For each row the watermark
    is the greatest ``time_col`` among strictly earlier rows minus
    ``offset_ms`` (NULL before any row); the row is late when its time is
    below it.  ``initial_max_us`` and ``initial_late`` carry the state of
    earlier input, as a stream does between micro-batches.
    """
    offset_us = offset_ms * 1000
    start_max = _NONE if initial_max_us is None else int(initial_max_us)
    base = ranged.withColumn("_t", F.unix_micros(F.col(time_col)))

    maxima = base.groupBy(RANGE).agg(F.max("_t").alias("_range_max"))
    # One row per range: the window runs over the range summaries only.
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(
        RANGE,
        F.greatest(F.coalesce(F.max("_range_max").over(before), F.lit(start_max)), F.lit(start_max))
        .cast("bigint")
        .alias("_carry_max"),
    )
    # The broadcast join keeps each range's sorted order; the sort restates the
    # requirement and is removed by the planner when already satisfied.
    with_carry = base.join(F.broadcast(carry), RANGE).sortWithinPartitions(*order_cols)

    totals_schema = T.StructType(
        [T.StructField(RANGE, T.IntegerType()), T.StructField("_late_total", T.LongType())]
    )
    totals = with_carry.select(RANGE, "_t", "_carry_max").mapInArrow(
        _late_totals_scan(offset_us), totals_schema
    )
    late_before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    late_carry = totals.select(
        RANGE,
        (F.coalesce(F.sum("_late_total").over(late_before), F.lit(0)) + F.lit(initial_late))
        .cast("bigint")
        .alias("_late_carry"),
    )

    row_schema = T.StructType(
        list(with_carry.schema.fields)
        + [
            T.StructField("_watermark_us", T.LongType()),
            T.StructField("is_late", T.BooleanType()),
            T.StructField("_local_late", T.LongType()),
        ]
    )
    rows = with_carry.mapInArrow(_late_rows_scan(offset_us), row_schema)
    out = rows.join(F.broadcast(late_carry), RANGE)
    return out.withColumn("watermark", F.timestamp_micros(F.col("_watermark_us"))).withColumn(
        "late_count", F.col("_local_late") + F.col("_late_carry")
    ).drop("_t", "_carry_max", "_watermark_us", "_local_late", "_late_carry")


def dense_positions(
    df: DataFrame, order_cols: Sequence[str], name: str = "position", rows_hint: int | None = None
) -> DataFrame:
    """Number rows 1..n in the order of ``order_cols`` without a global window.

    Rows are range-partitioned and sorted, per-range counts are prefix-summed
    over the (few) ranges, and each row adds its offset within the range,
    read from ``monotonically_increasing_id`` which follows the sorted order.
    """
    ranged = arrival_ranges(df, order_cols, rows_hint=rows_hint)
    counts = ranged.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(RANGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = ranged.withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col(RANGE).cast("bigint"), 33)
    )
    return (
        local.join(F.broadcast(offsets), RANGE)
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
        .drop(RANGE, "_offset", "_local")
    )


def _next_value_scan(key_col: str, value_col: str, out_col: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            emit, held = batch.slice(0, batch.num_rows - 1), batch.slice(batch.num_rows - 1, 1)
            if emit.num_rows:
                yield _with_next(emit, batch, key_col, value_col, out_col, None)
        if held is not None:
            yield _with_next(held, held, key_col, value_col, out_col, "_next_range_first")

    return scan


def _with_next(emit, window, key_col, value_col, out_col, boundary):
    """``emit`` rows with the value of the following row of ``window`` when it
    has the same key; the last row of a range looks at the next range's first row."""
    n = emit.num_rows
    keys = window.column(window.schema.get_field_index(key_col)).to_pylist()
    vals = window.column(window.schema.get_field_index(value_col))
    if boundary is None:
        nxt_keys = keys[1 : n + 1]
        nxt_vals = vals.slice(1, n).to_pylist()
    else:
        first_key = emit.column(emit.schema.get_field_index(boundary + "_key")).to_pylist()
        first_val = emit.column(emit.schema.get_field_index(boundary + "_value")).to_pylist()
        nxt_keys, nxt_vals = first_key, first_val
    own = keys[:n]
    out = [v if k is not None and k == o else None for o, k, v in zip(own, nxt_keys, nxt_vals)]
    value_type = window.schema.field(value_col).type
    arrays = list(emit.columns) + [pa.array(out, value_type)]
    return pa.RecordBatch.from_arrays(arrays, names=list(emit.schema.names) + [out_col])


def next_in_key(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    rows_hint: int | None = None,
) -> DataFrame:
    """Per row, ``value_col`` of the next row with the same key in key-then-order
    sequence (a ``lead`` over ``partitionBy(key)``), without putting a key's rows
    in one task: rows are range-partitioned on (key, order), so a key with a huge
    share of the rows is split over several ranges, and each range's last row
    looks at the first row of the next non-empty range."""
    keys = [key_col, *order_cols]
    ranged = arrival_ranges(df, keys, rows_hint=rows_hint)
    first = F.min_by(F.struct(F.col(key_col).alias("k"), F.col(value_col).alias("v")), F.struct(*keys))
    firsts = ranged.groupBy(RANGE).agg(first.alias("_first"))
    following = Window.orderBy(RANGE)
    boundary = firsts.select(
        RANGE,
        F.lead(F.col("_first.k")).over(following).alias("_next_range_first_key"),
        F.lead(F.col("_first.v")).over(following).alias("_next_range_first_value"),
    )
    with_boundary = ranged.join(F.broadcast(boundary), RANGE).sortWithinPartitions(*keys)
    schema = T.StructType(
        list(with_boundary.schema.fields)
        + [T.StructField(out_col, with_boundary.schema[value_col].dataType)]
    )
    out = with_boundary.mapInArrow(_next_value_scan(key_col, value_col, out_col), schema)
    return out.drop(RANGE, "_next_range_first_key", "_next_range_first_value")


def _latest_value_scan(key_col: str, value_col: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: tuple[pa.Array, pa.Array] | None = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if carried is None:
                carried = batch.column("_carry_key").slice(0, 1), batch.column("_carry_value").slice(0, 1)
            # The carried row stands before the batch, as if it were its first.
            keys = pa.concat_arrays([carried[0], batch.column(key_col)])
            values = pa.concat_arrays([carried[1], batch.column(value_col)])
            rows = np.arange(len(keys))
            known = np.maximum.accumulate(np.where(values.is_valid().to_numpy(zero_copy_only=False), rows, 0))
            codes = pc.fill_null(keys.dictionary_encode().indices, -1).to_numpy()
            key_start = np.maximum.accumulate(np.where(np.r_[True, codes[1:] != codes[:-1]], rows, 0))
            in_key = (known >= key_start) & (codes >= 0)
            latest = values.take(pa.array(known, mask=~in_key)).slice(1)
            carried = keys.slice(known[-1], 1), values.slice(known[-1], 1)
            place = batch.schema.get_field_index(value_col)
            yield batch.set_column(place, batch.schema.field(value_col), latest)

    return scan


def latest_in_key(
    df: DataFrame, key_col: str, order_cols: Sequence[str], value_col: str, rows_hint: int | None = None
) -> DataFrame:
    """``value_col`` of the last row at or before each row that has one and shares its key.

    This merges what changes with what asks for it: both lie in one sequence of key and order, and
    each range carries its last value on to the next.  So a key with very many rows of either kind is
    spread over tasks, and rows without a key are too; these get no value.
    """
    keys = [key_col, *order_cols]
    ranged = arrival_ranges(df, keys, rows_hint=rows_hint)
    has_value = F.col(value_col).isNotNull()
    held = F.struct(F.col(key_col).alias("k"), F.col(value_col).alias("v"))
    # Rows without a value have no place in the order here, so they never win.
    lasts = ranged.groupBy(RANGE).agg(F.max_by(held, F.when(has_value, F.struct(*keys))).alias("_last"))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last("_last", ignorenulls=True).over(before)
    carry = lasts.select(RANGE, carried.alias("_c")).select(RANGE, F.col("_c.k").alias("_carry_key"), F.col("_c.v").alias("_carry_value"))
    with_carry = ranged.join(F.broadcast(carry), RANGE).sortWithinPartitions(*keys)
    merged = with_carry.mapInArrow(_latest_value_scan(key_col, value_col), with_carry.schema)
    return merged.drop(RANGE, "_carry_key", "_carry_value")
