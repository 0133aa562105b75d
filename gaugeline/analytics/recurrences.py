"""Recursive statistics, where each reading's result depends on the previous result.

Window functions cannot express these, so tasks process Arrow blocks. A series that is split into
several blocks uses a three-step parallel prefix scan: compute each block's state transition,
propagate the state through those transitions per series, then process each block from its initial
state. The result is equivalent to a single sequential pass over the series.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gaugeline.analytics.sequences import time_ordered_blocks
from gaugeline.operators.quantiles import exact_percentiles


def smooth_exponentially(readings: DataFrame, weight: float) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average with alpha ``weight``."""
    blocks = time_ordered_blocks(readings)
    rows = blocks.rows.withColumn("level", lit(None).cast("double"))
    if blocks.cuts is not None:
        initial_levels = (
            blocks.rows_of_cut_groups()
            .groupBy(blocks.block_keys)
            .applyInArrow(
                lambda block: _block_level_transform(block, weight),
                "series STRING, block INT, opening DOUBLE, kept DOUBLE, added DOUBLE",
            )
            .groupBy("series")
            .applyInArrow(_propagate_levels, "series STRING, block INT, level DOUBLE")
        )
        rows = blocks.rows.join(initial_levels, blocks.block_keys, "left")
    smoothed = rows.select(*blocks.block_keys, "us", "value", "level").groupBy(
        blocks.block_keys
    )
    smoothed = smoothed.applyInArrow(
        lambda block: _smooth_block(block, weight),
        "series STRING, us BIGINT, value BIGINT, smoothed DOUBLE",
    )
    return smoothed.selectExpr(
        "series", "timestamp_micros(us) AS ts", "value", "smoothed"
    )


def _first_value(table: pa.Table, column: str):
    return table[column][0].as_py()


def _with_block_keys(table: pa.Table, block: pa.Table) -> pa.Table:
    for key in ("series", "block"):
        table = table.append_column(key, pa.repeat(block[key][0], len(table)))
    return table


def _smooth(values: np.ndarray, initial_level: float, weight: float) -> np.ndarray:
    seeded = pd.Series(np.append(float(initial_level), values))
    return seeded.ewm(alpha=weight, adjust=False).mean().to_numpy()[1:]


def _block_level_transform(block: pa.Table, weight: float) -> pa.Table:
    """Compute the affine transform ``kept * x + added`` from a block's initial to final level."""
    values = block.sort_by("us")["value"].to_numpy()
    transform = {
        "opening": [float(values[0])],
        "kept": [(1.0 - weight) ** len(values)],
        "added": _smooth(values, 0, weight)[-1:],
    }
    return _with_block_keys(pa.table(transform), block)


def _propagate_levels(effects: pa.Table) -> pa.Table:
    effects = effects.sort_by("block")
    levels = [_first_value(effects, "opening")]
    for decay, offset in zip(effects["kept"].to_pylist(), effects["added"].to_pylist()):
        levels.append(decay * levels[-1] + offset)
    return effects.select(["series", "block"]).append_column(
        "level", pa.array(levels[:-1])
    )


def _smooth_block(block: pa.Table, weight: float) -> pa.Table:
    initial_level = _first_value(block, "level")
    readings = block.select(["series", "us", "value"]).sort_by("us")
    values = readings["value"].to_numpy()
    smoothed = _smooth(
        values, values[0] if initial_level is None else initial_level, weight
    )
    return readings.append_column("smoothed", pa.array(smoothed))


def drift_alarms(readings: DataFrame, iqr_factor: int = 5) -> DataFrame:
    """Detect drift from each series' median with a two-sided CUSUM (Page 1954).

    Let d be the series' interquartile range, floored at 1. Deviations beyond d/2 accumulate in each
    direction. A sum above ``iqr_factor * d`` raises an alarm and resets both sums to 0.
    """
    quartiles = exact_percentiles(
        readings, ["series"], "value", {"q1": 25, "median": 50, "q3": 75}
    )
    blocks = time_ordered_blocks(readings).join_per_group(quartiles.drop("n"))
    rows = blocks.rows.selectExpr("*", "0D AS up", "0D AS down")
    if blocks.cuts is not None:
        initial_sums = (
            blocks.rows_of_cut_groups()
            .groupBy(blocks.block_keys)
            .applyInArrow(
                lambda block: _block_cusum_transitions(block, iqr_factor),
                _TRANSITION_SCHEMA,
            )
            .groupBy("series")
            .applyInPandas(
                _propagate_cusum_state,
                "series STRING, block INT, up DOUBLE, down DOUBLE",
            )
        )
        rows = blocks.rows.join(initial_sums, blocks.block_keys, "left").fillna(
            0.0, ["up", "down"]
        )
    # The window keeps each block in one task. Adaptive execution may undo a plain repartition.
    block_start_expr = f"row_number() {blocks.over()} = 1 AS opens_block"
    rows = rows.drop("ts", "ends_block").selectExpr("*", block_start_expr)
    alarms = rows.sortWithinPartitions(*blocks.block_keys, "us").mapInArrow(
        lambda batches: _detect_alarms(batches, iqr_factor),
        "series STRING, us BIGINT, direction STRING, excess DOUBLE",
    )
    return alarms.selectExpr(
        "series", "timestamp_micros(us) AS ts", "direction", "excess"
    )


# Transitions are checked in `position` order. The first one where the initial sum for its `side`
# exceeds `above` applies. Each final sum is then max(initial + gain, floor).
_TRANSITION_COLUMNS = (
    "position",
    "side",
    "above",
    "up_gain",
    "down_gain",
    "up_floor",
    "down_floor",
)
_TRANSITION_SCHEMA = (
    ", ".join(f"{name} DOUBLE" for name in _TRANSITION_COLUMNS)
    + ", series STRING, block INT"
)


def _cusum_increments(
    rows: pa.Table | pa.RecordBatch, iqr_factor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each reading's two CUSUM increments and threshold, doubled to stay exact integers."""
    columns = np.array(
        [rows[name].to_numpy() for name in ("value", "q1", "median", "q3")]
    )
    if np.abs(columns.astype(float)).max() * len(rows) * (iqr_factor + 2) > 2**59:
        columns = columns.astype(object)
    values, q1, median, q3 = columns
    iqr = np.maximum(q3 - q1, 1)
    deviations = 2 * (values - median)
    return np.array([deviations - iqr, -deviations - iqr]), 2 * iqr_factor * iqr


def _first_alarms(
    increments: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both sides' prefix sums and, for each start index, the index of the first alarm if
    both sums start there at 0. The number of increments is used where no alarm fires.

    The search is vectorised over all start indices. It uses binary lifting on a sparse table of
    range maxima to skip ranges that do not exceed the threshold.
    """
    count = len(thresholds)
    prefix_sums = np.insert(increments, 0, 0, axis=1).cumsum(axis=1)
    first_alarm = np.full(count + 1, count)
    for side_sums in prefix_sums:
        range_max = [side_sums[1:]]
        while (span := 1 << len(range_max) - 1) < count:
            shifted_max = range_max[-1].take(np.arange(span, count + span), mode="clip")
            range_max.append(np.maximum(range_max[-1], shifted_max))
        indices = np.arange(count)
        bounds = side_sums[:-1] + thresholds
        for level in reversed(range(len(range_max))):
            indices += (range_max[level].take(indices, mode="clip") <= bounds).astype(
                int
            ) << level
        first_alarm[:-1] = np.minimum(first_alarm[:-1], indices)
    return prefix_sums, np.minimum.accumulate(first_alarm[::-1])[::-1]


def _detect_alarms(
    batches: Iterator[pa.RecordBatch], iqr_factor: int
) -> Iterator[pa.RecordBatch]:
    """Yield the CUSUM alarms for sorted blocks, vectorised over each batch."""
    carried_sums = None
    for batch in filter(len, batches):
        is_block_start = np.asarray(batch["opens_block"])
        offsets = np.flatnonzero(np.append(True, is_block_start[1:]))
        increments, thresholds = _cusum_increments(batch, iqr_factor)
        initial_sums = [
            list(map(int, batch[side].to_numpy()[offsets])) for side in ("up", "down")
        ]
        initial_sums = np.array(initial_sums, increments.dtype)
        if not is_block_start[0]:
            initial_sums[:, 0] = carried_sums
        # Insert each block's initial sums as an extra increment before its first reading.
        row_idx = np.insert(np.arange(len(batch)), offsets, offsets)
        prefix_sums, first_alarm = _first_alarms(
            np.insert(increments, offsets, initial_sums, axis=1), thresholds[row_idx]
        )

        starts = np.append(offsets + np.arange(len(offsets)), len(row_idx))
        next_reset = np.minimum(
            first_alarm + 1,
            np.append(np.repeat(starts[1:], np.diff(starts)), len(row_idx)),
        )
        resets = np.zeros(1, int)
        while resets[-1] < len(row_idx):
            resets = np.append(resets, next_reset[resets])
            next_reset = next_reset[next_reset]
        resets = np.unique(resets)

        segment_min = np.minimum.reduceat(prefix_sums, resets[:-1], axis=1)
        sums = np.maximum(prefix_sums[:, resets[1:]] - segment_min, 0)
        ends = row_idx[resets[1:] - 1]
        is_alarm = sums.max(axis=0) > thresholds[ends]
        carried_sums = (sums[:, -1] * (not is_alarm[-1])).tolist()
        up, down = sums[:, is_alarm]
        alarms = batch.select(["series", "us"]).take(ends[is_alarm])
        alarms = alarms.append_column("direction", pc.if_else(up > down, "up", "down"))
        yield alarms.append_column(
            "excess", pa.array(np.maximum(up, down).astype(float) / 2)
        )


def _block_cusum_transitions(block: pa.Table, iqr_factor: int) -> pa.Table:
    """Compute the transitions that map any initial CUSUM state to the block's final state.

    An alarm resets the state, so the initial sums only affect alarms by making the first one fire
    earlier. That can only happen at a reading where one side's prefix sum reaches a new maximum.
    """
    increments, thresholds = _cusum_increments(block.sort_by("us"), iqr_factor)
    prefix_sums, first_alarm = _first_alarms(increments, thresholds)
    count = len(block)
    last_reset = np.where(first_alarm < count, first_alarm + 1, np.arange(count + 1))
    for _ in range(count.bit_length()):
        last_reset = last_reset[last_reset]
    suffix_min = np.minimum.accumulate(prefix_sums[:, ::-1], axis=1)[:, ::-1]
    final_sums = prefix_sums[:, -1:] - suffix_min[:, last_reset]

    is_new_max = prefix_sums[:, 1:] > np.maximum.accumulate(prefix_sums, axis=1)[:, :-1]
    sides, max_idx = np.nonzero(is_new_max[:, : first_alarm[0]])
    reset_gains = np.full((2, len(max_idx)), -np.inf)
    early_alarms = [
        max_idx,
        sides,
        thresholds[0] - prefix_sums[sides, max_idx + 1],
        *reset_gains,
        *final_sums[:, max_idx + 1],
    ]
    gains = prefix_sums[:, -1] if first_alarm[0] == count else [-np.inf, -np.inf]
    transitions = np.column_stack(
        [[count, 0, -1, *gains, *final_sums[:, 0]], early_alarms]
    ).astype(float)
    return _with_block_keys(
        pa.table(dict(zip(_TRANSITION_COLUMNS, transitions))), block
    )


def _propagate_cusum_state(outcomes: pd.DataFrame) -> pd.DataFrame:
    sums, initial_states = (0.0, 0.0), {}
    for transition in outcomes.sort_values(["block", "position"]).itertuples():
        if (
            transition.block not in initial_states
            and sums[int(transition.side)] > transition.above
        ):
            initial_states[transition.block] = (
                transition.series,
                transition.block,
                *sums,
            )
            sums = (
                max(sums[0] + transition.up_gain, transition.up_floor),
                max(sums[1] + transition.down_gain, transition.down_floor),
            )
    return pd.DataFrame(
        initial_states.values(), columns=["series", "block", "up", "down"]
    )
