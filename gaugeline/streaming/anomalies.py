"""Streaming anomaly detection on individual readings, for sensors without alerting rules."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    inline,
    pmod,
    struct,
    window,
    xxhash64,
)

from gaugeline.functions.time import hour_of_day, period_index
from gaugeline.operators.blocks import split_groups
from gaugeline.operators.quantiles import exact_percentiles
from gaugeline.operators.readings import COMPLETE, filter_valid_readings
from gaugeline.operators.salting import salted_join
from gaugeline.session import get_shuffle_partitions
from gaugeline.sources.tables import keep_latest_by
from gaugeline.streaming.job import Reader, StreamJob

_MODEL_SCHEMA = "series STRING, slot BIGINT, level DOUBLE, spread DOUBLE, updates BIGINT, trusted BOOLEAN"
_BUNDLES_PER_SLOT = 256
_BUCKETS_PER_PARTITION = 8
_RETAINED_VERSIONS = 16


def _load_or_create_snapshot(job: StreamJob, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` on the first run and read it back, so a restarted job uses the same snapshot."""
    table = job.table(name, df.schema)
    table.replace(df, number=0)
    return table.read()


def baseline_deviations(
    job: StreamJob, feed: DataFrame, archived: DataFrame, min_readings: int = 10
) -> Reader:
    """Flag readings outside their series' archived min/max range for that hour of the day.

    A reading must be outside by more than a quarter of the range. A live feed is concentrated in
    the current hour, so the join is salted to avoid skew from high-volume series.
    """
    hour = hour_of_day("ts").alias("hour_of_day")
    bounds = archived.where(COMPLETE).groupBy("series", hour)
    bounds = bounds.agg(
        F.min("value").alias("usual_min"),
        F.max("value").alias("usual_max"),
        count("*").alias("n"),
    )
    baselines = _load_or_create_snapshot(
        job, "baselines", bounds.where(f"n >= {min_readings}")
    )
    low = "cast(usual_min AS DECIMAL(20))"
    high = "cast(usual_max AS DECIMAL(20))"

    def find_deviations(readings: DataFrame) -> DataFrame:
        return (
            salted_join(readings, baselines, ["series", "hour_of_day"], spread_by="seq")
            .where("value NOT BETWEEN usual_min AND usual_max")
            .where(f"4 * greatest({low} - value, value - {high}) > {high} - {low}")
            .selectExpr(
                *("seq", "series", "ts", "value", "usual_min", "usual_max"),
                "if(value < usual_min, 'low', 'high') AS direction",
            )
        )

    return job.append_finished(
        "deviations", feed.where(COMPLETE).select("*", hour), find_deviations
    )


@dataclass(frozen=True)
class LevelTracker:
    """A per-series model of an exponentially weighted level and the typical deviation from it.

    The model is updated once per slot from the slot's quartiles, with clipped steps. A spike has
    little effect, while a sustained shift is flagged for a few slots until the model adapts.

    Attributes:
        rate: Steady-state smoothing factor, i.e. the weight given to a new slot.
        limit: Anomaly threshold on the distance from the level, in multiples of the spread.
        warm_up: Number of slots required before a series without history can be flagged.
    """

    rate: float = 0.1
    limit: float = 6.0
    warm_up: int = 5

    def follow(self, slots: pa.Table) -> pa.Table:
        """Return the model state before each slot, plus the final state of each series.

        Updates are vectorized across series: all first slots, then all second slots, and so on.
        """
        slots = slots.sort_by([("series", "ascending"), ("slot", "ascending")])
        ends = pc.run_end_encode(slots["series"].combine_chunks()).run_ends.to_numpy()
        starts = np.append(0, ends[:-1])
        quartiles = [
            slots[name].to_numpy().astype(float) for name in ("q1", "median", "q3")
        ]
        defaults = {
            "level": pa.array(quartiles[1]),
            "spread": 0.0,
            "updates": 0,
            "trusted": False,
        }
        # Append one extra row per series to hold its final model state.
        indices = np.append(np.arange(len(slots)), ends - 1)
        models = {
            key: pc.coalesce(slots[key], defaults[key]).to_numpy()[indices]
            for key in defaults
        }
        row_idx, final_idx = starts, len(slots) + np.arange(len(ends))
        while len(row_idx):
            model = {key: values[row_idx] for key, values in models.items()}
            has_next = row_idx + 1 < ends
            next_idx = np.where(has_next, row_idx + 1, final_idx)
            for key, values in self._learn(
                model, *(q[row_idx] for q in quartiles)
            ).items():
                models[key][next_idx] = values
            row_idx, ends, final_idx = (
                next_idx[has_next],
                ends[has_next],
                final_idx[has_next],
            )
        keys = {name: slots[name].take(indices) for name in ("series", "slot")}
        return pa.table(
            {**keys, **models, "is_latest": np.arange(len(indices)) >= len(slots)}
        )

    def _learn(
        self, model: dict, q1: np.ndarray, median: np.ndarray, q3: np.ndarray
    ) -> dict:
        level = model["level"]
        spread = model["spread"]
        updates = model["updates"] + 1
        max_delta = self.limit * np.maximum(spread, 1.0)
        weight = np.maximum(self.rate, 1 / (updates + 1))
        deviation = (abs(q1 - level) + abs(q3 - level)) / 2
        return {
            "level": level
            + weight * np.maximum(-max_delta, np.minimum(max_delta, median - level)),
            "spread": spread + weight * (np.minimum(deviation, max_delta) - spread),
            "updates": updates,
            "trusted": model["trusted"] | (updates >= self.warm_up),
        }


def adaptive_anomalies(
    job: StreamJob,
    feed: DataFrame,
    archived: DataFrame,
    tracker: LevelTracker = LevelTracker(),
) -> Reader:
    """Flag readings far from the level predicted by their series' model, trained on earlier slots.

    Models are initialized from the archive. Readings are buffered in streaming state, bucketed by
    ``seq``, until their slot is complete. Only a series' slot quartiles go to a single task, so a
    high-volume series stays distributed, which state keyed by series would not allow.
    """
    keep_latest = keep_latest_by(["series"], "updates")
    models = job.table("models", _MODEL_SCHEMA, merge=keep_latest)
    if not models.last_write():
        models.append(_prior_models(archived), number=0)
    anomalies = job.table(
        "anomalies",
        "seq BIGINT, series STRING, ts TIMESTAMP, value BIGINT, slot BIGINT, expected DOUBLE, "
        "score DOUBLE",
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        quartiles = {"q1": 25, "median": 50, "q3": 75}
        slots = exact_percentiles(
            readings, ["series", "slot"], "value", quartiles, ["seq"]
        )
        previous_models = models.read(before=batch_id + 1)
        slot_models = slots.join(
            previous_models.drop("slot").hint("shuffle_hash"), "series", "left"
        )
        bucket = pmod(
            xxhash64("series"),
            _BUCKETS_PER_PARTITION * get_shuffle_partitions(job.spark),
        )
        buckets = slot_models.withColumn("lot", bucket).groupBy("lot")
        model_states = buckets.applyInArrow(
            lambda table: tracker.follow(table), f"{_MODEL_SCHEMA}, is_latest BOOLEAN"
        )
        model_states.persist()
        try:
            active_models = model_states.where("trusted AND NOT is_latest")
            blocks = split_groups(readings, ["series", "slot"], "seq").join_per_group(
                active_models
            )
            scored = blocks.rows.selectExpr(
                "*",
                "level AS expected",
                "(value - level) / greatest(spread, 1) AS score",
            )
            job.store(anomalies, scored.where(F.abs("score") > tracker.limit), batch_id)
            updated_models = model_states.where("is_latest").drop("is_latest")
            models.replace(
                keep_latest(updated_models.unionByName(previous_models)), batch_id + 1
            )
            models.discard_own_superseded(_RETAINED_VERSIONS)
        finally:
            model_states.unpersist()

    slot_seconds = job.options.slot_seconds
    bundle = pmod(xxhash64("seq"), _BUNDLES_PER_SLOT).alias("bundle")
    buffered_readings = (
        job.with_clock(filter_valid_readings(job.admit(feed)), "arrived_at")
        .groupBy(window("arrived_at", f"{slot_seconds} seconds"), bundle)
        .agg(collect_set(struct("seq", "series", "ts", "value")).alias("readings"))
        .select(
            inline("readings"), period_index("window.start", slot_seconds).alias("slot")
        )
    )
    job.each_batch("anomalies", buffered_readings, process_batch)
    return anomalies.read


def _prior_models(archived: DataFrame) -> DataFrame:
    """Build wide initial models from each series' archived median and p10-p90 range."""
    percentiles = {"low": 10, "median": 50, "high": 90}
    return exact_percentiles(
        filter_valid_readings(archived), ["series"], "value", percentiles
    ).selectExpr(
        "series",
        "bigint(NULL) AS slot",
        "double(median) AS level",
        "(double(high) - low) / 2 AS spread",
        "0L AS updates",
        "n >= 10 AS trusted",
    )
