"""Generate synthetic time series from a table of specs.

Each sample is a closed-form function of its index, so any task can generate any range of any
series, and task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from gaugeline.functions.numbers import MAX_LONG
from gaugeline.operators.spread import explode_count

SHAPES = ("random", "trend", "periodic")

# Minimum allowed start_time: 2000-01-01 00:00 UTC.
EARLIEST_START = 946_684_800

_REQUIRED_COLUMNS = ("series", "start_time", "end_time", "rate", "shape", "lo", "hi")


def _finite_and_positive(column: str) -> str:
    return f"coalesce({column} > 0 AND {column} < double('Infinity'), false)"


def _decimal_product_sql(left: str, right: str) -> str:
    return f"cast({left} AS DECIMAL(19, 0)) * cast({right} AS DECIMAL(19, 0))"


def validate_specs(specs: DataFrame) -> DataFrame:
    """Add a ``valid`` flag, the failure ``reason`` and the sample count ``n`` (0 if invalid)."""
    has_missing_field = " OR ".join(f"{column} IS NULL" for column in _REQUIRED_COLUMNS)
    reason = expr(f"""
        CASE
            WHEN {has_missing_field} THEN 'a required field is missing'
            WHEN start_time < {EARLIEST_START} THEN 'start_time is before the year 2000'
            WHEN end_time < start_time THEN 'end_time is before start_time'
            WHEN lo < 0 THEN 'lo is negative'
            WHEN hi < lo THEN 'hi is below lo'
            WHEN NOT {_finite_and_positive("rate")} THEN 'rate is not finite and positive'
            WHEN shape NOT IN {SHAPES} THEN 'unknown shape'
            WHEN shape = 'periodic' AND NOT {_finite_and_positive("period_samples")}
                THEN 'period_samples is not finite and positive'
        END
    """)
    return specs.withColumn("reason", reason).selectExpr(
        "*",
        "reason IS NULL AS valid",
        "if(reason IS NULL, floor((end_time - start_time) / (1 / rate)), 0) AS n",
    )


def _sample_time(index: str) -> Column:
    return expr(f"timestamp_seconds(floor(start_time + ({index}) / rate))")


def spec_report(validated_specs: DataFrame) -> DataFrame:
    """Return each spec's validation result, sample count, and first and last timestamps."""
    has_samples = col("n") > 0
    return validated_specs.select(
        "spec_id",
        "series",
        "valid",
        "n",
        when(has_samples, _sample_time("0")).alias("first_ts"),
        when(has_samples, _sample_time("n - 1")).alias("last_ts"),
        "reason",
    )


def sample_grid(validated_specs: DataFrame) -> DataFrame:
    """Explode each valid spec into one row per sample, with index ``i`` and timestamp ``ts``."""
    return explode_count(validated_specs, "spec_id", col("n"), "i").withColumn(
        "ts", _sample_time("i")
    )


def _random_offset_sql(seed: int) -> str:
    uniform = f"shiftrightunsigned(xxhash64({seed}L, spec_id, i), 11) / {2**53}D"
    return f"floor({uniform} * (hi - lo))"


def _trend_offset_sql() -> str:
    return f"coalesce(try_multiply(i, hi - lo) div n, {_decimal_product_sql('i', 'hi - lo')} div n)"


def _periodic_offset_sql() -> str:
    half_period_sum = (
        "try_add(floor(period_samples / 2), greatest(ceil(period_samples / 2), 1))"
    )
    cycle_length = f"coalesce({half_period_sum}, {MAX_LONG})"
    steps = f"2 * least(i % {cycle_length}, {cycle_length} - i % {cycle_length})"
    scaled_steps = (
        f"coalesce(double(try_multiply({steps}, hi - lo)),"
        f" double({_decimal_product_sql(steps, 'hi - lo')}))"
    )
    return f"least(floor({scaled_steps} / period_samples), hi - lo)"


def generate_samples(validated_specs: DataFrame, seed: int = 0) -> DataFrame:
    """Expand the valid specs into ``spec_id, series, i, ts, value``.

    'random' draws uniformly from ``[lo, hi)``, 'trend' increases linearly from ``lo`` toward
    ``hi``, and 'periodic' is a triangle wave between the two with period ``period_samples``.
    """
    value_sql = f"""
        lo + CASE shape WHEN 'random' THEN {_random_offset_sql(seed)}
                        WHEN 'trend' THEN {_trend_offset_sql()}
                        ELSE {_periodic_offset_sql()} END AS value
    """
    return sample_grid(validated_specs).selectExpr(
        "spec_id", "series", "i", "ts", value_sql
    )
