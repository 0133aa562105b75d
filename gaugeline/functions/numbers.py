"""Exact arithmetic on 64-bit integers and on numbers written as text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, try_subtract

MAX_LONG = 2**63 - 1
PLAIN_DECIMAL = r"[+-]?\d+(?:\.\d+)?"
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# The first second of the year 10000; later times are taken for milliseconds or junk.
MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800

# Groups: sign, whole digits, fraction digits, exponent.
_NUMBER = r"^([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"
_SHORT_NUMBER = r"^[+-]?\d{1,18}(?:\.\d+)?\z"
_SHORT_TIME = r"^\d{1,11}(?:\.\d{1,6})?\z"


def difference(left: Column | str, right: Column | str) -> Column:
    """``left - right`` as a double, also where the exact result needs more than 64 bits."""
    left, right = (
        col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return coalesce(
        try_subtract(left, right).cast("double"), left.cast("double") - right
    )


def _fixed_point(text: str, places: int) -> str:
    """SQL for the number in ``text`` times ``10**places``, truncated toward zero.

    Null if the text is no decimal number or the result needs more than 64 bits. A cast through a
    double or a decimal would round long numbers, so the decimal point is moved in the text.
    """
    sign, whole, fraction, exponent = (
        f"regexp_extract({text}, r'{_NUMBER}', {group})" for group in range(1, 5)
    )
    digits = f"trim(LEADING '0' FROM concat({whole}, {fraction}))"
    shift = (
        f"coalesce(try_cast({exponent} AS DOUBLE), 0) + {places} - length({fraction})"
    )
    kept = f"(length({digits}) + {shift})"
    return f"""
        CASE WHEN NOT {text} RLIKE r'{_NUMBER}' THEN NULL
             WHEN {digits} = '' OR {kept} <= 0 THEN 0
             WHEN {kept} <= 19
                THEN try_cast(concat({sign}, rpad({digits}, int({kept}), '0')) AS BIGINT) END
    """


def _without_codegen(column: str, rare_case: str) -> str:
    """SQL that evaluates ``rare_case`` with ``text`` standing for the column.

    Lambdas are interpreted. That keeps a long, rarely taken branch out of the generated code, which
    it would make too large for the JVM to compile.
    """
    return f"transform(array({column}), text -> {rare_case})[0]"


def parse_integer(column: str) -> Column:
    """The decimal number in a text column, truncated toward zero; null unless it fits 64 bits."""
    return expr(f"""
        if({column} RLIKE r'{_SHORT_NUMBER}', bigint(substring_index({column}, '.', 1)),
           {_without_codegen(column, _fixed_point("text", 0))})
    """)


def parse_epoch_seconds(column: str) -> Column:
    """The instant that a text column gives in epoch seconds, to the nearest microsecond.

    Null if the text is no number, is negative, or lies beyond the year 9999.
    """
    tenths = _fixed_point("text", 7)
    in_calendar = f"{tenths} < {MAX_EPOCH_SECONDS_EXCLUSIVE * 10**7} AND text NOT RLIKE '^-[0.]*[1-9]'"
    micros = _without_codegen(column, f"if({in_calendar}, ({tenths} + 5) div 10, NULL)")
    return expr(f"""
        if({column} RLIKE r'{_SHORT_TIME}', timestamp_seconds(cast({column} AS DECIMAL(17, 6))),
           timestamp_micros({micros}))
    """)
