"""Alert rule types, and parsing and validation of configured rules.

A configured rule is a row of ``rule_id, series, window_size, rule, threshold``. ``rule`` names a
:class:`Rule`, or is null to enable only statistics and missing-data detection.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    get,
    lit,
    regexp_extract,
    when,
)

from gaugeline.functions.numbers import ASCII_WHITE_SPACE, PLAIN_DECIMAL, difference
from gaugeline.sources.tables import store

log = logging.getLogger(__name__)

RULE_COLUMNS = ("rule_id", "series", "window_size", "rule", "threshold")


@dataclass(frozen=True)
class Rule:
    """A named alert condition evaluated on a single window.

    ``fires`` and ``message`` build expressions over the columns ``max_value, min_value, sum_value,
    n, avg_value, threshold``. With ``needs_history`` they may also read ``history``, the summaries
    of the window's non-empty slots, oldest first. They are never evaluated on an empty window.
    """

    name: str
    fires: Callable[[], Column]
    message: Callable[[], Column]
    default_threshold: float | None = None
    needs_history: bool = False
    aliases: tuple[str, ...] = ()


@dataclass(frozen=True)
class RuleBook:
    """An immutable registry of the rule types available to a job."""

    rules: tuple[Rule, ...] = ()

    def register(self, rule: Rule) -> "RuleBook":
        """Return a new registry with ``rule`` added, leaving this one unchanged."""
        registered_names = {
            name
            for existing in self.rules
            for name in (existing.name, *existing.aliases)
        }
        if conflicts := registered_names & {rule.name, *rule.aliases}:
            raise ValueError(
                f"rule name already registered: {', '.join(sorted(conflicts))}"
            )
        return RuleBook((*self.rules, rule))

    def dispatch(self, build_expr: Callable[[Rule], Column]) -> Column:
        """Select the expression built for each row's ``rule``, or null if it is not registered."""
        return _first_match(
            (col("rule") == rule.name, build_expr(rule)) for rule in self.rules
        )

    def resolve(self, name: Column) -> Column:
        """Resolve a name or alias to its canonical rule name, or null if it is not registered."""
        return _first_match(
            (name.isin(rule.name, *rule.aliases), lit(rule.name)) for rule in self.rules
        )

    def threshold(self) -> Column:
        """Return the row's ``threshold``, falling back to its rule's default."""
        default = self.dispatch(lambda rule: lit(rule.default_threshold).cast("double"))
        return coalesce("threshold", default)


def _first_match(branches: Iterable[tuple[Column, Column]]) -> Column:
    case_expr = when(lit(False), None)
    for condition, result in branches:
        case_expr = case_expr.when(condition, result)
    return case_expr


def value_range() -> Column:
    """Return the difference between a window's maximum and minimum values."""
    return difference("max_value", "min_value")


def _maxima_increasing() -> Column:
    increase_flags = "transform(history, (s, i) -> i = 0 OR s.max_value > get(history, i - 1).max_value)"
    return expr(f"size(history) >= 3 AND array_min({increase_flags})")


# The two built-in rules and their default thresholds. The aliases support legacy rule files.
RANGE = Rule(
    "range",
    fires=lambda: value_range() > col("threshold"),
    message=lambda: expr(
        "concat('values span ', min_value, ' to ', max_value, ', more than ', threshold)"
    ),
    default_threshold=7,
    aliases=("seriesA_alert",),
)
LOW_AVG = Rule(
    "low_avg",
    fires=lambda: expr("avg_value < threshold"),
    message=lambda: expr("concat('average ', avg_value, ' is below ', threshold)"),
    default_threshold=3,
    aliases=("seriesB_alert",),
)
BUILT_IN_RULES = RuleBook((RANGE, LOW_AVG))

# An opt-in, order-sensitive rule that also serves as a template for custom rules.
RISING = Rule(
    "rising",
    fires=_maxima_increasing,
    message=lambda: expr("concat('the maximum rose over ', size(history), ' slots')"),
    needs_history=True,
)


def filter_windowed_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with a series and a positive window size, regardless of rule name."""
    return rules.where("series IS NOT NULL AND window_size >= 1")


def validate_rules(rules: DataFrame, rule_book: RuleBook = BUILT_IN_RULES) -> DataFrame:
    """Add ``accepted`` and a rejection ``reason`` to typed rules, and fill default thresholds."""
    is_registered = col("rule").isin([rule.name for rule in rule_book.rules])
    reason = (
        when(expr("series IS NULL"), "no series")
        .when(
            expr("coalesce(window_size, 0) < 1"),
            "window size is not a positive integer",
        )
        .when(col("rule").isNotNull() & ~is_registered, "rule name is not registered")
    )
    validated = rules.withColumns(
        {"reason": reason, "threshold": rule_book.threshold()}
    )
    return validated.withColumn("accepted", col("reason").isNull())


def parse_rule_lines(
    lines: DataFrame, rule_book: RuleBook = BUILT_IN_RULES
) -> DataFrame:
    """Parse and validate ``series,window_size[,rule[,threshold]]`` lines, skipping blank ones.

    The line number becomes the ``rule_id``. A rejected line has a ``reason`` and null rule fields.
    """
    fields = (
        lines.withColumn("line", btrim("line", lit(ASCII_WHITE_SPACE)))
        .where("line != ''")
        .selectExpr("line_no AS rule_id", "split(line, ',') AS fields")
    )

    def parse_number(position: int, pattern: str, data_type: str) -> Column:
        text = regexp_extract(get("fields", position), rf"^ *({pattern}) *\z", 1)
        return text.try_cast(data_type)

    parsed = fields.withColumns(
        {
            "series": get("fields", 0),
            "window_size": parse_number(1, r"[+-]?\d+", "int"),
            "rule": rule_book.resolve(get("fields", 2)).cast("string"),
            "threshold": parse_number(3, PLAIN_DECIMAL, "double"),
        }
    )
    reason = expr("""
        CASE WHEN size(fields) NOT BETWEEN 2 AND 4 THEN 'expected two to four fields'
             WHEN array_contains(fields, '') THEN 'a field is empty'
             WHEN coalesce(window_size, 0) < 1 THEN 'window size is not a positive integer'
             WHEN size(fields) > 2 AND rule IS NULL THEN 'rule name is not registered'
             WHEN size(fields) > 3 AND threshold IS NULL THEN 'threshold is not a decimal number'
        END
    """)
    return parsed.withColumns(
        {"reason": reason, "threshold": rule_book.threshold()}
    ).selectExpr(
        "rule_id",
        "reason IS NULL AS accepted",
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in RULE_COLUMNS[1:]),
        "reason",
    )


def accepted_rules(validated: DataFrame) -> DataFrame:
    """Return the rules that passed :func:`validate_rules` or :func:`parse_rule_lines`."""
    return validated.where("accepted").select(*RULE_COLUMNS)


def store_rules(validated: DataFrame, path: str) -> DataFrame:
    """Write all rules, including rejected ones and their reasons, and read back the accepted ones.

    The result is a snapshot, so later changes to the rule source do not affect the job using it.
    """
    stored = store(validated, path)
    if rejected_count := stored.where("NOT accepted").count():
        log.warning("%d rules were refused; %s gives the reasons", rejected_count, path)
    return accepted_rules(stored)
