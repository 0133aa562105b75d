"""Distinguish random from structured strings with statistical tests in built-in Spark functions.

Every test has the same null hypothesis: the characters are drawn independently and uniformly from
the alphabet of the string's encoding. Keys pass, while words, paths and identifiers are rejected.
"""

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    cbrt,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    position,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from gaugeline.llm.texts import let

# Key encoding alphabets, ordered by size. Digits come first and lowercase letters last, so prose
# falls in the upper half of any mixed-case alphabet.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + "+/" + ascii_lowercase,
    "base64url": digits + ascii_uppercase + "-_" + ascii_lowercase,
}

_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# P-values are rounded up to log-scale levels, each a factor of 2^(1/8) below the previous one.
_LEVELS, _LEVELS_PER_HALVING = 512, 8


def infer_encoding(token: Column) -> Column:
    """Return the smallest matching encoding, or null. Letter-only tokens count as base62."""
    cases = [when(token.rlike("^[A-Za-z]+$"), "base62")]
    for name, alphabet in ENCODINGS.items():
        cases.append(when(token.rlike(f"^[{re.escape(alphabet)}]+$"), name))
    return coalesce(*cases)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the combined p-value of the randomness tests for a token of at least two characters.

    The tests are chi-squared uniformity over characters and over character classes, a runs test
    around the alphabet midpoint, and serial correlation of adjacent characters. P-values are
    combined with Simes' method, which allows for the positive correlation between the tests.
    """
    alphabets = create_map(
        *(lit(part) for entry in ENCODINGS.items() for part in entry)
    )
    token_info = struct(
        alphabets[encoding].alias("alphabet"), F.length(token).alias("length")
    )
    return let(
        token_info,
        lambda info: _run_randomness_tests(token, info["alphabet"], info["length"]),
    )


def _run_randomness_tests(token: Column, alphabet: Column, length: Column) -> Column:
    n = length.cast("double")
    k = F.length(alphabet).cast("double")

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def compute_class_term(pattern: str) -> Column:
        expected = n * regexp_count(alphabet, lit(pattern)) / k
        term = try_divide((regexp_count(token, lit(pattern)) - expected) ** 2, expected)
        return coalesce(term, lit(0.0))

    squares = transform(
        split(alphabet, ""), lambda c: (n - F.length(replace(token, c))) ** 2
    )
    p_char = _chi_squared_tail(k * sum_array(squares) / n - n, k - 1)
    n_classes = sum(alphabet.rlike(pattern).cast("int") for pattern in _CLASSES)
    p_class = _chi_squared_tail(sum(map(compute_class_term, _CLASSES)), n_classes - 1)

    def multiply_adjacent(values: Column) -> Column:
        return transform(
            sequence(lit(1), length - 1), lambda i: values[i - 1] * values[i]
        )

    def combine_tests(products: Column) -> Column:
        sign_changes = size(F.filter(products, lambda product: product < 0))
        z_runs = (2 * sign_changes - (n - 1)) / sqrt(n - 1)
        z_serial = sum_array(products) / ((k * k - 1) / 12) / sqrt(n - 1)
        p_two_sided = (
            2 * _normal_tail(F.abs(z_score)) for z_score in (z_runs, z_serial)
        )
        sorted_p_values = sort_array(array(p_char, p_class, *p_two_sided))
        return array_min(
            transform(sorted_p_values, lambda p_value, i: 4 * p_value / (i + 1))
        )

    centred = transform(split(token, ""), lambda c: position(c, alphabet) - (k + 1) / 2)
    return let(let(centred, multiply_adjacent), combine_tests)


@dataclass(frozen=True)
class Battery:
    """Randomness test battery with a rejection threshold (a p-value level) per token family.

    Test power grows with length, so families are defined by encoding and log2 length bucket.
    """

    cuts: dict[str, int]

    @classmethod
    def fit(cls, tokens: DataFrame, false_discovery_rate: float) -> "Battery":
        """Fit thresholds on the ``token`` column with the Benjamini-Hochberg (1995) procedure.

        The expected fraction of rejected tokens that are random is at most
        ``false_discovery_rate``. The procedure runs on a fixed-size p-value histogram and produces
        at most 8 x 31 thresholds. No tokens are rejected in a family without a threshold.
        """
        scores = tokens.select(inline(array(_score_token(col("token"))))).dropna()
        family_window = Window.partitionBy("family")
        rank = F.sum("count").over(family_window.orderBy(desc("level")))
        p_value = F.pow(2.0, -col("level") / _LEVELS_PER_HALVING)
        is_significant = p_value <= false_discovery_rate * rank / F.sum("count").over(
            family_window
        )
        histogram = (
            scores.groupBy("family", "level")
            .count()
            .withColumn("passes", is_significant)
        )
        return cls(
            dict(histogram.where("passes").groupBy("family").min("level").collect())
        )

    def accepts(self, token: Column) -> Column:
        """Return whether a token matches one of ``ENCODINGS`` and passes the randomness tests."""
        entries = (lit(part) for entry in self.cuts.items() for part in entry)
        thresholds = create_map(*entries).cast("MAP<STRING, LONG>")

        def is_below_threshold(score: Column) -> Column:
            return score["level"] < coalesce(
                thresholds[score["family"]], lit(_LEVELS + 1)
            )

        return let(_score_token(token), is_below_threshold).eqNullSafe(True)


def filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Fit a :class:`Battery` on all rows and keep those whose ``token`` it accepts as random."""
    return tokens.where(Battery.fit(tokens, false_discovery_rate).accepts(col("token")))


def _score_token(token: Column) -> Column:
    """Return a token's ``family`` and p-value ``level``, or null if no encoding matches."""

    def compute_score(encoding: Column) -> Column:
        family = concat_ws(":", encoding, F.length(F.bin(F.length(token))))
        raw_level = floor(
            -_LEVELS_PER_HALVING * log2(randomness_p_value(token, encoding))
        )
        level = greatest(least(raw_level, lit(_LEVELS)), lit(0))
        return when(
            encoding.isNotNull(), struct(family.alias("family"), level.alias("level"))
        )

    return let(infer_encoding(token), compute_score)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail by the Wilson-Hilferty (1931) cube-root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.3% (Borjesson and Sundberg 1979)."""

    def compute_tail(z: Column) -> Column:
        scale = 0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51)
        tail_prob = exp(-z * z / 2) / (scale * math.sqrt(2 * math.pi))
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, compute_tail)
