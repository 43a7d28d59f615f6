"""Telling random strings from words and identifiers, with built-in functions only.

Each token is tested against the hypothesis that its symbols were drawn evenly and independently
from the alphabet of its encoding. A small p-value is thus evidence of structure.
"""

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    broadcast,
    call_function,
    cbrt,
    coalesce,
    col,
    contains,
    create_map,
    desc,
    exp,
    floor,
    least,
    length,
    lit,
    log,
    log2,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

# The classes of symbols in each encoding, from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": ("abcdef", digits),
    "upper_hex": ("ABCDEF", digits),
    "base32": (ascii_uppercase, "234567"),
    "base36": (ascii_lowercase, digits),
    "upper_base36": (ascii_uppercase, digits),
    "base62": (ascii_lowercase, ascii_uppercase, digits),
    "base64": (ascii_lowercase, ascii_uppercase, digits + "+/"),
    "base64url": (ascii_lowercase, ascii_uppercase, digits + "-_"),
}

# P-values are counted on a grid with this many levels to each halving, down to 2 ** -64.
LEVELS_PER_HALVING = 16
MAX_LEVEL = 64 * LEVELS_PER_HALVING

# The coefficients of formula 7.1.26 in Abramowitz and Stegun, for the complementary error function.
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

_P_VALUE_COLUMNS = ("p_classes", "p_symbols", "p_runs", "p_serial")


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add to each ``token`` its ``encoding``, the p-values of four tests, and their combination ``p_value``.

    - ``p_classes``, ``p_symbols``: chi-squared uniformity over the alphabet's classes, and its symbols.
    - ``p_runs``: Wald-Wolfowitz runs of the first class against the others.
    - ``p_serial``: correlation between neighbouring symbols' places within their classes.

    The encoding is the smallest that holds the token. Tokens that mix no two of digits, capitals and
    small letters are plain words or numbers; like null tokens, they get nulls throughout.
    """
    token = col("token")
    size = length("token").cast("double")
    classes = col("classes")
    by_name = create_map(
        *(
            lit(part)
            for name, parts in ENCODINGS.items()
            for part in (name, list(parts))
        )
    )
    rows = tokens.select(
        struct("*").alias("row"), "token", _detect_encoding(token).alias("encoding")
    )
    rows = rows.withColumn("classes", by_name[col("encoding")])
    rows = rows.withColumn("alphabet", array_join(classes, ""))
    rows = rows.withColumn("symbols", when(classes.isNotNull(), split(token, "")))
    rows = rows.withColumns(
        {
            "sides": transform(
                "symbols", lambda symbol: contains(classes[0], symbol).cast("double")
            ),
            "places": transform(
                "symbols",
                lambda symbol: _array_sum(
                    classes, lambda part: _centred_rank(symbol, part)
                ),
            ),
            "class_chi": _chi_squared(token, classes),
            "symbol_chi": _chi_squared(token, split("alphabet", "")),
        }
    )
    rows = rows.withColumn("on_side", _array_sum(col("sides"), lambda side: side))
    rows = rows.withColumns(
        {
            "class_z": _chi_squared_z(col("class_chi"), array_size(classes), size),
            "symbol_z": _chi_squared_z(col("symbol_chi"), length("alphabet"), size),
            "runs_z": _runs_z(
                _sum_adjacent_pairs(col("sides"), lambda a, b: F.abs(a - b)),
                col("on_side"),
                size,
            ),
            "serial_z": try_divide(
                12 * _sum_adjacent_pairs(col("places"), lambda a, b: a * b),
                sqrt(size - 1),
            ),
        }
    )
    rows = rows.withColumns(
        {
            "p_classes": _upper_tail_p_value(col("class_z")),
            "p_symbols": _upper_tail_p_value(col("symbol_z")),
            "p_runs": _two_tailed_p_value(col("runs_z")),
            "p_serial": _two_tailed_p_value(col("serial_z")),
        }
    )
    # Fisher's method: the sum of -ln p over independent tests has a gamma distribution.
    rows = rows.withColumn(
        "surprise", sum(-log(col(name) + 1e-300) for name in _P_VALUE_COLUMNS)
    )
    surprise = col("surprise")
    combined = exp(-surprise) * sum(
        surprise**power / math.factorial(power)
        for power in range(len(_P_VALUE_COLUMNS))
    )
    return rows.select(
        "row.*", "encoding", *_P_VALUE_COLUMNS, combined.alias("p_value")
    )


def filter_random_tokens(tested: DataFrame, false_discovery_rate: float) -> DataFrame:
    """The rows, each with an ``encoding``, a ``length`` and a ``p_value``, in which no structure is discovered.

    Structure is discovered by the Benjamini-Hochberg procedure over all rows, so that at most the
    given share of the dismissed tokens is expected to be random. The tests have more power on longer
    tokens, so each encoding and each doubling of the length is a family with a threshold of its own.
    A histogram stands in for sorting the p-values; what is broadcast is one row per family.
    """
    family = ["encoding", "length_class"]
    level = floor(-LEVELS_PER_HALVING * log2(col("p_value") + 1e-300))
    graded = tested.filter(col("encoding").isNotNull()).withColumns(
        {"length_class": length(F.bin("length")), "level": least(level, lit(MAX_LEVEL))}
    )
    whole = Window.partitionBy(*family)
    share_as_small = F.sum("count").over(whole.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(whole)
    thresholds = (
        graded.groupBy(*family, "level")
        .count()
        .withColumn("allowed", false_discovery_rate * share_as_small)
        .filter(F.pow(2.0, -col("level") / LEVELS_PER_HALVING) <= col("allowed"))
        .groupBy(*family)
        .agg(F.min("level").alias("structured_from"))
    )
    judged = graded.join(broadcast(thresholds), family, "left")
    return judged.filter("structured_from IS NULL OR level < structured_from").select(
        *tested.columns
    )


def _detect_encoding(token: Column) -> Column:
    kinds = sum(token.rlike(kind).cast("int") for kind in ("[0-9]", "[A-Z]", "[a-z]"))
    fitting = (
        when(token.rlike(rf"\A[{re.escape(''.join(parts))}]+\z"), name)
        for name, parts in ENCODINGS.items()
    )
    return when(kinds >= 2, coalesce(*fitting))


def _array_sum(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + term(value))


def _sum_adjacent_pairs(
    values: Column, term: Callable[[Column, Column], Column]
) -> Column:
    pairs = F.size(values) - 1
    return _array_sum(
        zip_with(F.slice(values, 1, pairs), F.slice(values, 2, pairs), term),
        lambda value: value,
    )


def _centred_rank(symbol: Column, part: Column) -> Column:
    """A symbol's place in its class, from -1/2 to 1/2, which has a variance near 1/12. Zero in other classes."""
    position = F.position(symbol, part)
    return when(position > 0, (position - 0.5) / length(part) - 0.5).otherwise(0.0)


def _chi_squared(token: Column, cells: Column) -> Column:
    """Pearson's statistic over cells that each hold some symbols of the ``alphabet``."""

    def term(cell: Column) -> Column:
        expected = length(token) * (length(cell) / length("alphabet"))
        observed = length(token) - length(
            call_function("translate", token, cell, lit(""))
        )
        return (observed - expected) ** 2 / expected

    return _array_sum(cells, term)


def _chi_squared_z(statistic: Column, cells: Column, size: Column) -> Column:
    """The statistic as a normal score.

    Short tokens leave most cells empty, where the usual chi-squared distribution is too thin in the
    tail. This uses the one with the statistic's exact first three moments, and Wilson and Hilferty's
    cube root.
    """
    variance = 2 * (cells - 1) * (size - 1) / size
    freedom = try_divide(2 * variance * size**2, (cells + 2 * size - 6) ** 2)
    relative = 1 + (statistic - (cells - 1)) * sqrt(
        try_divide(lit(2), variance * freedom)
    )
    spread = try_divide(lit(2 / 9), freedom)
    return (cbrt(relative) - 1 + spread) / sqrt(spread)


def _runs_z(changes: Column, on_side: Column, size: Column) -> Column:
    """The number of changes of side as a normal score. It is 0 if the counts allow only one number."""
    expected = 2 * on_side * (size - on_side) / size
    variance = expected * (expected - 1) / (size - 1)
    return when(variance > 0, (changes - expected) / sqrt(variance)).when(
        variance <= 0, 0.0
    )


def _two_tailed_p_value(z: Column) -> Column:
    t = 1 / (1 + _ERFC_SCALE * F.abs(z) / math.sqrt(2))
    return exp(-(z**2) / 2) * sum(
        factor * t**power for power, factor in enumerate(_ERFC_COEFFICIENTS, 1)
    )


def _upper_tail_p_value(z: Column) -> Column:
    return when(z >= 0, _two_tailed_p_value(z) / 2).otherwise(
        1 - _two_tailed_p_value(z) / 2
    )
