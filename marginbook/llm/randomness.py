"""Statistical randomness tests for tokens, implemented as column expressions.

A token's encoding is the smallest known alphabet containing all its symbols. Three tests compare the token with
uniform draws from that alphabet: a chi-squared test on symbol counts, a runs test around the alphabet's median,
and a lag-1 serial correlation test. These have little power on short tokens, since short words also pass.
Each token therefore also gets a p-value: the probability that ordinary text of the same length looks as random.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    cbrt,
    exp,
    forall,
    greatest,
    instr,
    lit,
    octet_length,
    pi,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from marginbook.llm.columns import let


class Encoding(NamedTuple):
    """An alphabet with approximate statistics for the words, names, paths and serial numbers written in it.

    ``coincidence`` is the probability that two symbols are equal and ``cohesion`` is their lag-1 autocorrelation.
    ``prior`` weights the evidence: unlike ordinary text, keys are rarely all digits or all letters.
    """

    name: str
    alphabet: str
    coincidence: float
    cohesion: float
    prior: float


BASE62 = digits + ascii_uppercase + ascii_lowercase
ENCODINGS = (
    Encoding("decimal", digits, 0.16, 0.0, 1e-4),
    Encoding("hex", digits + "abcdef", 0.2, 0.3, 1.0),
    Encoding("hex", digits + "ABCDEF", 0.2, 0.3, 1.0),
    Encoding("letters", ascii_lowercase, 0.065, 0.0, 1e-4),
    Encoding("letters", ascii_uppercase, 0.065, 0.0, 1e-4),
    Encoding("base32", "234567" + ascii_uppercase, 0.075, 0.2, 1.0),
    Encoding("base36", digits + ascii_lowercase, 0.065, 0.3, 1.0),
    Encoding("base36", digits + ascii_uppercase, 0.065, 0.3, 1.0),
    Encoding("letters", ascii_uppercase + ascii_lowercase, 0.06, 0.3, 1e-2),
    Encoding("base62", BASE62, 0.06, 0.4, 1.0),
    Encoding("base64", "+/" + BASE62, 0.06, 0.4, 1.0),
    Encoding("base64url", "-_" + BASE62, 0.06, 0.4, 1.0),
    Encoding("mixed", "+/-_" + BASE62, 0.06, 0.4, 1e-2),
)

# For uniform symbols the runs and serial scores have a correlation of -3/4, so their difference has variance 3.5.
ORDER_VARIANCE, TEXT_ORDER_VARIANCE = 3.5, 1.5
REJECTION_SCORE = 3.5


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's ``encoding`` and its standardized ``uniformity``, ``runs`` and ``serial`` scores."""
    encodings = array(
        *(
            struct(*map(_named_literal, Encoding._fields, encoding))
            for encoding in ENCODINGS
        )
    )
    symbols = array_distinct(split(token, ""))

    def detect_encoding_and_score(symbols: Column) -> Column:
        matches = F.filter(
            encodings,
            lambda encoding: forall(
                symbols, lambda symbol: encoding.alphabet.contains(symbol)
            ),
        )
        return let(
            matches[0], lambda encoding: _compute_test_scores(token, symbols, encoding)
        )

    return let(symbols, detect_encoding_and_score)


def ordinary_text_p_value(token: Column) -> Column:
    """Return the ordinary-text p-value divided by the encoding's prior, or 1 if any test rejects randomness.

    The expected scores of ordinary text diverge from those of random symbols as length grows. Each score is weighted
    by how well it separates the two at this length, and the p-value is the lower-tail probability of the weighted sum.
    """

    def compute_p_value(stats: Column) -> Column:
        n_pairs = octet_length(token) - 1
        alphabet_size = octet_length(stats.encoding.alphabet)
        inflation = alphabet_size * stats.encoding.coincidence
        count_shift = n_pairs * (inflation - 1) / sqrt(2 * (alphabet_size - 1))
        order_z = (stats.serial - stats.runs) / ORDER_VARIANCE**0.5
        order_shift = stats.encoding.cohesion * n_pairs**0.5
        count_weight = count_shift / inflation
        order_weight = order_shift / TEXT_ORDER_VARIANCE
        separation = count_weight * count_shift + order_weight * order_shift
        z_score = (
            count_weight * stats.uniformity + order_weight * order_z - separation
        ) / sqrt(separation)
        max_abs_z = greatest(
            *map(
                F.abs,
                (
                    _chi_squared_to_z_score(stats.uniformity, alphabet_size - 1),
                    stats.runs,
                    stats.serial,
                ),
            )
        )
        return when(
            max_abs_z <= REJECTION_SCORE,
            let(z_score, _normal_cdf) / stats.encoding.prior,
        ).otherwise(1.0)

    return let(run_randomness_tests(token), compute_p_value)


def benjamini_hochberg_threshold(
    p_values: Column, false_discovery_rate: float
) -> Column:
    """Return the largest significant p-value under the Benjamini-Hochberg procedure, or null if there is none."""

    def filter_significant(sorted_p: Column) -> Column:
        return F.filter(
            sorted_p,
            lambda p_value, rank: p_value * size(sorted_p)
            <= false_discovery_rate * (rank + 1),
        )

    return array_max(let(sort_array(p_values), filter_significant))


def _compute_test_scores(token: Column, symbols: Column, encoding: Column) -> Column:
    length = octet_length(token)
    alphabet_size = octet_length(encoding.alphabet)
    counts = transform(
        symbols, lambda symbol: length - octet_length(replace(token, symbol))
    )
    chi_squared = (
        _array_sum(transform(counts, lambda count: count**2)) * alphabet_size / length
        - length
    )
    centred = transform(
        split(token, ""),
        lambda symbol: instr(encoding.alphabet, symbol) - (alphabet_size + 1) / 2,
    )

    def multiply_adjacent(ranks: Column) -> Column:
        return zip_with(
            F.slice(ranks, 1, length - 1),
            F.slice(ranks, 2, length - 1),
            lambda x, y: x * y,
        )

    def build_scores(products: Column) -> Column:
        n_pairs = size(products)
        n_crossings = size(F.filter(products, lambda product: product < 0))
        return struct(
            encoding.alias("encoding"),
            (
                (chi_squared - (alphabet_size - 1))
                / sqrt(2.0 * (alphabet_size - 1) * n_pairs / length)
            ).alias("uniformity"),
            ((2 * n_crossings - n_pairs) / sqrt(n_pairs)).alias("runs"),
            (
                _array_sum(products) / ((alphabet_size**2 - 1) / 12) / sqrt(n_pairs)
            ).alias("serial"),
        )

    return let(let(centred, multiply_adjacent), build_scores)


def _chi_squared_to_z_score(score: Column, degrees_of_freedom: Column) -> Column:
    """Convert a standardized chi-squared value to a z-score, removing skew with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(1 + score * sqrt(2 / degrees_of_freedom)) - 1 + variance) / sqrt(
        variance
    )


def _normal_cdf(score: Column) -> Column:
    """Approximate the normal CDF with a tail bound that is exact at 0 and asymptotically, and at most 6% too high."""
    abs_score = F.abs(score)
    tail = (
        sqrt(2 / pi()) * exp(-(score**2) / 2) / (abs_score + sqrt(score**2 + 8 / pi()))
    )
    return when(score < 0, tail).otherwise(1 - tail)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _named_literal(name: str, value: str | float) -> Column:
    return lit(value).alias(name)
