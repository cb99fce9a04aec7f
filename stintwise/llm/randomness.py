"""Distinguish machine-generated tokens from words, names and paths in pure Spark SQL.

Each token is interpreted in the smallest encoding that covers its characters and is put through
three tests: a chi-squared test of symbol uniformity, a runs test on character classes, and a
serial correlation test. For a random token, the sum of the squared z-scores follows a chi-squared
distribution with three degrees of freedom.

Passing these tests proves little, since short words pass too. The null hypothesis is therefore
that the token is ordinary text, for which the norm of the z-scores grows with the square root of
the token length. The amount by which a token falls below that norm is its *evidence*, a one-sided
z-score. The Benjamini-Hochberg procedure then sets an evidence threshold for each stratum
(encoding and length bucket) of the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    floor,
    greatest,
    instr,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from stintwise.llm.columns import let

# 99.99th percentile of chi-squared with three degrees of freedom; tokens above it are not random.
REJECTION_THRESHOLD = 21.1
# Evidence is binned in steps of 0.05 and capped at 8, so the corpus statistics have a fixed size.
EVIDENCE_STEP = 0.05
MAX_EVIDENCE_LEVEL = 160


@dataclass(frozen=True)
class Encoding:
    """An alphabet partitioned into character classes.

    ``ordinary`` is the minimum z-score norm of ordinary text, per square root of token length.
    """

    name: str
    classes: tuple[str, ...]
    ordinary: float

    @property
    def alphabet(self) -> str:
        return "".join(sorted("".join(self.classes)))

    def as_struct(self) -> Column:
        class_probs = [len(members) / len(self.alphabet) for members in self.classes]
        class_by_symbol = {
            symbol: i for i, members in enumerate(self.classes) for symbol in members
        }
        class_ids = ",".join(str(class_by_symbol[symbol]) for symbol in self.alphabet)
        return struct(
            lit(self.name).alias("name"),
            lit(self.alphabet).alias("alphabet"),
            expr(f"array({class_ids})").alias("classes"),
            lit(sum(p**2 for p in class_probs)).alias("two_alike"),
            lit(sum(p**3 for p in class_probs)).alias("three_alike"),
            lit(self.ordinary).alias("ordinary"),
        )


# Encodings commonly used for keys, ordered by increasing alphabet size.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789"), 0.6),
    Encoding("hex_lower", (digits, "abcdef"), 0.8),
    Encoding("hex_upper", (digits, "ABCDEF"), 0.8),
    Encoding("letters_lower", ("aeiou", "bcdfghjklmnpqrstvwxyz"), 0.5),
    Encoding("letters_upper", ("AEIOU", "BCDFGHJKLMNPQRSTVWXYZ"), 0.5),
    Encoding("base32", ("AEIOU", "BCDFGHJKLMNPQRSTVWXYZ234567"), 0.7),
    Encoding("base36_lower", ("aeiou", "bcdfghjklmnpqrstvwxyz" + digits), 0.7),
    Encoding("base36_upper", ("AEIOU", "BCDFGHJKLMNPQRSTVWXYZ" + digits), 0.7),
    Encoding("letters", (ascii_uppercase, ascii_lowercase), 0.7),
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits), 0.85),
    Encoding("base64", (ascii_uppercase, ascii_lowercase + "+/", digits), 0.85),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase + "-_", digits), 0.85),
)


def infer_encoding(token: Column) -> Column:
    """Return the smallest of ``ENCODINGS`` whose alphabet covers the token, or null."""
    return coalesce(
        *(
            when(
                token.rlike(rf"\A[{re.escape(encoding.alphabet)}]+\z"),
                encoding.as_struct(),
            )
            for encoding in ENCODINGS
        )
    )


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    indices = sequence(lit(1), size(values) - 1)
    return aggregate(
        indices, lit(0.0), lambda acc, i: acc + pair_fn(values[i - 1], values[i])
    )


def _uniformity_z_score(values: Column, encoding: Column) -> Column:
    """Return the chi-squared statistic of the symbol counts as a Wilson-Hilferty z-score."""

    def accumulate_squared_counts(acc: Column, value: Column) -> Column:
        repeats = when(acc[0] == value, acc[1] + 1).otherwise(0)
        return array(value, repeats, acc[2] + 2 * repeats + 1)

    length = size(values)
    n_symbols = F.length(encoding["alphabet"])
    initial_state = lit([-1, 0, 0]).cast("array<double>")
    squared_counts = aggregate(
        sort_array(values), initial_state, accumulate_squared_counts
    )[2]
    chi_squared = squared_counts * n_symbols / length - length
    variance = 2 / (9 * (n_symbols - 1))
    return (cbrt(chi_squared / (n_symbols - 1)) - 1 + variance) / sqrt(variance)


def _runs_z_score(values: Column, encoding: Column) -> Column:
    """Return the z-score of the runs test on character classes."""
    classes = encoding["classes"]
    p_same = encoding["two_alike"]
    transitions = _sum_adjacent_pairs(
        values, lambda a, b: (classes[a] != classes[b]).cast("int")
    )
    n_pairs = size(values) - 1
    variance = (
        n_pairs * p_same * (1 - p_same)
        + (n_pairs - 1) * (encoding["three_alike"] - p_same**2) * 2
    )
    return (transitions - n_pairs * (1 - p_same)) / sqrt(variance)


def _serial_correlation_z_score(values: Column, encoding: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols."""
    n_symbols = F.length(encoding["alphabet"])
    product_sum = let(
        (n_symbols - 1) / 2,
        lambda mean: _sum_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean)),
    )
    return product_sum * 12 / (n_symbols * n_symbols - 1) / sqrt(size(values) - 1)


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``encoding``, three z-scores and ``evidence``, or null if no encoding fits.

    ``evidence`` is 0 if the combined tests reject the token as non-random.
    """

    def to_symbol_indices(encoding: Column, token_bytes: Column) -> Column:
        # Binary values allow random access, whereas a string is scanned from the start each time.
        return transform(
            sequence(lit(1), F.length(token_bytes)),
            lambda pos: instr(
                encoding["alphabet"], token_bytes.substr(pos, lit(1)).cast("string")
            )
            - 1,
        )

    def build_result(encoding: Column, z_scores: Column) -> Column:
        chi_squared = z_scores[0] ** 2 + z_scores[1] ** 2 + z_scores[2] ** 2
        evidence = encoding["ordinary"] * sqrt(F.length(token)) - sqrt(chi_squared)
        return struct(
            encoding["name"].alias("encoding"),
            z_scores[0].alias("uniformity"),
            z_scores[1].alias("runs"),
            z_scores[2].alias("serial_correlation"),
            when(chi_squared <= REJECTION_THRESHOLD, evidence)
            .otherwise(0.0)
            .alias("evidence"),
        )

    def apply_tests(encoding: Column) -> Column:
        values = let(
            token.cast("binary"),
            lambda token_bytes: to_symbol_indices(encoding, token_bytes),
        )
        tests = (_uniformity_z_score, _runs_z_score, _serial_correlation_z_score)
        z_scores = let(
            values, lambda indices: array(*(test(indices, encoding) for test in tests))
        )
        is_testable = encoding.isNotNull() & (F.length(token) > 1)
        return when(
            is_testable, let(z_scores, lambda scores: build_result(encoding, scores))
        )

    return let(infer_encoding(token), apply_tests)


def _stratum_and_level(token: Column) -> Column:
    """Return a token's ``stratum`` (encoding and length bucket) and binned evidence ``level``."""
    # Two length buckets per power of two: 16 to 22, 23 to 31, 32 to 45 characters and so on.
    length_bucket = floor(2 * log2(F.length(token) + 0.01))

    def bin_result(result: Column) -> Column:
        level = greatest(floor(result["evidence"] / EVIDENCE_STEP), lit(0))
        return struct(
            concat_ws("/", result["encoding"], length_bucket).alias("stratum"),
            least(level, lit(MAX_EVIDENCE_LEVEL)).alias("level"),
        )

    return let(run_randomness_tests(token), bin_result)


def benjamini_hochberg_cutoff(
    counts_by_level: Mapping[int, int], false_discovery_rate: float
) -> int | None:
    """Return the lowest evidence level that is significant under Benjamini-Hochberg, or None."""
    total = sum(counts_by_level.values())
    rank = 0
    cutoff = None
    for level in sorted(counts_by_level, reverse=True):
        rank += counts_by_level[level]
        p_value = math.erfc(level * EVIDENCE_STEP / math.sqrt(2)) / 2
        if level > 0 and p_value <= false_discovery_rate * rank / total:
            cutoff = level
    return cutoff


def compute_evidence_thresholds(
    tokens_df: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Compute the minimum evidence level per stratum from the ``token`` column of a full corpus.

    Tokens are deduplicated first. Only counts per stratum and level are collected to the driver.
    """
    counts_df = (
        tokens_df.select(
            xxhash64("token"), _stratum_and_level(col("token")).alias("grade")
        )
        .distinct()
        .groupBy("grade")
        .count()
    )
    histograms: dict[str, Counter] = defaultdict(Counter)
    for bin_key, count in counts_df.collect():
        histograms[bin_key.stratum][bin_key.level] = count
    cutoffs = {
        stratum: benjamini_hochberg_cutoff(histograms[stratum], false_discovery_rate)
        for stratum in histograms
    }
    return {
        stratum: level
        for stratum, level in sorted(cutoffs.items())
        if level is not None
    }


def is_significant(token: Column, thresholds: Mapping[str, int]) -> Column:
    """Return whether a token's evidence level meets the threshold for its stratum."""
    if not thresholds:
        return lit(False)
    threshold_map = create_map(
        *(lit(item) for entry in thresholds.items() for item in entry)
    )
    meets_threshold = let(
        _stratum_and_level(token),
        lambda binned: binned["level"] >= threshold_map[binned["stratum"]],
    )
    return coalesce(meets_threshold, lit(False))
