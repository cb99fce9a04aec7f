"""Detect and mask credentials in text in pure Spark SQL.

Three regular expressions match well-known secret formats. All other long tokens are checked with
the tests in :mod:`stintwise.llm.randomness`. A first pass over the corpus computes the evidence
thresholds for those tests, and a second finds the spans within each row, so the text is never
shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stintwise.llm.columns import let, quoted_col, running, text_or_empty
from stintwise.llm.randomness import compute_evidence_thresholds, is_significant


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a secret if it has at least ``shortest`` characters.

    The group must end where the match ends. The reported span covers that group, or the entire
    match if ``whole`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    whole: bool = False


# Credential assignments, cloud access key ids and long hexadecimal strings.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
LONG_TOKEN_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}")

FALSE_DISCOVERY_RATE = 0.05
MASK = "[SECRET]"


def _match_spans(
    text: Column,
    rule: SecretPattern,
    order: int,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of a rule's leftmost non-overlapping matches that satisfy ``predicate``."""

    def build_span(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        span = struct(
            (end - length(match if rule.whole else secret)).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return when(
            predicate(secret) if predicate else length(secret) >= rule.shortest, span
        )

    def locate_matches(matches: Column) -> Column:
        # Matches and the gaps between them cover the text, so cumulative lengths give the offsets.
        gaps = when(size(matches) > 0, split(text, rule.pattern)).otherwise(matches)
        segment_lengths = zip_with(
            F.slice(gaps, 1, size(matches)),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        spans = zip_with(matches, running(segment_lengths, operator.add), build_span)
        return F.filter(spans, lambda span: span.isNotNull())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return concat(array(lit(0)), running(spans["end"], greatest))


def secret_spans(
    text: Column, thresholds: Mapping[str, int], whole_matches: bool = False
) -> Column:
    """Return the secrets in a text as an array of (kind, start, end), sorted by start, then kind.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds
    may overlap, but a random token is dropped if a known pattern covers it. An assignment's span
    covers only its value; with ``whole_matches`` it starts at the credential name.
    """
    rules = [replace(rule, whole=whole_matches) for rule in KNOWN_SECRET_PATTERNS]
    known_spans = [_match_spans(text, rule, order) for order, rule in enumerate(rules)]
    random_spans = _match_spans(
        text,
        LONG_TOKEN_PATTERN,
        len(known_spans),
        lambda token: is_significant(token, thresholds),
    )

    def drop_covered_tokens(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["kind"] != LONG_TOKEN_PATTERN.kind)
                | (span["end"] > max_ends[i]),
            ),
        )

    spans = let(sort_array(concat(*known_spans, random_spans)), drop_covered_tokens)
    fields = ("kind", "start", "end")
    return transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each span in the text with ``mask``, merging overlapping spans into one."""

    def decode_slice(utf32_bytes: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
        chunk = utf32_bytes.substr(4 * start + 1, 4 * (end - start))
        return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

    def extract_unmasked_segments(span_array: Column, utf32_bytes: Column) -> Column:
        segment_ends = concat(
            span_array["start"], array((length(utf32_bytes) / 4).cast("int"))
        )
        return zip_with(
            _running_max_end(span_array),
            segment_ends,
            lambda start, end: when(
                start <= end, decode_slice(utf32_bytes, start, end)
            ),
        )

    def apply_mask(span_array: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice does not depend on its offset in the text.
        segments = let(
            encode(text, "UTF-32"),
            lambda utf32_bytes: extract_unmasked_segments(span_array, utf32_bytes),
        )
        return when(size(span_array) > 0, concat_ws(mask, segments)).otherwise(text)

    return let(spans, apply_mask)


def _corpus_secret_spans(
    docs: DataFrame,
    text_column: str,
    false_discovery_rate: float,
    whole_matches: bool = False,
) -> Column:
    text = text_or_empty(text_column)
    tokens = explode(regexp_extract_all(text, lit(LONG_TOKEN_PATTERN.pattern), 0))
    thresholds = compute_evidence_thresholds(
        docs.select(tokens.alias("token")), false_discovery_rate
    )
    return secret_spans(text, thresholds, whole_matches)


def scan_secrets(
    docs: DataFrame,
    text_column: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column holding the :func:`secret_spans` of each row's full text.

    Null and empty texts give an empty array, duplicate rows are preserved, and an existing
    ``secrets`` column is overwritten. ``false_discovery_rate`` bounds the expected fraction of
    false positives among the distinct tokens flagged as random.
    """
    spans = _corpus_secret_spans(docs, text_column, false_discovery_rate, whole_matches)
    return docs.withColumn("secrets", spans)


def mask_secrets(
    docs: DataFrame,
    text_column: str = "text",
    mask: str = MASK,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Mask the secrets found by :func:`scan_secrets`. No rows are dropped, and nulls stay null."""
    spans = _corpus_secret_spans(docs, text_column, false_discovery_rate)
    return docs.withColumn(
        text_column, mask_spans(quoted_col(text_column), spans, mask)
    )
