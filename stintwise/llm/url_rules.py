"""Rule-based URL filtering with an inverted index, implemented in Spark SQL without UDFs.

Each rule is compiled to a regular expression and a list of tokens (alphanumeric runs) that every
matching URL must contain. The rule is indexed by the token that occurs in the fewest URLs in the
corpus. Each URL's tokens are then looked up in the index, and only those candidates are evaluated.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    flatten,
    from_json,
    get,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
    zeroifnull,
)

from stintwise.llm.columns import broadcast_if_small, let, text_or_empty
from stintwise.llm.exact_dedup import fold_case
from stintwise.session import max_broadcast_rows
from stintwise.sources.scratch import materialize

# Added to every URL's tokens, so it serves as the index key for rules with no other token.
CATCH_ALL_TOKEN = ""
RULE_TYPE = "struct<is_site:boolean,length:int,verdict:string,name:string,regex:string,token:string>"


def url_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return fold_case(regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _url_without_scheme(url: Column) -> Column:
    """Return the host and everything after it, which is the text that rules match against."""
    return concat(url_host(url), regexp_extract(url, "(?s)://[^/?#]*(.*)", 1))


def _extract_tokens(text: Column, pattern: str = "[a-z0-9]+") -> Column:
    tokens = regexp_extract_all(fold_case(text), lit(pattern), 0)
    return array_union(tokens, array(lit(CATCH_ALL_TOKEN)))


def _complete_tokens(glob: Column) -> Column:
    """Extract a rule's tokens, excluding any that an adjacent ``*`` wildcard could extend."""
    return _extract_tokens(glob, "(?<![a-z0-9*])[a-z0-9]++(?![*])")


def _escape_regex(literal: Column) -> Column:
    return regexp_replace(literal, r"(\p{Punct})", r"\\$1")


def _compile_rules(
    rules: DataFrame, is_site: bool, name: Column, regex: Column, glob: Column
) -> DataFrame:
    return rules.select(
        lit(is_site).alias("is_site"),
        length(name).alias("length"),
        "verdict",
        name.alias("name"),
        regex.alias("regex"),
        _complete_tokens(glob).alias("tokens"),
    ).dropna()


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from ``host``, ``path`` and ``verdict``, dropping rows with nulls.

    A site rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    """
    host = fold_case(col("host"))
    path = col("path")
    subdomain_prefix, host_boundary = lit(r"\A(?:[^/?#]*\.)?"), lit("(?![^/?#])")
    regex = concat(
        subdomain_prefix, _escape_regex(host), host_boundary, _escape_regex(path)
    )
    glob = concat(host, lit("^"), path, lit("*"))
    return _compile_rules(rules, True, concat(host, path), regex, glob)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from ``pattern`` and ``verdict``, dropping rows with nulls.

    Patterns are case-insensitive and can match anywhere after ``://``. ``*`` matches any text, and
    ``^`` matches a non-alphanumeric character or the start or end of the address.
    """
    pattern = col("pattern")
    regex = _escape_regex(pattern)
    for wildcard, replacement in ((r"\*", ".*"), (r"\^", r"(?:\A|[^a-z0-9]|\z)")):
        regex = replace(regex, lit(wildcard), lit(replacement))
    glob = concat(lit("*"), pattern, lit("*"))
    return _compile_rules(rules, False, pattern, concat(lit("(?is)"), regex), glob)


def index_rules(
    rules: DataFrame, pages: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Key each compiled rule by the ``token`` found in the fewest URLs; longer tokens win ties."""
    rule_columns = [name for name in rules.columns if name != "tokens"]
    rule_tokens = materialize(
        rules.select(*rule_columns, explode("tokens").alias("token"))
    )
    token_counts = (
        pages.select(
            explode(
                _extract_tokens(_url_without_scheme(text_or_empty(url_column)))
            ).alias("token")
        )
        .join(broadcast_if_small(rule_tokens.select("token")), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    rarest_token = min_by("token", sort_key).alias("token")
    return materialize(
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(*rule_columns)
        .agg(rarest_token)
    )


def _lookup_inline(df: DataFrame, index: DataFrame) -> DataFrame:
    """Match against a small index, embedded in the plan as a hash table to avoid a shuffle."""
    rules = index.collect()
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        buckets[zlib.crc32(rule.token.encode()) % len(buckets)].append(rule.asDict())
    hash_table = from_json(lit(json.dumps(buckets)), f"array<array<{RULE_TYPE}>>")

    def find_best_rule(address: Column) -> Column:
        def find_matching_rules(token: Column) -> Column:
            bucket = get(
                hash_table, (crc32(token.cast("binary")) % len(buckets)).cast("int")
            )
            return F.filter(
                bucket,
                lambda rule: (rule["token"] == token)
                & regexp_like(address, rule["regex"]),
            )

        return array_max(
            flatten(transform(_extract_tokens(address), find_matching_rules))
        )

    return df.withColumn("best", let(col("address"), find_best_rule))


def _lookup_by_join(df: DataFrame, index: DataFrame) -> DataFrame:
    """Match against an index of any size by joining on the tokens of each distinct address."""
    best_matches = (
        df.select("address")
        .distinct()
        .withColumn("token", explode(_extract_tokens(col("address"))))
        .join(index, "token")
        .filter(regexp_like("address", col("regex")))
        .groupBy("address")
        .agg(F.max(struct(*index.columns)).alias("best"))
    )
    return df.join(materialize(best_matches), "address", "left")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict`` and the matched site ``rule`` or ``pattern``.

    ``rules`` is a union of :func:`compile_site_rules` and :func:`compile_pattern_rules` outputs.
    Site rules take precedence over patterns, then longer rules, then ``block`` verdicts. Unmatched
    URLs get the ``default`` verdict. A URL that is null or lacks ``://`` has an empty host and
    path. All rows are preserved, including duplicates, and same-named columns are replaced.
    """
    index = index_rules(rules, pages, url_column)
    url = text_or_empty(url_column)
    urls_df = pages.select(
        struct("*").alias("page"),
        url.alias("url"),
        _url_without_scheme(url).alias("address"),
    )
    is_small_index = index.count() <= max_broadcast_rows(pages.sparkSession)
    matched_df = (
        _lookup_inline(urls_df, index)
        if is_small_index
        else _lookup_by_join(urls_df, index)
    )
    new_columns = {
        "host": url_host(col("url")),
        "path": url_path(col("url")),
        "rule": when(col("best.is_site"), col("best.name")),
        "verdict": coalesce("best.verdict", lit(default)),
        "pattern": when(~col("best.is_site"), col("best.name")),
    }
    page_columns = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_columns
    ]
    return matched_df.select(
        *page_columns, *(value.alias(name) for name, value in new_columns.items())
    )
