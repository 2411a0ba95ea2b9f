"""URL filtering with a curated allow/block list, falling back to mined association rules.

FP-growth finds the sets of URL tokens that predict the label 'block' with sufficient support and
confidence. The rules are stored in an inverted index keyed by each rule's rarest token, so a URL
is checked only against the rules indexed under its own tokens.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from itertools import batched
from sys import intern
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from waymark.llm.expressions import find_all, or_empty
from waymark.llm.pattern_growth import ItemsetCount, grow_rules
from waymark.operators.joins import join_lookups
from waymark.session import task_count
from waymark.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"

RULES_PER_BATCH = 4096

# Hostname keywords that indicate adult, gambling, drug-selling and advertising sites.
FLAGGED_WORDS = tuple(
    "ads adult bets betting casino malware phishing pills poker porn spam viagra xxx".split()
)


class ListRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        """The host followed by the path prefix, such as ``example.net/en/``."""
        return self.host + self.path


class MiningConfig(NamedTuple):
    """Rule mining thresholds: support (as a fraction and count of labelled URLs) and confidence."""

    min_support: float = 0.001
    min_count: int = 5
    min_confidence: float = 0.95


def _url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(or_empty(url), URL_PATTERN, group_index)


def url_host(url: Column | str) -> Column:
    """Extract the host (first ``://`` to ``/``, ``?`` or ``#``), lowercasing A-Z; '' if absent."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; '' if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Split a URL into distinct lowercase alphabetic tokens, prefixed with their URL component."""

    def tokenize(group_index: int, prefix: str) -> Column:
        matches = find_all(lower(_url_part(url, group_index)), r"\p{L}+")
        return transform(matches, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    )


def apply_list_rules(pages: DataFrame, rules: Sequence[ListRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    The rule and verdict are null if nothing matches. Ties are broken by list order.
    """

    def match_expr(rule: ListRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = array(lit(rule.name), lit(rule.verdict))
        return when(in_domain & col("path").startswith(rule.path), outcome)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    best_match = coalesce(
        *map(match_expr, longest_first), lit(None).cast("array<string>")
    )
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def assign_weak_labels(
    pages: DataFrame,
    rules: Sequence[ListRule],
    flagged_words: Sequence[str] = FLAGGED_WORDS,
) -> DataFrame:
    """Assign a heuristic ``label`` to each ``url`` in an unlabelled crawl.

    The label is 'block' if the list blocks the URL or its host has a flagged word, else 'allow'.
    """
    flagged_tokens = lit([f"host:{word}" for word in flagged_words]).cast(
        "array<string>"
    )
    is_blocked = (col("verdict") == BLOCK) | arrays_overlap(
        url_tokens("url"), flagged_tokens
    )
    label = when(is_blocked, BLOCK).otherwise(ALLOW).alias("label")
    return apply_list_rules(pages.select("url"), rules).select("url", label)


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules from ``url`` and ``label`` and return them as an inverted index.

    Each rule has the ``tokens`` that must all be present to block a URL, its URL-level
    ``confidence`` and ``support``, and its index key ``token``. A rule is pruned if a proper subset
    of its tokens is also a rule. Null labels and URLs without tokens are ignored; duplicate rows
    are each counted.
    """
    baskets = materialize(
        labelled_urls.filter(isnotnull("label"))
        .groupBy(sort_array(url_tokens("url")).alias("tokens"))
        .agg(count_if(col("label") == BLOCK).alias("hits"), count("*").alias("seen"))
        .withColumn("basket", monotonically_increasing_id())
    ).filter(size("tokens") > 0)
    total = baskets.agg(F.sum("seen")).first()[0] or 1
    min_hits = max(math.ceil(config.min_support * total), config.min_count, 1)

    basket_tokens = baskets.select(
        "basket", "hits", "seen", explode("tokens").alias("token")
    )
    frequent_tokens = materialize(
        _sum_counts(basket_tokens, "token").filter(col("hits") >= min_hits)
    )
    confidence = col("hits") / col("seen")
    is_rule = confidence >= config.min_confidence
    single_token_rules = frequent_tokens.filter(is_rule).withColumn(
        "tokens", array("token")
    )
    bases = _build_pattern_bases(basket_tokens, frequent_tokens.filter(~is_rule))
    multi_token_rules = _filter_minimal_rules(
        materialize(_grow_multi_token_rules(bases, min_hits, config.min_confidence))
    )
    return single_token_rules.unionByName(multi_token_rules).select(
        "tokens",
        confidence.alias("confidence"),
        (col("hits") / total).alias("support"),
        "token",
    )


def _sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("hits").alias("hits"), F.sum("seen").alias("seen")
    )


def _build_pattern_bases(basket_tokens: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build each candidate ``token``'s conditional pattern base: its prefix paths with counts."""
    frequencies = candidates.select("token", col("seen").alias("frequency"))
    by_frequency_desc = sort_array(
        collect_list(struct("frequency", "token")), asc=False
    )
    paths = (
        join_lookups(basket_tokens, "inner", token=frequencies)
        .groupBy("basket", "hits", "seen")
        .agg(by_frequency_desc["token"].alias("path"))
        .select("*", posexplode("path").alias("position", "token"))
    )
    return _sum_counts(
        paths, "token", F.slice("path", 1, col("position")).alias("tokens")
    )


def _grow_multi_token_rules(
    bases: DataFrame, min_hits: int, min_confidence: float
) -> DataFrame:
    """Mine multi-token rules with FP-growth, starting from each rule's rarest ``token``."""

    def mine_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        token = key[0].as_py()
        base = (
            ItemsetCount(tuple(map(intern, row["tokens"])), row["hits"], row["seen"])
            for batch in batches
            for row in batch.to_pylist()
        )
        for rules in batched(
            grow_rules(token, base, min_hits, min_confidence), RULES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [{"token": token} | rule._asdict() for rule in rules]
            )

    return (
        # Pattern bases are small but expensive to mine, so their partitions must not be coalesced.
        bases.repartition(task_count(bases.sparkSession), "token")
        .groupBy("token")
        .applyInArrow(
            mine_group, "token string, tokens array<string>, hits long, seen long"
        )
    )


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a proper superset of another rule's tokens."""
    postings = rules.select("tokens", explode("tokens").alias("token"))
    redundant_rules = (
        join_lookups(
            postings, "inner", token=rules.select("token", col("tokens").alias("part"))
        )
        .filter(size("part") < size("tokens"))
        .filter(size(array_except("part", "tokens")) == 0)
    )
    return rules.join(
        redundant_rules.select("tokens").distinct(), "tokens", "left_anti"
    )


def match_rules(token_sets: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Return the best matching rule for each space-separated ``token_set`` that has a match.

    Rules are ranked by descending confidence, then descending support, then ascending tokens.
    """
    input_tokens = split("token_set", " ")
    distinct_sets = materialize(token_sets.select("token_set").distinct())
    postings = distinct_sets.withColumn("token", explode(input_tokens))
    sort_key = struct(-col("confidence"), -col("support"), "tokens")
    return (
        join_lookups(postings, "inner", token=materialize(rule_index))
        .filter(size(array_except("tokens", input_tokens)) == 0)
        .groupBy("token_set")
        .agg(
            min_by(array_join("tokens", " "), sort_key).alias("mined_rule"),
            F.max("confidence").alias("confidence"),
        )
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[ListRule], rule_index: DataFrame
) -> DataFrame:
    """Classify each page's URL as 'allow' or 'block'.

    Returns ``page_id``, the columns added by ``apply_list_rules``, and the ``mined_rule`` with its
    ``confidence``. List rules take precedence. If none matches, the verdict is 'block' when a mined
    rule matches and 'allow' otherwise. A URL that is null or has no ``://`` gets an empty host and
    path and is allowed. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    list_results = apply_list_rules(pages.select("page_id", "url"), rules).withColumn(
        "token_set", array_join(sort_array(url_tokens("url")), " ")
    )
    mined_verdict = when(isnotnull("mined_rule"), BLOCK).otherwise(ALLOW)
    return (
        join_lookups(
            list_results, token_set=materialize(match_rules(list_results, rule_index))
        )
        .withColumn("verdict", coalesce("verdict", mined_verdict))
        .select(
            "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
        )
    )
