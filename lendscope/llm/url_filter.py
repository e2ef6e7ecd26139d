"""URL filtering with allow/block rules, falling back to host trust scores from the link graph."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.link_graph import url_host, url_path
from lendscope.llm.rows import look_up, unpack_row

ALLOW, BLOCK = "allow", "block"
# Hostname keywords (whole-word matches only) that indicate gambling, pornography, drug sales, spam or advertising.
SUSPECT_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)


class UrlRule(NamedTuple):
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the longest matching rule as a (``rule``, ``verdict``) struct, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def seed_hosts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Select seed hosts (``host``, ``trusted``) from ``pages`` for ``link_graph.propagate_trust``.

    A host is untrusted if the rules block most of its pages or its name contains a suspect word.
    Otherwise, it is trusted if the rules allow most of its pages.
    """
    parsed_urls = pages.select(url_host().alias("host"), url_path().alias("path"))
    verdict = longest_matching_rule(rules, F.col("host"), F.col("path"))["verdict"]
    majority_flags = (
        (2 * F.count_if(verdict == action) > F.count("*")).alias(action)
        for action in (ALLOW, BLOCK)
    )
    word_pattern = "|".join(map(re.escape, suspect_words)) or "(?!)"
    is_blocked = F.col(BLOCK) | F.col("host").rlike(
        f"(?<![a-z])(?:{word_pattern})(?![a-z])"
    )
    seeds = (
        parsed_urls.groupBy("host")
        .agg(*majority_flags)
        .where(F.col(ALLOW) | is_blocked)
    )
    return seeds.select("host", (~is_blocked).alias("trusted"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    trust_scores: DataFrame,
    min_distrust: float = 0.1,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` columns.

    The longest matching rule sets the verdict. If none matches, the URL is blocked when its host's distrust in
    ``trust_scores`` (from ``link_graph.propagate_trust``) is at least ``min_distrust`` and exceeds its trust.
    Null URLs and URLs without ``://`` have an empty host and path and are allowed. Each input row is returned once.
    """
    scored = look_up(pages, trust_scores, {"host": url_host()}).withColumn(
        "path", url_path("row.url")
    )
    with_rule = scored.fillna(0.0, ["trust", "distrust"]).withColumn(
        "best", longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("best.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    classified = with_rule.withColumns({"rule": F.col("best.rule"), "verdict": verdict})
    return unpack_row(
        classified,
        {
            name: F.col(name)
            for name in ("host", "path", "rule", "verdict", "trust", "distrust")
        },
    )
