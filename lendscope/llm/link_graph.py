"""Build the host-level link graph and propagate trust and distrust scores over it."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName
from lendscope.operators.joins import LookupTable
from lendscope.sources.scratch import checkpoint, checkpoint_to_parquet

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""
)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: ColumnOrName = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: ColumnOrName = "url") -> Column:
    """Extract the URL path, without the query string or fragment; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` host edges from ``pages`` (``url``, ``html``), excluding self-links.

    ``weight`` is the number of pages on the source host that link to the target host.
    """
    targets = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)), _ascii_lower
        )
    )
    links = pages.select(
        url_host().alias("source"), F.explode_outer(targets).alias("target")
    )
    external_links = links.where(
        (F.col("source") != F.col("target")) & (F.col("source") != "")
    )
    return external_links.groupBy("source", "target").agg(F.count("*").alias("weight"))


def _transition_weights(links: DataFrame) -> DataFrame:
    """Normalise edge weights per ``host``, using forward edges for trust and reversed edges for distrust."""
    forward = F.struct(
        F.lit(True).alias("trusted"),
        F.col("source").alias("host"),
        F.col("target").alias("heir"),
    )
    reverse = F.struct(
        F.lit(False).alias("trusted"),
        F.col("target").alias("host"),
        F.col("source").alias("heir"),
    )
    edges = checkpoint_to_parquet(links).select(
        F.inline(F.array(forward, reverse)), "weight"
    )
    totals = LookupTable(
        edges.groupBy("trusted", "host").agg(F.sum("weight").alias("total")),
        ["trusted", "host"],
    )
    normalised_weight = (F.col("weight") / F.col("total")).alias("share")
    return checkpoint_to_parquet(
        totals.attach(edges).select("trusted", "host", "heir", normalised_weight)
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from ``seeds`` (``host``, ``trusted``).

    Trust is personalised PageRank from the trusted seeds. Distrust is the same from the untrusted seeds over
    the reversed ``links``, so it penalises hosts that link to untrusted ones. Each seed starts with unit mass,
    so thresholds are independent of graph size. Each iteration propagates only the mass received in the
    previous one, until no host receives more than ``tolerance``. The work in each iteration is evenly
    distributed, even when host degrees are skewed.
    """
    transitions = _transition_weights(links)
    join_keys = ["trusted", "host"]
    delta = LookupTable(
        seeds.select(*join_keys).dropna().distinct().withColumn("mass", F.lit(1.0)),
        join_keys,
    )
    accumulated = delta.table
    while (delta.table.agg(F.max("mass")).first()[0] or 0) > tolerance:
        incoming = delta.attach(transitions).groupBy(
            "trusted", F.col("heir").alias("host")
        )
        delta = LookupTable(
            incoming.agg(
                (damping * F.sum(F.col("mass") * F.col("share"))).alias("mass")
            ),
            join_keys,
        )
        accumulated = accumulated.unionByName(delta.table)
    trust, distrust = (
        F.sum(F.when(F.col("trusted") == flag, F.col("mass")).otherwise(0.0))
        for flag in (True, False)
    )
    return checkpoint(
        accumulated.groupBy("host").agg(
            trust.alias("trust"), distrust.alias("distrust")
        )
    )
