"""URL filtering with a small set of manual rules and an arbitrarily large blocklist."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from tendermill.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from tendermill.llm.rows import unnest_row
from tendermill.llm.urls import canonical_url, extract_host, extract_path
from tendermill.operators.joins import lookup_join
from tendermill.sources.folders import materialize


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _best_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Ties go to the rule listed first."""
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url``, ``possibly_listed`` and ``listed``.

    Both inputs need a ``url`` column and are matched on its canonical form. A blocked Bloom filter built from the
    blocklist rules out most pages map-side. Only possible hits are shuffled into an exact hash join, which removes
    the false positives. The longest matching rule sets the verdict; without one, it is 'block' for blocklisted
    URLs and 'allow' otherwise.

    A URL that is null, empty or missing ``://`` gets an empty host and path, never matches the blocklist and is
    allowed. Long URLs are compared in full. Each input row yields one output row, regardless of duplicate pages or
    blocklist entries. Other columns pass through unless an output column has the same name. An empty blocklist
    blocks nothing, and empty input returns no rows.
    """
    url = F.col("url")
    listed_df = (
        blocklist_df.select(canonical_url(url).alias("canonical_url"))
        .distinct()
        .filter("canonical_url != ''")
    )
    listed_df = materialize(listed_df.withColumn("listed", lit(True)), "blocklist")
    bloom = BlockedBloomFilter(listed_df, "canonical_url", max_bytes=max_filter_bytes)

    url_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonical_url(url),
    }
    parsed_df = pages_df.select(
        struct("*").alias("row"), *(col.alias(name) for name, col in url_cols.items())
    )
    candidates_df = lookup_join(
        bloom.possible_hits(parsed_df),
        listed_df.hint("shuffle_hash"),
        ["canonical_url"],
    )
    misses_df = bloom.certain_misses(parsed_df).withColumn(
        "possibly_listed", lit(False)
    )
    checked_df = candidates_df.withColumn("possibly_listed", lit(True)).unionByName(
        misses_df, allowMissingColumns=True
    )

    rule = _best_matching_rule(F.col("host"), F.col("path"), rules)
    is_listed = F.col("listed").isNotNull()
    return unnest_row(
        checked_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=rule["name"],
        verdict=coalesce(rule["verdict"], when(is_listed, "block").otherwise("allow")),
        canonical_url=F.col("canonical_url"),
        possibly_listed=F.col("possibly_listed"),
        listed=is_listed,
    )
