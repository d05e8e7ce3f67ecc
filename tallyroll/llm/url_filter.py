"""Filter pages by URL using an allow/block list of hosts and paths, falling back to mined rules.

The list is a table of ``host``, ``path`` and ``verdict``, and may be as large as the pages table. An entry matches
URLs on its host or any subdomain whose path starts with the entry's path. Matching uses equi-joins on the URL's
domains and path prefixes, which avoids comparing a URL with every entry for its host.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.corpus import join_salted_by_partition, packed_row, unpack_row
from tallyroll.llm.url_rules import match_best_rules
from tallyroll.llm.urls import (
    ALLOW,
    BLOCK,
    extract_host,
    lower_ascii,
    extract_path,
    url_key,
)
from tallyroll.operators.joins import join_skewed
from tallyroll.storage.scratch import frees_scratch, materialize


@frees_scratch
def judge_urls(pages: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Classify each row's ``url``, adding its ``host``, ``path`` and ``verdict``.

    The verdict comes from the longest matching ``listed`` entry, whose host and path are reported in ``rule``.
    If none matches, it comes from the best ``mined`` rule, which is always reported in ``mined_rule`` and
    ``confidence``. Unmatched URLs are allowed, as are null URLs and URLs without ``://``, which get an empty host
    and path.

    Ties between entries of equal length go to the longer host, then to "block". An entry with a null path matches
    its whole host; entries with no host or an unknown verdict are ignored. Duplicate rows get the same verdict.
    """
    urls = materialize(pages.select("url").distinct())
    mined_matches = match_best_rules(urls, mined).withColumnRenamed(
        "verdict", "mined_verdict"
    )
    verdicts = materialize(
        _match_longest_entries(urls, listed).join(mined_matches, "url_key", "full")
    )
    new_columns = {
        "host": extract_host(F.col("row.url")),
        "path": extract_path(F.col("row.url")),
        "rule": F.col("rule"),
        "verdict": F.coalesce("verdict", "mined_verdict", F.lit(ALLOW)),
        "mined_rule": F.array_join("tokens", " "),
        "confidence": F.col("confidence"),
    }
    classified = join_salted_by_partition(
        pages.select(packed_row(), url_key()), verdicts, ["url_key"]
    )
    return unpack_row(classified.withColumns(new_columns), *new_columns)


def drop_blocked(pages: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Return the rows of ``pages`` that ``judge_urls`` allows, unchanged."""
    classified = judge_urls(pages.select(packed_row(), "url"), listed, mined)
    return unpack_row(classified.filter(F.col("verdict") == ALLOW))


def _match_longest_entries(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` of the longest matching entry for each matched ``url_key``."""
    valid_entries = listed.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    domain = lower_ascii(F.col("host")).alias("domain")
    prefix = F.coalesce("path", F.lit("")).alias("prefix")
    entries = materialize(
        valid_entries.groupBy(domain, prefix).agg(F.max("verdict").alias("verdict"))
    )
    prefix_lengths = materialize(
        entries.select("domain", F.length("prefix").alias("length")).distinct()
    )
    (max_labels,) = prefix_lengths.agg(
        F.max(F.regexp_count("domain", F.lit(r"\.")) + 1)
    ).first()

    parsed = urls.select(
        url_key(),
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    domains = F.transform(
        F.sequence(F.lit(1), F.lit(max_labels or 1)),
        lambda num_labels: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        ),
    )
    url_domains = parsed.select(
        "url_key", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    probes = (
        join_skewed(
            url_domains, prefix_lengths, ["domain"], "inner", spread_by="url_key"
        )
        .filter(F.col("length") <= F.length("path"))
        .select("url_key", "domain", F.left("path", "length").alias("prefix"))
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("domain"), rule.alias("rule"), "verdict"
    )
    matches = join_skewed(
        probes, entries, ["domain", "prefix"], "inner", spread_by="url_key"
    )
    longest_matches = matches.groupBy("url_key").agg(F.max(precedence).alias("best"))
    return longest_matches.select("url_key", "best.rule", "best.verdict")
