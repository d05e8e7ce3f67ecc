"""Mine association rules from labelled URLs. Each rule maps a set of URL tokens to a block or allow verdict.

Spark's FP-growth generates candidate itemsets that are frequent under either verdict. Their support and
confidence are then computed over all labelled URLs, and weak or redundant rules are pruned. A URL is classified by
its highest-confidence matching rule (Liu, Hsu and Ma, "Integrating Classification and Association Rule
Mining", 1998), so an allow rule can override a block rule.

Rules are matched through an inverted index keyed by each rule's rarest token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.corpus import join_salted_by_partition
from tallyroll.llm.urls import ALLOW, BLOCK, extract_tokens, url_key
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.sizing import get_shuffle_partitions
from tallyroll.storage.scratch import frees_scratch, materialize

# Confidence is the lower bound of the 99% interval, so that small samples do not produce spurious rules.
_Z_SCORE = 2.576


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for rule mining.

    A rule has at most ``max_tokens`` tokens and must be supported by at least ``min_urls`` URLs and a
    ``min_support`` fraction of all URLs.

    FP-growth enumerates every subset of a frequent basket, regardless of length. URLs with more than
    ``basket_tokens`` frequent tokens are therefore mined separately, level by level up to ``max_tokens``.
    ``basket_tokens`` does not affect the resulting rules.
    """

    min_support: float = 0.001
    min_urls: int = 5
    min_confidence: float = 0.6
    max_tokens: int = 3
    basket_tokens: int = 12


@frees_scratch
def mine_rules(
    labelled: DataFrame, mining: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules from rows of ``url`` and boolean ``blocked``, and return them as a materialized table.

    Each rule has ``tokens`` (rarest first), a ``verdict``, ``covers`` (the number of labelled URLs it matches),
    ``support`` (how many of those have its verdict) and ``confidence`` (a lower bound on that proportion). URLs are
    deduplicated and count as blocked if any row is blocked. Rows with a null are ignored, and input without labels
    produces no rules.
    """
    valid_labels = labelled.select("url", "blocked").dropna()
    urls = materialize(
        valid_labels.groupBy("url").agg(F.max("blocked").alias("blocked"))
    )
    num_urls = urls.count()
    min_count = max(ceil(mining.min_support * num_urls), mining.min_urls, 1)

    occurrences = _explode_tokens(urls, "blocked")
    token_counts = occurrences.groupBy("token").agg(
        F.count("*").alias("covers"), F.count_if("blocked").alias("blocks")
    )
    frequent_tokens = materialize(
        token_counts.filter(
            F.greatest("blocks", F.col("covers") - F.col("blocks")) >= min_count
        )
    )
    # Prefix items with their label and frequency, so that the two verdicts never mix and rare tokens sort first.
    support = F.when(F.col("blocked"), F.col("blocks")).otherwise(
        F.col("covers") - F.col("blocks")
    )
    item = F.when(
        support >= min_count,
        F.format_string("%s %019d %s", "blocked", "covers", "token"),
    )
    basket_aggs = F.sort_array(F.collect_list("token")).alias("held"), F.sort_array(
        F.collect_list(item)
    ).alias("items")
    frequent_occurrences = join_skewed(
        occurrences, frequent_tokens, ["token"], "inner", spread_by="url_key"
    )
    baskets = materialize(
        frequent_occurrences.groupBy("url_key", "blocked")
        .agg(*basket_aggs)
        .drop("url_key")
    )

    candidates = materialize(_candidates(baskets, min_count, mining))
    rules = _with_confidence(baskets, candidates)
    strong_rules = materialize(
        rules.filter(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= mining.min_confidence)
        )
    )
    return materialize(_prune_redundant_rules(strong_rules))


def match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``tokens``, ``verdict`` and ``confidence`` of the best rule for each matched ``url_key``."""
    vocabulary = materialize(
        rules.select(F.explode("tokens").alias("token")).distinct()
    )
    known_tokens = join_skewed(
        _explode_tokens(urls), vocabulary, ["token"], "left_semi", spread_by="url_key"
    )
    token_sets = known_tokens.groupBy("url_key").agg(
        F.collect_set("token").alias("held")
    )
    precedence = F.struct("confidence", -F.size("tokens"), "verdict", "tokens")
    best_matches = (
        _join_matching_rules(token_sets, rules, "url_key")
        .groupBy("url_key")
        .agg(F.max(precedence).alias("best"))
    )
    return best_matches.select(
        "url_key", "best.tokens", "best.verdict", "best.confidence"
    )


def _explode_tokens(urls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per URL and ``token``. The URL key is computed before the explode."""
    keyed = urls.select(url_key(), "url", *extra_columns)
    return keyed.select(
        "url_key",
        *extra_columns,
        F.explode(extract_tokens(F.col("url"))).alias("token")
    )


def _join_matching_rules(
    token_sets: DataFrame, rules: DataFrame, key: str
) -> DataFrame:
    """Join each row, identified by ``key``, to the rules whose ``tokens`` are a subset of its ``held`` array."""
    index = rules.withColumn("token", F.col("tokens")[0])
    probes = token_sets.withColumn("token", F.explode("held"))
    candidates = join_skewed(probes, index, ["token"], "inner", spread_by=key)
    return candidates.filter(
        F.forall("tokens", lambda token: F.array_contains("held", token))
    ).drop("token")


def _candidates(
    baskets: DataFrame, min_count: int, mining: MiningSettings
) -> DataFrame:
    """Return the ``tokens``, rarest first, of every itemset that may occur in ``min_count`` URLs of one verdict.

    Either more than ``long_allowance`` of those URLs have long baskets, or at least ``min_count - long_allowance``
    have short ones. Mining each group with its own threshold therefore misses no rule.
    """
    is_long = F.size("items") > mining.basket_tokens
    num_short, num_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
    long_allowance = min(num_long, min_count // 2)
    # FP-growth takes minimum support as a fraction and rounds it up to a count.
    min_support = min((min_count - long_allowance - 0.5) / max(num_short, 1), 1.0)
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    frequent_itemsets = fp_growth.fit(baskets.filter(~is_long)).freqItemsets.filter(
        F.col("freq") >= min_count - long_allowance
    )
    candidate_dfs = [
        frequent_itemsets.filter(F.size("items") <= mining.max_tokens).select(
            _items_to_tokens()
        )
    ]
    if num_long > long_allowance:
        candidate_dfs += _mine_itemsets_by_level(
            baskets.filter(is_long), baskets, long_allowance + 1, mining.max_tokens
        )
    return reduce(DataFrame.union, candidate_dfs).distinct()


def _mine_itemsets_by_level(
    long_baskets: DataFrame, baskets: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield the ``tokens`` of itemsets found in at least ``min_count`` of ``long_baskets``, one DataFrame per length.

    Only frequent itemsets are extended, and only if their last token reduces their coverage of ``baskets``.
    Otherwise, any extension would be equally confident without that token. Tokens that always co-occur therefore
    produce nothing larger than pairs.
    """
    frontier = materialize(
        long_baskets.groupBy(F.col("items").alias("rest")).agg(
            F.count("*").alias("urls")
        )
    )
    frontier = frontier.withColumns(
        {"items": F.array().cast("array<string>"), "covered": F.lit(0)}
    )
    for length in range(1, max_tokens + 1):
        exploded = frontier.select("*", F.posexplode("rest").alias("at", "item"))
        extended = exploded.withColumn("items", F.array_append("items", F.col("item")))
        frequent_itemsets = (
            extended.groupBy("items")
            .agg(F.sum("urls").alias("urls"))
            .filter(F.col("urls") >= min_count)
        )
        level_itemsets = materialize(
            frequent_itemsets.select(_items_to_tokens()).distinct()
        )
        yield level_itemsets
        if length < max_tokens:
            coverage = materialize(
                _with_confidence(baskets, level_itemsets).select("tokens", "covers")
            )
            with_coverage = join_salted_by_partition(
                extended.select("*", _items_to_tokens()), coverage, ["tokens"], "inner"
            )
            remaining_items = F.slice("rest", F.col("at") + 2, F.size("rest")).alias(
                "rest"
            )
            extendable = with_coverage.filter("covers != covered").select(
                "items", remaining_items, "urls", F.col("covers").alias("covered")
            )
            frontier = materialize(extendable)


def _items_to_tokens() -> Column:
    return F.transform(
        F.sort_array("items"), lambda item: F.substring_index(item, " ", -1)
    ).alias("tokens")


def _with_confidence(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each candidate the majority verdict of the URLs it covers, with the Wilson lower bound as confidence."""
    basket_counts = baskets.groupBy("held").agg(
        F.count("*").alias("covers"), F.count_if("blocked").alias("blocks")
    )
    num_covered = F.sum("covers")
    num_blocked = F.sum("blocks")
    support = F.greatest(num_blocked, num_covered - num_blocked)
    z = _Z_SCORE
    margin = z * F.sqrt(support * (1 - support / num_covered) + z**2 / 4)
    return (
        _join_matching_rules(basket_counts, candidates, "held")
        .groupBy("tokens")
        .agg(
            F.when(2 * num_blocked > num_covered, BLOCK)
            .otherwise(ALLOW)
            .alias("verdict"),
            num_covered.alias("covers"),
            support.alias("support"),
            ((support + z**2 / 2 - margin) / (num_covered + z**2)).alias("confidence"),
        )
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are never selected because a rule with a proper subset of their tokens is at least as confident."""
    multi_token_rules = (
        rules.filter(F.size("tokens") > 1)
        .select("tokens", "confidence")
        .toDF("whole", "to_beat")
    )
    masks = F.explode(F.sequence(F.lit(1), F.pow(2, F.size("whole")).cast("long") - 2))
    subset_tokens = F.filter("whole", lambda _, i: F.getbit("mask", i) == 1)
    subsets = multi_token_rules.withColumn("mask", masks).withColumn(
        "tokens", subset_tokens
    )
    redundant_rules = join_skewed(
        subsets, rules, ["tokens"], "inner", spread_by="whole"
    ).filter("confidence >= to_beat")
    return rules.join(
        redundant_rules.select(F.col("whole").alias("tokens")), "tokens", "left_anti"
    )
