"""Test URL allow/block lists and mined rules against brute-force references. All URLs are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations, product
from math import sqrt

import duckdb
import pytest
from tallyroll.llm.url_filter import drop_blocked, judge_urls
from tallyroll.llm.url_rules import MiningSettings, mine_rules
from tallyroll.session import changed_settings
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    get_max_partition_fraction,
    with_conflicting_columns,
)

MINING_CONFIG = MiningSettings(min_support=0.004)


def create_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def create_url_list_df(spark, entries):
    return spark.createDataFrame(entries, "host string, path string, verdict string")


def create_labelled_df(spark, examples):
    return spark.createDataFrame(examples, "url string, blocked boolean")


def generate_examples(seed: int, count: int, noise: float) -> list[tuple[str, bool]]:
    """Generate labelled URLs, blocking "casino" except with "history", and "free" only with "pills"."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        site = rng.choice(["casino", "free", "news", "shop", "wiki"])
        page = rng.choice(["pills", "history", "about", "games", "help", "jobs"])
        is_blocked = (site == "casino" and page != "history") or (site, page) == (
            "free",
            "pills",
        )
        url = f"https://{rng.choice(['WWW.', 'm.', ''])}{site}{i}.test/{page}{rng.choice(['', '?ref=x'])}"
        examples.append((url, is_blocked != (rng.random() < noise)))
    return examples


def reference_url_parts(url: str | None) -> tuple[str, str, str]:
    without_scheme = (url or "").partition("://")[2]
    host_and_path = re.split("[?#]", without_scheme)[0]
    host = host_and_path.split("/")[0]
    return (
        host.encode().lower().decode(),
        host_and_path[len(host) :],
        without_scheme[len(host_and_path) :],
    )


def reference_tokens(url: str) -> frozenset[str]:
    parts = zip(
        ("host", "path", "query"), reference_url_parts(url.lower()), strict=True
    )
    return frozenset(
        f"{part_name}:{word}"
        for part_name, part in parts
        for word in re.findall("[a-z]+", part)
    )


def reference_rules(training, least: int) -> dict[frozenset, tuple]:
    """Return (verdict, coverage, support, confidence) for each itemset of up to three tokens left after pruning."""
    counts = {False: Counter(), True: Counter()}
    for url, is_blocked in training:
        counts[is_blocked].update(
            frozenset(itemset)
            for size in (1, 2, 3)
            for itemset in combinations(reference_tokens(url), size)
        )
    rules, z = {}, 2.576
    for tokens, coverage in (counts[False] + counts[True]).items():
        support = max(counts[False][tokens], counts[True][tokens])
        precision = support / coverage
        wilson_numerator = (
            precision
            + z * z / 2 / coverage
            - z * sqrt(precision * (1 - precision) / coverage + (z / 2 / coverage) ** 2)
        )
        confidence = wilson_numerator / (1 + z * z / coverage)
        if support >= least and confidence >= 0.6:
            rules[tokens] = (
                "block" if counts[True][tokens] == support else "allow",
                coverage,
                support,
                confidence,
            )
    return {
        tokens: rule
        for tokens, rule in rules.items()
        if not any(
            other_tokens < tokens and other_rule[3] >= rule[3]
            for other_tokens, other_rule in rules.items()
        )
    }


@pytest.fixture(scope="module")
def training():
    return generate_examples(1, 3000, noise=0.03)


@pytest.fixture(scope="module")
def mined(spark, training):
    return mine_rules(create_labelled_df(spark, training), MINING_CONFIG)


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(create_labelled_df(spark, []))


def test_mined_rules_match_brute_force(training, mined):
    expected = reference_rules(training, least=12)
    actual = {frozenset(row.tokens): tuple(row)[1:] for row in mined.collect()}
    assert actual == {tokens: pytest.approx(rule) for tokens, rule in expected.items()}
    assert actual[frozenset(["host:free", "path:pills"])][0] == "block"


@pytest.mark.parametrize("basket_tokens", [0, 4], ids=["all long", "some long"])
def test_mines_all_rules_when_baskets_exceed_token_limit(
    spark, training, basket_tokens
):
    rules_df = mine_rules(
        create_labelled_df(spark, training),
        replace(MINING_CONFIG, basket_tokens=basket_tokens),
    )
    actual = {frozenset(row.tokens): tuple(row)[1:] for row in rules_df.collect()}
    assert actual == {
        tokens: pytest.approx(rule)
        for tokens, rule in reference_rules(training, least=12).items()
    }


def test_held_out_urls_are_classified_accurately_by_highest_confidence_rule(
    spark, training, mined, no_broadcast
):
    held_out = generate_examples(2, 1000, noise=0)
    rules = reference_rules(training, least=12)
    predictions = sorted(
        judge_urls(
            create_pages_df(spark, [url for url, _ in held_out]),
            create_url_list_df(spark, []),
            mined,
        ).collect()
    )
    for row in predictions:
        max_confidence = max(
            rule[3]
            for tokens, rule in rules.items()
            if tokens <= reference_tokens(row.url)
        )
        assert rules[frozenset(row.mined_rule.split())][::3] == (
            row.verdict,
            pytest.approx(max_confidence),
        )
    assert (
        sum(
            (row.verdict == "block") == is_blocked
            for row, (_, is_blocked) in zip(predictions, held_out, strict=True)
        )
        >= 950
    )


def test_random_labels_produce_no_block_rules(spark):
    rng = random.Random(3)
    rules_df = mine_rules(
        create_labelled_df(
            spark,
            [(url, rng.random() < 0.3) for url, _ in generate_examples(3, 2000, 0)],
        )
    )
    assert {row.verdict for row in rules_df.collect()} == {"allow"}


def test_frequent_urls_with_many_tokens_do_not_stall_mining(spark):
    long_path = "/".join(map("".join, product("abcdefgh", repeat=2)))
    examples = [
        (f"http://{site}.test/{long_path}/{i}", site == "spam")
        for site in ("spam", "ham")
        for i in range(30)
    ]
    examples += [
        (None, True),
        ("http://spam.test", None),
        ("no address", True),
        *examples[:3],
        (examples[0][0], False),
    ]
    rules_df = mine_rules(create_labelled_df(spark, examples))
    assert to_multiset(
        (*row.tokens, row.verdict, row.support) for row in rules_df.collect()
    ) == to_multiset([("host:spam", "block", 30), ("host:ham", "allow", 30)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_longest_matching_entry_takes_precedence(spark, no_rules, broadcast_limit):
    rng = random.Random(4)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in product(["a", "ba", "é"], repeat=count)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for count in range(4)
            for chars in product("/xY", repeat=count)
        ),
    ]
    entries = {
        (rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"])
        for _ in range(150)
    }
    urls = [
        f"x://{rng.choice([host, host.upper()])}{path}{rng.choice(['', '?/x', '#/'])}"
        for host, path in product(hosts, paths)
    ]
    url_list_df = create_url_list_df(
        spark, [(*entry, verdict) for entry, verdict in entries.items()]
    )

    def reference_verdict(url: str) -> tuple:
        host, path, _ = reference_url_parts(url)
        matches = [
            entry
            for entry in entries
            if f".{host}".endswith(f".{entry[0]}") and path.startswith(entry[1])
        ]
        longest_match = max(
            matches,
            key=lambda entry: (len("".join(entry)), len(entry[0])),
            default=None,
        )
        return (
            url,
            host,
            path,
            longest_match and "".join(longest_match),
            entries.get(longest_match, "allow"),
        )

    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        classified_df = judge_urls(create_pages_df(spark, urls), url_list_df, no_rules)
        assert to_multiset(
            classified_df.select("url", "host", "path", "rule", "verdict")
        ) == to_multiset(map(reference_verdict, urls))


def test_handles_edge_case_urls_and_list_entries(spark, mined):
    entries = [
        ("Casino1.test", None, "allow"),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
    ]
    entries += [
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "/", None),
        ("test", "/", "perhaps"),
    ]
    long_host = "a." * 200_000 + "b.test"
    long_path = "/" + "/".join(map("".join, product("abcdefghij", repeat=5)))
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("casino2.test/games", "", "", None, "allow"),
        ("http://casino2.test/games", "casino2.test", "/games", None, "block"),
        ("http://casino2.test/games", "casino2.test", "/games", None, "block"),
        ("http://casino1.test?games", "casino1.test", "", "casino1.test", "allow"),
        ("a://b.test/\n://c#?", "b.test", "/\n://c", "b.test/", "block"),
        (f"://{long_host}{long_path}", long_host, long_path, "b.test/", "block"),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [url for url, *_ in expected])
        .replace(3, None)
        .replace(4, None)
    )
    classified_df = judge_urls(
        pages_df.withColumn("host", pages_df["size"]),
        create_url_list_df(spark, entries),
        mined,
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)
    allowed_df = drop_blocked(pages_df, create_url_list_df(spark, entries), mined)
    assert_columns_preserved(allowed_df, pages_df)
    assert allowed_df.count() == 4


def test_duplicate_urls_do_not_skew_partitions(spark, mined, no_broadcast):
    urls = [
        "http://casino.test/games" if i % 10 else f"http://news{i}.test/help"
        for i in range(3000)
    ]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        classified_df = judge_urls(
            create_pages_df(spark, urls).drop("page_id"),
            create_url_list_df(spark, []),
            mined,
        )
        assert get_max_partition_fraction(classified_df) < 0.5
    assert to_multiset(classified_df.select("verdict")) == {
        ("block",): 2700,
        ("allow",): 300,
    }
