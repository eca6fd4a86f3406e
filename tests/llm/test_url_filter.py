"""Tests URL rule matching against a brute-force reference. All hosts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.llm.corpus import in_order
from tests.samples import make_df, collect_rows, collect_values
from tidegate.llm.url_filter import apply_url_rules

RULES_DDL = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    pages = make_df(spark, "page_id long, url string", urls).withColumns(
        {name: lit(1) for name in ("host", "path", "rule", "position", "slice")}
    )
    return apply_url_rules(pages, make_df(spark, RULES_DDL, rules), **options)


def test_url_filter_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "a!", "é"], k=rng.randint(1, 4))
        )
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = {generate_host_path(): rng.choice(["allow", "block"]) for _ in range(150)}
    host_paths = [generate_host_path() for _ in range(2000)]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for (rule_host, path_prefix), verdict in rules.items()
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return max(matches, default=(0, 0, None, "block"))[2:]

    urls = [
        (page_id, f"http://{host}{path}?q=/x")
        for page_id, (host, path) in enumerate(host_paths)
    ]
    result = run_url_filter(
        spark,
        urls,
        [(*rule, verdict) for rule, verdict in rules.items()],
        default="block",
    )
    assert collect_rows(result, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *host_path, *find_longest_match(*host_path))
        for page_id, host_path in enumerate(host_paths)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/" + "p" * 200_000
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.net/en/": ("", "", None),
        "HTTP://Www.EXAMPLE.net/EN/#x": ("www.example.net", "/EN/", "net/"),
        "http://example.net?next=a://b.org/": ("example.net", "", None),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://É.org/a\nb": ("É.org", "/a\nb", "org"),
        "file:///en/": ("", "/en/", None),
        f"http://net{long_path}": ("net", long_path, "net/"),
    }
    rules = [
        ("net", "/", "allow"),
        ("NET", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("org", None, None),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    result = run_url_filter(spark, [(None, url) for url in cases] * 2, rules)
    assert collect_rows(result, "url", "host", "path", "rule", "verdict") == in_order(
        [
            (url, *parts, "block" if parts[2] else "allow")
            for url, parts in cases.items()
        ]
        * 2
    )


def test_skewed_host_is_split_across_partitions_and_still_matches_rule(spark):
    urls = [(n, f"http://{'hot' if n % 3 else n}.example.net/") for n in range(6000)]
    result = run_url_filter(spark, urls, [("hot.example.net", "", "block")])
    partition_counts = result.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), count("rule")
    )
    assert max(collect_values(partition_counts, "n")) < 1500
    assert sum(collect_values(partition_counts, "count(rule)")) == 4000


def test_handles_empty_inputs_and_rejects_invalid_default(spark):
    assert run_url_filter(spark, [], [("net", "/", "block")]).isEmpty()
    assert collect_rows(
        run_url_filter(spark, [(1, "a://b/")], []), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(ValueError, match="default"):
        run_url_filter(spark, [], [], default="maybe")
