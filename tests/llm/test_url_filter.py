"""Test the URL rule trie against a brute-force reference. All URLs are synthetic."""

import random

import pytest

from riskloom import limits
from riskloom.llm.jobs import URL_RULES
from riskloom.llm.url_filter import ALLOW, BLOCK, Rule, evaluate_urls
from tests.llm.texts import to_sorted_tuples, table

SCHEMA = "page_id bigint, url string"


@pytest.mark.parametrize("broadcast_bytes", [2**27, 40_000])
def test_selects_longest_match_in_single_and_multiple_passes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def make_host_and_path(max_segments: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_segments)))
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/b"], k=rng.randrange(max_segments + 1))
        )

    def match_brute_force(host: str, path: str) -> tuple:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matches = [rule for rule in host_rules if path.startswith(rule.path)]
        matches.sort(
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict)
        )
        best = matches[-1] if matches else None
        return (best.host + best.path, best.verdict) if best else (None, BLOCK)

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *make_host_and_path(2)) for _ in range(60)
    ]
    pages = [make_host_and_path(4) for _ in range(600)]
    urls = [
        (n, f"https://{host.upper()}{path}?to=/a#b")
        for n, (host, path) in enumerate(pages)
    ]
    assert sorted(
        evaluate_urls(table(spark, urls, SCHEMA), rules, default=BLOCK).collect()
    ) == [(n, *page, *match_brute_force(*page)) for n, page in enumerate(pages)]


def test_edge_case_urls_and_ids(spark):
    deep_host = "a." * 50_000 + "example.net"
    deep_path = "/en" * 50_000
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.net/de/": ("", "", None, ALLOW),
        "http://example.net": ("example.net", "", None, ALLOW),
        "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
        "http://É.Example.NET/en/#x": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://a.com?u=http://b.net/": ("a.com", "", None, ALLOW),
        f"x://{deep_host}{deep_path}": (deep_host, deep_path, "example.net/en/", ALLOW),
    }
    rows = [(page_id, url) for url in expected for page_id in (None, 1, 1)]
    actual = evaluate_urls(table(spark, rows, SCHEMA), URL_RULES).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (page_id, *expected[url]) for page_id, url in rows
    )


def test_empty_input_empty_rules_and_invalid_rules(spark):
    assert evaluate_urls(table(spark, [], SCHEMA), URL_RULES).collect() == []
    page_df = table(spark, [(1, "http://a.net/")], SCHEMA)
    assert evaluate_urls(page_df, []).first().verdict == ALLOW
    for rule in (Rule("maybe", "net"), Rule(BLOCK, "", "/")):
        with pytest.raises(ValueError):
            evaluate_urls(page_df, [rule])
