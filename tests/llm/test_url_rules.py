import random
from collections import Counter

import pytest

from ringledger.llm.queries import URL_RULES
from ringledger.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    drop_blocked,
    apply_url_rules,
    create_rules_df,
)
from tests.llm.samples import PAGES_SCHEMA, make_df, with_clashing_columns
from tests.rows import collect_multiset


def test_parses_and_classifies_example_urls(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://blog.example.com/en/#top": (
            "blog.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "ftp://net/fr/"
        + "x" * 50_000: ("net", "/fr/" + "x" * 50_000, "net/fr/", BLOCK),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "x://É.net/es/\n?http://b.com/": ("É.net", "/es/\n", "net/es/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), *((None, url) for url in cases), *enumerate(cases)]
    result_df = apply_url_rules(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)),
        create_rules_df(spark, URL_RULES),
    )
    assert collect_multiset(result_df) == Counter((n, *cases[url]) for n, url in rows)


@pytest.mark.usefixtures("as_if_large")
def test_nested_rules_across_range_partitions_match_brute_force(spark):
    rng = random.Random(3)

    def generate_host_and_path(max_segments):
        host = ".".join(
            rng.choices(("a", "b", "ab", "a-b", "é"), k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(
                ("/", "/x", "/xy", "/📞", "/\uffee"), k=rng.randint(0, max_segments)
            )
        )

    rules = [
        Rule(rng.choice((ALLOW, BLOCK)), *generate_host_and_path(3)) for _ in range(150)
    ]
    urls = [generate_host_and_path(4) for _ in range(1200)] + [("a.b", "/x/xy")] * 900

    def brute_force_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, BLOCK)
        )

    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
    )
    result_df = apply_url_rules(pages, create_rules_df(spark, rules), default=BLOCK)
    assert collect_multiset(result_df) == Counter(
        (n, *url, *brute_force_verdict(*url)) for n, url in enumerate(urls)
    )


def test_drop_blocked_handles_conflicting_and_incomplete_rules(spark):
    rules = [Rule(BLOCK, "Spam.test", None), Rule(ALLOW, "spam.test")]
    rules += [Rule(BLOCK, None), Rule(BLOCK, ""), Rule(None, "test")]
    pages = with_clashing_columns(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(1, "http://spam.test"), (2, "http://ham.test/"), (3, None)],
        )
    )
    allowed_df = drop_blocked(pages, create_rules_df(spark, rules))
    assert allowed_df.columns == pages.columns and collect_multiset(
        allowed_df, "page_id"
    ) == {(2,): 1, (3,): 1}


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        apply_url_rules(
            make_df(spark, PAGES_SCHEMA), create_rules_df(spark, URL_RULES)
        ).collect()
        == []
    )
    no_rules_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, [(1, "a://b/c")]), create_rules_df(spark, [])
    )
    assert collect_multiset(no_rules_df) == {(1, "b", "/c", None, ALLOW): 1}
