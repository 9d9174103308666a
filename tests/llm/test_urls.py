import random
import re
from collections import Counter

from marginbook.llm import urls
from tests.llm.corpus import ascii_lower, get_physical_plan, table

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def reference_url_verdict(url, rules, default="allow"):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(rule_host + prefix),
            verdict == "block",
            len(rule_host),
            rule_host + prefix,
            verdict,
        )
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return (
        (host, path, *max(matching_rules)[3:])
        if matching_rules
        else (host, path, None, default)
    )


def test_applies_nested_rules_across_range_partitions_with_skewed_urls(large_spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "/".join(["", *rng.choices(["x", "xy", "😀", ""], k=rng.randint(0, 4))])

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = list(
        enumerate(
            [f"http://{generate_host()}{generate_path()}?q=/x" for _ in range(1_000)]
            + ["ftp://B.a.A/x/xy"] * 500
        )
    )
    result_df = urls.apply_url_rules(
        table(large_spark, pages, PAGES), table(large_spark, rules, RULES)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (page_id, *reference_url_verdict(url, rules)) for page_id, url in pages
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast|Cartesian", get_physical_plan(result_df)
    )


def test_handles_url_and_rule_edge_cases_and_ties(spark):
    rules = [
        ("NET", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("example.net", "/en/", "allow"),
    ]
    rules += [
        ("tie.org", None, "allow"),
        ("org", "/abc", "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    long_path = "/en/" + "x" * 200_000
    cases = {
        None: ("", "", None, "unknown"),
        "example.net/en/": ("", "", None, "unknown"),
        "://": ("", "", None, "unknown"),
        "http://example.net": ("example.net", "", None, "unknown"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, "unknown"),
        "http://a.com/?next=http://b.net/": ("a.com", "/", None, "unknown"),
        "http://WWW.Example.NET/en/A#b": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://Éexample.net/en/": ("Éexample.net", "/en/", "net/", "block"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "http://tie.org": ("tie.org", "", "tie.org", "allow"),
        "http://tie.org/abc": ("tie.org", "/abc", "org/abc", "block"),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    result_df = urls.apply_url_rules(
        table(spark, pages, PAGES), table(spark, rules, RULES), default="unknown"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (page_id, *cases[url]) for page_id, url in pages
    )


def test_handles_empty_pages_or_rules(spark):
    empty_rules_df = table(spark, [], RULES)
    single_page_df = table(spark, [(1, "http://a.net/")], PAGES)
    assert urls.apply_url_rules(table(spark, [], PAGES), empty_rules_df).collect() == []
    assert list(
        map(tuple, urls.apply_url_rules(single_page_df, empty_rules_df).collect())
    ) == [(1, "a.net", "/", None, "allow")]
