import re
from itertools import product

import pytest

from linernotes.llm.url_filters import (
    JUNK_RULES,
    SITE_RULES,
    Rule,
    filter_urls,
    index_rules,
    build_rule_table,
)
from tests.llm.corpus import ascii_lower, table

RULES = (
    *SITE_RULES,
    *JUNK_RULES,
    Rule("block", "*bet*"),
    Rule("block", "Wiki.ORG", r"/a+b\E(c)/"),
    Rule("allow", "tie.org", "/"),
    Rule("block", "tie.org", "/"),
)


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string")


def reference_url_verdict(url):
    def match_glob(pattern, text):
        return re.fullmatch(
            ".*".join(map(re.escape, pattern.split("*"))), text, re.DOTALL
        )

    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    domains = [host.split(".", n)[-1] for n in range(host.count(".") + 1)]
    matching_rules = [
        (
            rule.priority,
            len(rule.host + rule.path),
            rule.verdict,
            rule.host.lower() + rule.path,
        )
        for rule in RULES
        if any(match_glob(rule.host.lower(), domain) for domain in domains)
        and match_glob((rule.path + "*").removesuffix("$*"), path)
    ]
    priority, _, verdict, rule_name = max(
        matching_rules, default=(None, 0, "allow", None)
    )
    return host, path, rule_name, priority, verdict


def test_indexed_rule_lookup_matches_brute_force(spark, as_if_large):
    # The URLs are synthetic.
    hosts = (
        "com .com example.com WWW.Example.COM m.www.example.com notexample.com example.com:80 "
        "example.com. a.net anet net.org cheap-pills.org casino.org alphabets.org wiki.org tie.org "
        "É.NET u@example.com"
    ).split()
    paths = [
        "",
        "/",
        "/en/",
        "/en",
        "/EN/x",
        "/es/1?u=://a.net/fr/",
        "/fr/\n",
        "/x/fr/",
        "#/en/",
    ]
    paths += [
        "/a/login",
        "/login/a",
        "/a.exe",
        "/a.exe\n",
        "/wp-admin/",
        r"/a+b\E(c)/",
        "?/en/",
    ]
    urls = [f"https://{host}{path}" for host, path in product([*hosts, ""], paths)]
    urls += [None, "", "example.com/en/", "://a.net/es/" + "long/" * 100_000]
    actual = filter_urls(
        pages(spark, enumerate(urls)), build_rule_table(spark, RULES)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (page_id, *reference_url_verdict(url)) for page_id, url in enumerate(urls)
    ]


def test_rule_is_indexed_by_rarest_literal_token(spark):
    tokens_df = table(
        spark, zip(["com"] * 3 + ["example"] * 2 + ["en"]), "token string"
    )
    rules = [Rule("block", "example.com", "/en/"), Rule("block", "example.com", "/en")]
    index = index_rules(build_rule_table(spark, rules), tokens_df).collect()
    assert {row.decision.rule: row.token for row in index} == {
        "example.com/en/": "en",
        "example.com/en": "example",
    }


def test_handles_duplicate_rows_null_ids_and_null_rule_fields(spark):
    rows = [(1, "x://a/b"), (1, "x://a/b"), (None, "x://c/d")]
    rules_df = build_rule_table(
        spark, [Rule("allow", None, "/b", None), Rule(None, "c")]
    )
    actual = filter_urls(pages(spark, rows), rules_df, default="block").collect()
    assert sorted((r.verdict, r.page_id) for r in actual) == [("allow", 1)] * 2 + [
        ("block", None)
    ]


def test_rejects_too_many_rules_without_literal_tokens(spark):
    rules_df = build_rule_table(spark, [Rule("block", f"*{i}*") for i in range(33)])
    with pytest.raises(ValueError, match="literal token"):
        filter_urls(pages(spark, []), rules_df)
