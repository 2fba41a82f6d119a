"""Url rules against a plain search through all rules."""

from __future__ import annotations

import itertools
import re

import pytest
from oracle import assert_same_rows, duckdb_frame

from tablewright.llm import url_filters as U

RULES = [*U.SITE_RULES, ("", "/ads", "block"), ("org", "", "block"), ("a.org", "/x/y", "allow"), ("a.org", "/x/", "block"),
         ("a.org", "/x/", "allow"), ("b.a.org", "/x/yz/", "block"), ("co.uk", "//", "block")]
PLACES = ["", "/", "/x", "/x/", "/x/y", "/x/yy?q=/en/", "/x/yz/1#f", "/en/", "/en", "/ads1/en/", "//", "/EN/", "/fr//", "#/en/", "?/fr/", "/en/\n/x"]
HOSTS = ["", "com", "EXAMPLE.com", "m.www.example.com", "wwwexample.com", "notexample.com", "x.net", "net", "b.a.org", "a.org", "org",
         "c.b.a.org:80", "co.uk", ".com", "com.", "é.Net"]
URLS = [f"{scheme}://{host}{place}" for scheme, host, place in itertools.product(["http", ""], HOSTS, PLACES)] + [
    None, "", "no scheme/en/", "http:/com/", "x\ny://www.example.com/en/", "a://b.com/http://x.net/fr/", "https://a.org" + "/x" * 5000, "https://" + "a." * 5000 + "com/", "http://com/"]


def by_search(url: str | None, rules) -> tuple:
    found = re.match("(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h), len(p), v == "block", h + p, v) for h, p, v in rules
               if (not h or ("." + host).endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fitting)[3:] if fitting else (None, "allow"))


@pytest.mark.parametrize("broadcast_rules", [100, 0])
def test_same_as_a_search_through_all_rules(spark, broadcast_rules):
    rows = [(k, url, "kept", k) for k, url in enumerate(URLS + URLS[:20])]
    pages = spark.createDataFrame(rows, "page_id long, url string, `a.b` string, _found int").repartition(3)
    got = U.filter_urls(pages.withColumnRenamed("a.b", "Verdict"), spark.createDataFrame(RULES, "host string, path string, verdict string"), broadcast_rules=broadcast_rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {k: by_search(url, RULES) for k, url, *_ in rows}
    assert len(got) == len(rows) and all(r._found == r.page_id for r in got)


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.org/",)] * 2, "url string")
    for most in (100, -1):
        assert [r.verdict for r in U.filter_urls(pages, rules.limit(0), default="block", broadcast_rules=most).collect()] == ["block"] * 2
        assert U.filter_urls(pages.limit(0), rules, broadcast_rules=most).collect() == []


def test_pages_match_the_sql_statement(spark, tables_mid, tables_odd):
    for tables in (tables_mid, tables_odd):
        assert_same_rows(U.judge_pages(spark, tables).toPandas(), duckdb_frame(tables, U.JUDGE_PAGES_SQL))
