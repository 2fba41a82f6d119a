"""Allow and block lists for urls, looked up in a trie.

A rule names a host and the start of a path.  It fits urls of that host and of all its subdomains whose path
starts with the rule's.  The trie holds a rule under its host's labels, last one first, and then under the segments of
its path, so one walk finds every rule that fits.  The rule with the longest host wins, among those the one with the
longest path, and a block entry wins over an allow entry for the same place.

The trie goes to every executor.  Rules too many for that are joined with the url's possible rule keys instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import read_table

#: Rules are copied to every executor up to this many characters and rows.
BROADCAST_CHARACTERS, BROADCAST_RULES = 64_000_000, 1_000_000

SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_FOUND = "rule string, verdict string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules by host label, last one first, and path segment.

    Nodes are numbers.  An edge named ``/``, which no label or segment is, leads from a host to its paths.  The last piece of a
    rule's path may end inside a segment, so it is kept at its node and compared with the segment's start.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.edges: dict[tuple[int, str], int] = {}
        self.ends: dict[tuple[int, str], tuple[str, str]] = {}
        lengths = defaultdict(set)
        for host, path, verdict in rules:
            *whole, rest = path.split("/")
            node = 0
            for step in [*(reversed(host.split(".")) if host else ()), "/", *whole]:
                node = self.edges.setdefault((node, step), len(self.edges) + 1)
            if verdict == "block" or (node, rest) not in self.ends:
                self.ends[node, rest] = (host + path, verdict)
            lengths[node].add(len(rest))
        self.lengths = {node: sorted(found, reverse=True) for node, found in lengths.items()}

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """``(rule, verdict)`` of the longest rule that fits, or nulls."""
        hosts = [0]
        for label in reversed(host.split(".")):
            if (hosts[-1], label) not in self.edges:
                break
            hosts.append(self.edges[hosts[-1], label])
        for node in reversed(hosts):
            found, at = None, self.edges.get((node, "/"))
            for segment in path.split("/") if at else ():
                fitting = (self.ends.get((at, segment[:n])) for n in self.lengths.get(at, ()) if n <= len(segment))
                found = next(filter(None, fitting), found)
                at = self.edges.get((at, segment))
                if at is None:
                    break
            if found:
                return found
        return None, None


def find_by_trie(places: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Adds ``_found``, the rule and verdict of each ``host, path``, with a copy of the trie on every executor."""
    trie = places.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf(_FOUND)
    def find(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(trie.value.find, host, path), columns=["rule", "verdict"], dtype=object)

    return places.withColumn("_found", find("host", "path"))


def find_by_join(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The same as ``find_by_trie`` for rules of any number.

    A rule's key is its host and its path up to the last slash.  Each place is joined on the keys that could fit it, no
    more than the longest rules have labels and segments.
    """
    labels, segments = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    keyed = rules.select(F.col("host").alias("_host"), F.regexp_extract("path", "(?s)^(.*/)?", 0).alias("_start"),
                         F.col("path").alias("_path"), "verdict")
    own, parts = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(0), F.least(F.size(own), F.lit(labels or 0))),
                        lambda n: F.concat_ws(".", F.slice(own, F.size(own) - n + 1, n)))
    starts = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(segments or 1)) - 1),
                         lambda n: F.concat(F.concat_ws("/", F.slice(parts, 1, n)), F.when(n > 0, "/").otherwise("")))
    keys = places.select("host", "path").distinct().select("host", "path", F.explode(F.array_distinct(hosts)).alias("_host"), starts.alias("_starts"))
    fitting = keys.select("host", "path", "_host", F.explode("_starts").alias("_start")).join(keyed, ["_host", "_start"]).where(F.startswith("path", "_path"))
    longest = F.struct(F.length("_host"), F.length("_path"), F.col("verdict") == "block")
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct(F.concat("_host", "_path").alias("rule"), "verdict"), longest).alias("_found"))
    return places.join(best, ["host", "path"], "left")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
                broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """The pages with ``host, path, rule, verdict`` of their url.

    ``rules`` has ``host, path, verdict``, none null; verdicts are ``allow`` or ``block``, and an empty host stands for all hosts.
    A url that no rule fits has a null rule and the ``default`` verdict; so has one that is null or without ``://``, whose host and path are
    empty, unless a rule for all hosts fits.  Every row is kept, repeated ones too.  Columns of the pages that are named like new ones are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c.lower() not in new]
    held = pages.select(F.struct(*kept).alias("_page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rows, characters = rules.agg(F.count(F.lit(1)), F.sum(F.length("host") + F.length("path"))).first()
    few = rows <= broadcast_rules and (characters or 0) <= BROADCAST_CHARACTERS
    found = find_by_trie(held, [(r.host, r.path, r.verdict) for r in rules.collect()]) if few else find_by_join(held, rules)
    return found.select(*[F.col("_page").getField(c).alias(c) for c in kept], "host", "path", F.col("_found.rule").alias("rule"),
                        F.coalesce("_found.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the site rules on every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")).drop("url")


JUDGE_PAGES_SQL = r"""
WITH parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), '') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), lowered AS (
    SELECT page_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM parts
), judged AS (
    SELECT *, CASE
        WHEN ('.' || host) LIKE '%.www.example.com' AND path LIKE '/en/%' THEN 'www.example.com/en/'
        WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
        WHEN ('.' || host) LIKE '%.com' AND path LIKE '/%' THEN 'com/'
        WHEN ('.' || host) LIKE '%.net' AND path LIKE '/es/%' THEN 'net/es/'
        WHEN ('.' || host) LIKE '%.net' AND path LIKE '/fr/%' THEN 'net/fr/'
    END AS rule
    FROM lowered
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('example.com/en/', 'net/es/', 'net/fr/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""
