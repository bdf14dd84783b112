"""Allows or blocks URLs by rules on hosts and paths.

The rules form a trie: first the host's labels from the right, then the path's
segments. A lookup walks the URL once and takes the longest rule that fits; of
two equally long ones, block wins. The trie goes to all tasks, and its size is
checked against a bound first.

Results for odd rows: a NULL URL, or one without ``://``, has an empty host and
path and fits no rule; repeated rows each get a verdict; input columns named like the output columns are
replaced; an empty table gives an empty table.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.sources.tables import read_table

# (verdict, host, path)
Rule = tuple[str, str, str]

PAGE_RULES: tuple[Rule, ...] = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


# (next host labels, next path segments, rules that end here: start of the next segment, rule, verdict).
# Plain tuples, so that workers can read the trie without this package.
Node = tuple[dict[str, "Node"], dict[str, "Node"], list[tuple[str, str, str]]]


def build_trie(rules: Iterable[Rule]) -> Node:
    root: Node = ({}, {}, [])
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.split(".")):
            node = node[0].setdefault(label, ({}, {}, []))
        *whole, start = path.split("/")
        for segment in whole:
            node = node[1].setdefault(segment, ({}, {}, []))
        node[2].append((start, host + path, verdict))
    return root


def judge(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The longest fitting rule and its verdict."""
    fitting, node, segments = [], root, path.split("/")
    for label in reversed(host.split(".")):
        if (node := node[0].get(label)) is None:
            break
        inner = node
        for segment in segments:
            fitting += [end[1:] for end in inner[2] if segment.startswith(end[0])]
            if (inner := inner[1].get(segment)) is None:
                break
    return max(fitting, key=lambda r: (len(r[0]), r[1] == "block"), default=None)


def filter_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow",
                max_trie_bytes: int = 64 << 20) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.

    A rule fits its host and all subdomains, if the URL's path starts with the
    rule's. Raises ValueError if the rules need more than ``max_trie_bytes``."""
    trie = build_trie(rules)
    if (size := len(pickle.dumps(trie))) > max_trie_bytes:
        raise ValueError(f"the URL rules take {size} bytes, more than {max_trie_bytes}")
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [judge(shared.value, h, p) or (None, default)
                 for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    address = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(address, "://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(address, "://[^/?#]*([^?#]*)", 1)
    return (pages.withColumns({"host": host, "path": path})
            .withColumn("verdict", judged(F.col("host"), F.col("path")))
            .withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")}))


def query_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its host and path, the rule that decides on it and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
