"""URL rules, WARC archives and top-k search against direct computation."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import numpy as np
import pytest

from gleaner.llm.topk_search import top_k
from gleaner.llm.url_filter import PAGE_RULES, build_trie, filter_urls, judge
from gleaner.llm.warc import parse_record, query_archived_pages, read_archives, records_between, write_archives
from gleaner.session import run_folder
from gleaner.sources.fs import arrow_uri
from gleaner.sources.tables import read_table


def test_longest_rule_wins():
    rules = [*PAGE_RULES, ("block", "example.net", "/en/old"), ("allow", "a.example.net", "/")]
    draw, trie = random.Random(5), build_trie(rules)
    for _ in range(3000):
        host = ".".join(draw.choices(["a", "example", "net", "org", "com", "xnet", ""], k=draw.randint(1, 4)))
        path = "".join(draw.choices(["/", "en", "fr", "de", "old", "x"], k=draw.randint(0, 6)))
        fitting = [(h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert judge(trie, host, path) == max(fitting, key=lambda r: len(r[0]), default=None), (host, path)


def test_url_parts_of_odd_rows(table):
    pages = table([(None, 1), ("", 1), ("no scheme/x", 1), ("HTTP://A.Example.NET?x=/en/", 1), ("x://\u00c4B.net/a b#/c", 1),
                   ("a://b.org/fr/://c.net/", 1), ("x://net", 1)], "url string, rule int")
    rows = [(r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, PAGE_RULES).collect()]
    assert rows == [("", "", None, "allow")] * 3 + [
        ("a.example.net", "", None, "allow"), ("\u00c4b.net", "/a b", "net/", "block"),
        ("b.org", "/fr/://c.net/", "org/fr/", "allow"), ("net", "", None, "allow")]


def test_rules_beyond_the_bound_are_refused(table):
    with pytest.raises(ValueError, match="URL rules"):
        filter_urls(table([("x",)], "url string"), PAGE_RULES, max_trie_bytes=10)


def test_archives_round_trip_in_any_splits(spark, table):
    pages = [(1, "http://a/\r\n1", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "\u00e9", "\u00e9 \U0001f600" * 20_000),
             (6, "u", "other\r\n\r\nWARC/1.1"), (6, "u", "other\r\n\r\nWARC/1.1"), (None, "u", "no id")]
    files = write_archives(table(pages, "page_id long, url string, html string"), run_folder(spark, "test"))
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(page or 0, largest.get(html or "", 0))
    expected = sorted((page or 0, len((html or "").encode()),
                       base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                       None if (page or 0) == largest[html or ""] else largest[html or ""]) for page, _, html in pages)
    for split in (37, 1000, 1 << 20):
        rows = read_archives(files, split).collect()
        assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows) == expected
        assert {r.page_id: r.payload.decode() for r in rows if r.record_type == "response" and r.page_id == 5} == {5: pages[4][2]}
        assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in rows)


def test_bytes_that_look_like_a_member_are_passed_over():
    parts = [gzip.compress(f"WARC/1.1\r\nn: {i}\r\n\r\n".encode()) for i in range(3)]
    data = b"\x1f\x8b\x08 noise" + parts[0] + gzip.compress(b"something else") + parts[1] + b"\x1f\x8b\x08" + parts[2]
    found = [r for at in range(0, len(data), 11) for r in records_between(io.BytesIO(data), at, min(at + 11, len(data)))]
    assert found == [gzip.decompress(p) for p in parts]


def test_a_cut_off_archive_is_an_error():
    data = gzip.compress(b"WARC/1.1\r\n\r\n" + random.Random(1).randbytes(5000))
    with pytest.raises(EOFError):
        list(records_between(io.BytesIO(data[:-100]), 0, len(data) - 100))


def test_parse_record_without_payload():
    text = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nWARC-Target-URI: x\r\n"
            b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: 39\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 1\r\n\r\nz\r\n\r\n")
    assert parse_record(text, with_payload=False)["payload"] is None
    assert parse_record(text)["page_id"] == 7


def best(vectors: dict, k: int, of) -> list:
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors.items()
             if v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    out = []
    for q in filter(of, whole):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 300, 0])
def test_top_k_is_exact(table, scale):
    draw = np.random.default_rng(2)
    # Coarse components make many ties; scale 0 makes all scores equal.
    vectors = {i: [float(x) for x in np.round(draw.normal(size=8), 1) * scale] for i in range(300)}
    vectors |= {400: None, 401: [1.0, None] * 4, 402: [float("nan")] * 8, 403: [float("inf")] * 8, 404: [1.0, 2.0], 450: [3.0, 1.0]}
    rows = table(list(vectors.items()), "vec_id long, embedding array<double>")
    found = top_k(rows.where("vec_id % 10 = 0"), rows, k=4, block_rows=90, query_rows=20, enough=6)
    assert sorted(map(tuple, found.collect())) == best(vectors, 4, lambda i: i % 10 == 0)


def test_top_k_of_few_and_none(table):
    rows = table([(0, [1.0]), (1, [2.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(rows.where("vec_id = 0"), rows).collect()] == [(0, 1, 1, 131072)]
    assert top_k(rows.limit(0), rows).count() == top_k(rows, rows.limit(0)).count() == 0


def test_columns_of_the_archive_query(spark, sf01):
    stored = read_table(spark, sf01, "pages")
    copies = stored.where("page_id % 7 = 0")
    folder = run_folder(spark, "pages-with-copies")
    for n in range(3):
        stored = stored.unionByName(copies.withColumn("page_id", copies.page_id + 10_000 * (n + 1)))
    stored.write.parquet(f"{folder}/pages.parquet")
    pages = {r.page_id: (r.html or "").encode() for r in stored.collect()}
    largest = {}
    for page_id, payload in pages.items():
        largest[payload] = max(page_id, largest.get(payload, page_id))
    rows = query_archived_pages(spark, folder).collect()
    assert len(rows) == len(pages) and len(largest) < len(pages)
    for row in rows:
        payload = pages[row.page_id]
        first = largest[payload] if largest[payload] != row.page_id else None
        assert tuple(row)[1:] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                  "revisit" if first is not None else "response", first)


def test_an_empty_table_makes_no_archive(spark, table):
    files = write_archives(table([], "page_id long, url string, html string"), run_folder(spark, "test"))
    assert files.count() == 0 and read_archives(files).count() == 0


def test_paths_of_sparks_connectors_reach_their_store():
    assert arrow_uri("s3a://bucket/folder/x") == "s3://bucket/folder/x"
    assert arrow_uri("file:///tmp/x") == "file:///tmp/x" and arrow_uri("/tmp/x") == "/tmp/x" and arrow_uri("hdfs://a:1/x") == "hdfs://a:1/x"
