"""Finds secrets: by known forms, and by testing long tokens for randomness.

Assignments to words like ``password``, access key ids and long hexadecimal
strings are recognised by form. Every other long token goes through a battery
of tests under the encoding that its characters imply: chi-squared uniformity
over the alphabet, runs above and below the middle, and serial correlation.
A token is reported if the battery doesn't contradict randomness and if ordinary
writing would hardly look as uniform at this length. The latter is a p-value per
token, and the Benjamini-Hochberg rule over a text's tokens bounds the share of
false discoveries. Short tokens can't reach small p-values, so they need
no separate minimum length beyond that of a candidate.

Results for odd rows: a NULL or empty text has no spans; an input column named
like the output column is replaced.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import spans as sp
from gleaner.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")

# Encodings from narrow to wide, each with how far ordinary writing in its
# alphabet is from uniform: alphabet size x sum of squared frequencies - 1.
# Decimal numbers in hexadecimal digits give 0.6; letters of prose have a sum
# of squares of about 0.065.
ENCODINGS = (
    ("hex", string.digits + "abcdef", 0.6),
    ("HEX", string.digits + "ABCDEF", 0.6),
    ("base32", string.ascii_uppercase + "234567", 1.1),
    ("base36", string.digits + string.ascii_lowercase, 1.3),
    ("BASE36", string.digits + string.ascii_uppercase, 1.3),
    ("base64", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/", 3.1),
    ("base64url", string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_", 3.1),
)
_CODES = []
for _name, _alphabet, _excess in ENCODINGS:
    _table = np.full(128, -1)
    _table[np.frombuffer(_alphabet.encode(), np.uint8)] = np.arange(len(_alphabet))
    _CODES.append((_table, len(_alphabet), _excess))


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> tuple[float, float]:
    """Two p-values of a token: that a random one looks as irregular as this one
    does, and that ordinary writing looks as uniform. Tokens in no known
    encoding give (0, 1)."""
    raw = np.frombuffer(token.encode(), np.uint8)
    for table, size, excess in _CODES:
        values = table[raw]
        if values.min() >= 0:
            break
    else:
        return 0.0, 1.0
    n, free = len(values), size - 1
    counts = np.bincount(values, minlength=size)
    chi = size / n * float((counts * counts).sum()) - n
    p_uniform = _upper_tail((chi - free) / math.sqrt(2 * free * (n - 1) / n))
    high = values >= size / 2
    above = int(high.sum())
    below = n - above
    if not above or not below:
        return 0.0, 1.0
    expected = 2 * above * below / n + 1
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    p_runs = 2 * _upper_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - expected) / spread)
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred * centred).sum(), 1e-9))
    p_serial = 2 * _upper_tail(abs(serial + 1 / n) * math.sqrt(n))
    shift = n * excess
    p_writing = 1 - _upper_tail((chi - free - shift) / math.sqrt(2 * (free + 2 * shift)))
    return min(1.0, 3 * min(p_uniform, p_runs, p_serial)), p_writing


def random_tokens(tokens: list[str], discovery_rate: float = 0.05, contradiction: float = 0.001) -> list[bool]:
    """Which tokens of one text are random, with at most ``discovery_rate`` of
    them expected to be ordinary writing."""
    tested = [randomness(t) for t in tokens]
    order = sorted(range(len(tokens)), key=lambda i: tested[i][1])
    passed = max((k for k, i in enumerate(order, 1) if tested[i][1] <= discovery_rate * k / len(order)), default=0)
    found = set(order[:passed])
    return [i in found and tested[i][0] >= contradiction for i in range(len(tokens))]


def secret_spans(text: str, discovery_rate: float = 0.05) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in one text, in order."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    tokens = list(_TOKEN.finditer(text))
    for token in tokens:
        # Keys and hexadecimal strings hold only characters of tokens and are at least as long.
        found += [("access", *m.span()) for m in _ACCESS.finditer(text, *token.span())]
        found += [("hex", *m.span()) for m in _HEX.finditer(text, *token.span())]
    rest = [m for m in tokens if not any(s < m.end() and m.start() < e for _, s, e in found)]
    for token, is_random in zip(rest, random_tokens([m[0] for m in rest], discovery_rate), strict=True):
        if is_random:
            found.append(("random", *token.span()))
    return sp.in_order(found, KINDS)


def find_secrets(docs: DataFrame, text: str = "text", output: str = "secrets",
                 discovery_rate: float = 0.05) -> DataFrame:
    """Adds the array column ``output`` with the (kind, start, end) of all secrets."""
    @F.arrow_udf(sp.SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return sp.spans_array([secret_spans(t.as_py() or "", discovery_rate) for t in texts])

    return docs.withColumn(output, find(F.col(text)))


def query_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each known form it holds, and where all are."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    return found.select(
        "doc_id", *(sp.count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS),
        sp.fingerprint(sp.of_kinds(spans, BASE_KINDS)).alias("base_sha256"),
        sp.joined(spans).alias("spans"))
