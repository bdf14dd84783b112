"""Finds and masks personal data by anchor expansion.

An Aho-Corasick automaton runs over each whole text and stops only at anchors:
at-signs, plus signs, digits, URL schemes and words that announce an
identifier. At each anchor a local parser expands to the exact boundaries of an
e-mail address, IP address, card number, phone number, URL login, IBAN or
account number, and validates it. Texts are handled where they are read, one at
a time, so nothing is shuffled and memory follows the longest text.

Results for odd rows: a NULL or empty text has no spans; repeated rows each get
their own; an input column named like the output column is replaced.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import spans as sp
from gleaner.llm.caching import Cached
from gleaner.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account")

# Words that announce an account or identity number, in English, German, French and Spanish.
CUES = ("iban", "account", "acct", "passport", "ssn", "konto", "kontonummer", "reisepass",
        "compte", "passeport", "cuenta", "pasaporte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
_AFTER_CUE = re.compile(r"(?i:[ ]?(?:no|nr|number|num)\b\.?)?[ ]?[:#=]?[ ]?([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ACCOUNT = re.compile(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,}")


@Cached
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text, action in [("@", "email"), ("+", "phone"), ("://", "login"), *((d, "digits") for d in "0123456789")]:
        automaton.add_word(text, action)
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(form, "account")
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def valid_iban(text: str) -> bool:
    """The remainder check of international bank account numbers."""
    rest = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in rest[4:] + rest[:4])) % 97 == 1


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in one text, in order.

    Spans of one kind never overlap; an expansion that fails its validation is
    dropped and the search goes on behind it."""
    found: list[tuple[str, int, int]] = []
    email_end = card_end = ip_end = account_end = 0
    for last, action in _anchors().iter(text):
        if action == "digits":
            if last >= card_end:
                card_end = _CARD.match(text, last).end()
                digits = text[last:card_end].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", last, card_end))
            if last >= ip_end:
                ip_end = _DOTTED.match(text, last).end()
                found += _ip_spans(text[last:ip_end], last)
        elif action == "email":
            domain = _DOMAIN.match(text, last + 1)
            start = last
            while domain and start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < last:
                email_end = domain.end()
                found.append(("email", start, email_end))
        elif action == "phone":
            if (phone := _PHONE.match(text, last)) and 9 <= sum("0" <= c <= "9" for c in phone[0]) <= 15:
                found.append(("phone", last, phone.end()))
        elif action == "login":
            if login := _LOGIN.match(text, last + 1):
                found.append(("login", *login.span()))
        elif last >= account_end and (after := _AFTER_CUE.match(text, last + 1)):
            start = after.start(1)
            if (iban := _IBAN.match(text, start)) and (end := _iban_end(text, iban)):
                found.append(("iban", start, end))
                account_end = end
            elif account := _ACCOUNT.match(text, start):
                found.append(("account", *account.span()))
                account_end = account.end()
    return sp.in_order(found, KINDS)


def _ip_spans(chain: str, at: int) -> list[tuple[str, int, int]]:
    """Each four parts of a chain of dotted numbers, if all are at most 255."""
    parts, out = chain.split("."), []
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        width = sum(map(len, four)) + 3
        # Leading zeros don't count, and a number of many digits isn't converted.
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in four):
            out.append(("ip", at, at + width))
        at += width + 1
    return out


def _iban_end(text: str, match: re.Match) -> int | None:
    """The longest valid IBAN at the start of a match; words may follow it."""
    for end in range(match.end(), match.start() + 14, -1):
        if text[end - 1] != " " and valid_iban(text[match.start():end]):
            return end
    return None


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "personal_data") -> DataFrame:
    """Adds the array column ``output`` with the (kind, start, end) of all personal data."""
    @F.arrow_udf(sp.SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return sp.spans_array([personal_spans(t.as_py() or "") for t in texts])

    return docs.withColumn(output, find(F.col(text)))


def masked(text: str | None) -> str | None:
    """The text with each place of personal data replaced by its kind, like ``<EMAIL>``.

    Overlapping spans are masked as one, under the kind of the first."""
    if not text:
        return text
    out, done = [], 0
    for kind, start, end in personal_spans(text):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces personal data in the column ``text``; NULL stays NULL."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text, mask(F.col(text)))


def query_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data of each basic kind it holds, and where."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    return found.select(
        "doc_id", *(sp.count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS),
        sp.fingerprint(sp.of_kinds(spans, BASE_KINDS)).alias("base_sha256"),
        sp.joined(spans).alias("spans"))
