"""Rules that choose the fields of an item page among the texts read from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.text import _col, empty_if_null, strip, utf16_length

# First word of the statistic that holds each count.
STATISTIC_WORDS = {"chat_count": "채팅", "interest_count": "관심", "view_count": "조회"}
PROFILE_WORD = "프로필"
NICKNAME_UNITS = 50
ENOUGH_TEXT = 10
ENOUGH_ARTICLE = 20


def clean(text: Column | str) -> Column:
    """Trimmed text with each run of newlines replaced by one space."""
    return F.regexp_replace(strip(text), "\n+", " ")


def parse_engagement(statistics: Column | str, word: str) -> Column:
    """Digits of the last statistic that starts with ``word``; '' without one.
    Abbreviations are not understood: a text of 1.2 ten-thousands gives '12'."""
    found = F.filter(F.transform(_col(statistics), strip), lambda t: F.startswith(t, F.lit(word)))
    return F.regexp_replace(empty_if_null(F.try_element_at(found, F.lit(-1))), "[^0-9]", "")


def pick_description(body: Column | str, others: Column | str, article: Column | str) -> Column:
    """The body paragraph; without text in it the first of the ``others`` longer
    than 10 characters, or else their last; without text in that either the whole
    article if it is longer than 20 characters. '' when nothing is left."""
    texts = F.transform(_col(others), clean)
    long_enough = F.filter(texts, lambda t: F.length(t) > ENOUGH_TEXT)
    other = F.coalesce(F.try_element_at(long_enough, F.lit(1)),
                       F.try_element_at(texts, F.lit(-1)), F.lit(""))
    whole = clean(article)
    return (F.when(clean(body) != "", clean(body)).when(other != "", other)
            .when(F.length(whole) > ENOUGH_ARTICLE, whole).otherwise(""))


def pick_seller(user_links: Column | str) -> Column:
    """The first user link of 1 to 49 UTF-16 units that does not speak of a
    profile; '' without one."""
    names = F.filter(F.transform(_col(user_links), strip), lambda t: (
        (t != "") & (utf16_length(t) < NICKNAME_UNITS) & ~F.contains(t, F.lit(PROFILE_WORD))))
    return empty_if_null(F.try_element_at(names, F.lit(1)))


def detail_field(name: str, parts: str) -> Column:
    """The detail field ``name`` from the struct column ``parts`` of page texts."""
    if name in STATISTIC_WORDS:
        return parse_engagement(f"{parts}.statistics", STATISTIC_WORDS[name])
    if name == "description":
        return pick_description(f"{parts}.body_text", f"{parts}.other_texts",
                                f"{parts}.article_text")
    if name == "seller_nickname":
        return pick_seller(f"{parts}.user_links")
    return F.col(f"{parts}.{name}")
