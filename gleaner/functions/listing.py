"""Listing field expressions: prices, sale status and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.text import WS, _col, empty_if_null, strip_or_empty

# Marketplace origin that relative item links are resolved against.
MARKET_ORIGIN = "https://market.example"
# Search page that search requests are appended to.
SEARCH_BASE = "https://market.example/kr/buy-sell/"

# Sale status badges: on sale (default), reserved, sold and sold-out.
ON_SALE = "판매중"
RESERVED = "예약중"
SOLD = "거래완료"
SOLD_OUT = "판매완료"
# The full and slim listing jobs know two badges; the sold job knows three.
BADGES_FULL = (RESERVED, SOLD)
BADGES_SOLD = (RESERVED, SOLD, SOLD_OUT)
SOLD_STATUSES = (SOLD, SOLD_OUT)

# Categories kept by default: digital devices, men's fashion/accessories,
# tickets/vouchers, e-coupons.
DEFAULT_CATEGORIES = ("디지털기기", "남성패션/잡화", "티켓/교환권", "e쿠폰")

# Minimum price of the sold-listing job, in won.
SOLD_MIN_PRICE = 35000

# Prefix of the description of an item whose detail could not be read
# ("lookup failed").
FAILED_PREFIX = "[조회실패: "


def parse_price(c: Column | str) -> Column:
    """Displayed price -> whole won: drop ',' and '원', take the first ASCII digit
    run as a long. Units are not understood ('5만원' -> 5, '1.5만원' -> 1);
    no digits, NULL or a run too long for a long gives NULL."""
    cleaned = F.translate(_col(c), ",원", "")
    digits = F.regexp_extract(cleaned, "[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("long"))


def normalize_status(badge: Column | str, known: tuple[str, ...] = BADGES_FULL) -> Column:
    """Sale status from a raw badge: the trimmed badge when it is one of
    ``known``, else on sale (NULL and unknown badges included)."""
    b = strip_or_empty(badge)
    return F.when(b.isin(*known), b).otherwise(F.lit(ON_SALE))


def category_allowed(c: Column | str, allowed=DEFAULT_CATEGORIES) -> Column:
    """Exact membership; NULL and '' fail."""
    return F.coalesce(_col(c).isin(*allowed), F.lit(False))


def category_allowed_or_blank(c: Column | str, allowed=DEFAULT_CATEGORIES) -> Column:
    """Prefilter rule: allowed, or NULL / ''. A padded category is neither."""
    return category_allowed(c, allowed) | (empty_if_null(c) == "")


def price_band(price_won: Column | str) -> Column:
    """Won price band of a parsed price; 'unpriced' for NULL."""
    p = _col(price_won)
    return (F.when(p.isNull(), "unpriced")
            .when(p < 10000, "<10k")
            .when(p < 50000, "10k-50k")
            .when(p < 100000, "50k-100k")
            .when(p < 500000, "100k-500k")
            .when(p < 1000000, "500k-1m")
            .otherwise("1m+"))


# Prefix of a bumped (re-promoted) listing's time text.
BUMPED = "끌올"
# Relative-time units of the time text, in minutes: minute, hour, day, week,
# month (two spellings).
AGE_UNITS = (("분", 1), ("시간", 60), ("일", 1440), ("주", 10080), ("달", 43200), ("개월", 43200))
_AGE = (rf"^(?:{BUMPED}{WS}*)?([0-9]+){WS}*({'|'.join(u for u, _ in AGE_UNITS)}){WS}*전$")


def is_bumped(time_text: Column | str) -> Column:
    """The trimmed time text starts with the bump marker."""
    return strip_or_empty(time_text).startswith(BUMPED)


def age_minutes(time_text: Column | str) -> Column:
    """Age in minutes from a relative time text such as '3시간 전' or
    '끌올 2일 전'; NULL when the text has no such form."""
    t = strip_or_empty(time_text)
    n = F.regexp_extract(t, _AGE, 1)
    unit = F.regexp_extract(t, _AGE, 2)
    factor = None
    for name, minutes in AGE_UNITS:
        factor = (F.when(unit == name, F.lit(minutes)) if factor is None
                  else factor.when(unit == name, F.lit(minutes)))
    return F.when(n != "", n.try_cast("long") * factor)
