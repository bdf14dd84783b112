"""Column expressions on hand-picked odd values."""

from __future__ import annotations

from gleaner.functions.listing import age_minutes, is_bumped, normalize_status, parse_price
from gleaner.functions.text import collapse_ws, is_blank, normalize_title, strip


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr("v")).collect()]


def test_prices(spark):
    got = _one(spark, parse_price, ["1,250,000원", "5만원", "1.5만원", "나눔", "가격협의", "", None,
                                    "99999999999999999999원"])
    assert got == [1250000, 5, 1, None, None, None, None, None]


def test_status(spark):
    got = _one(spark, normalize_status, [" 예약중 ", "거래완료", "판매완료", "광고", None])
    assert got == ["예약중", "거래완료", "판매중", "판매중", "판매중"]


def test_ages(spark):
    got = _one(spark, age_minutes, ["3시간 전", "끌올　3 시간 전", " 2주 전 ", "방금 전", "", None,
                                    "끌올 57일 전"])
    assert got == [180, 180, 20160, None, None, None, 57 * 1440]
    assert _one(spark, is_bumped, ["끌올 1분 전", " 끌올 1분 전", "1분 전", None]) == [
        True, True, False, False]


def test_white_space(spark):
    assert _one(spark, strip, ["　a b\t", "​", None]) == ["a b", "​", None]
    assert _one(spark, is_blank, ["　 \t", "​", None, ""]) == [True, False, True, True]
    assert _one(spark, collapse_ws, ["a  　 b"]) == ["a b"]
    assert _one(spark, normalize_title, ["RTX  8기가 5만원", "1.5만원", None]) == [
        "rtx 8gb 50000", "1.50000", None]
    once = _one(spark, normalize_title, ["  갤럭시\tS24  256기가 "])
    assert _one(spark, normalize_title, once) == once


def test_provenance_stamp_is_utc_in_any_session_zone(spark):
    import datetime as dt

    from gleaner.operators.cards import stamp_provenance
    cards = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "list_id long, pos int")
    lists = spark.createDataFrame([(1, "https://market.example/kr/buy-sell/?search=a")],
                                  "list_id long, list_url string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        rows = stamp_provenance(cards, lists).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    stamps = {r.scraped_at_utc for r in rows}
    assert len(stamps) == 1
    stamp = dt.datetime.fromisoformat(stamps.pop())
    assert stamp.utcoffset() == dt.timedelta(0)
    assert abs(dt.datetime.now(dt.timezone.utc) - stamp) < dt.timedelta(minutes=5)
    assert {r.list_id: r.source_list_url for r in rows}[2] == ""
