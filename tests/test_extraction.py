"""Extraction from captured pages, checked on small hand-built pages.

The pages below are made up for the tests: invented marketplace markup with
the class names the readers look for, plus the odd cases captures hold
(cards without href, malformed blocks, markup inside scripts, entities,
unclosed tags)."""

from __future__ import annotations

CARD = """
<a data-gtm="search_article" href="/kr/buy-sell/item-{n}/">
  <div>
    <div><span> {badge} </span><img src="x.jpg"></div>
    <div>
      <div><span>{title}</span><span>{price}</span></div>
      <div><span><span>{location}</span></span><time>{time}</time></div>
    </div>
  </div>
  <a href="/kr/buy-sell/?category_id=1">디지털기기</a>
</a>"""

LIST_PAGE = (
    "<html><body><script>var s = '<a data-gtm=\"search_article\" href=\"/fake\">x</a>';</script>"
    + CARD.format(n=1, badge="예약중", title="아이폰 &amp; 케이스", price="1,250,000원",
                  location="역삼동", time="끌올 3시간 전")
    + '<a data-gtm="search_article"><div><div><span></span></div>'
      '<div><div><span>링크 없음</span><span>나눔</span></div><div><span><span>동네</span></span>'
      '</div></div></div></a>'
    + '<a data-gtm="search_article" href="/kr/buy-sell/item-3/"><div><div></div></div></a>'
    + "</body></html>")


DETAIL_PAGE = """<html><body><div id="main-content"><article>
<section><div class="_4y5lbr4"><h1> 맥북 프로 14 </h1></div></section>
<section class="x"><div><h2 class="_4y5lbr9"><a href="/kr/?in=1">역삼</a>
<a href="/kr/buy-sell/?category_id=1">디지털기기</a></h2></div>
<span class="_1pwsqmme">채팅 3</span><span class="_1pwsqmme">관심 12</span>
<span class="_1pwsqmme">조회 1.2만</span><span class="_1pwsqmme">채팅 4</span></section>
<section><p>짧은 글</p><p>두 번째</p></section>
<div class="profile"><a aria-label="판매자 프로필" href="/kr/users/1">프로필 사진</a>
<a href="/kr/users/1">nick🙂</a><a href="/kr/buy-sell/?in=역삼동-1">역삼동</a></div>
<span class="yzp7msi">37.5°C</span>
<img src="a.jpg"><img src="b.jpg">
<p class="_4y5lbrd">   </p>
</article></div></body></html>"""


WEB_PAGE = """<!doctype html><html><head><title>  Caf&eacute; &amp; more  </title>
<style>p { color: red }</style><script>var x = "<a href='/in-script'>no</a></p>";</script>
</head><body><!-- <a href="/in-comment">no</a> -->
<nav><a href="/a">A</a> <a href=" ../b ">B</a></nav>
<p>first <b>bold</p><noscript><a href="/noscript">no</a></noscript>
<a href="//h.example/c">C</a><a href="?q=1">Q</a><a href="#top">top</a>
<a href="https://other.example/x">off</a><a href="mailto:a@b">m</a><a href="MAILTO:a@b">M</a>
<a href="tel:1">t</a><a href="javascript:void(0)">j</a><a href="JavaScript:x">J</a>
<a href="   ">blank</a><a href="/a">A again</a><a href="d#frag">D</a><a href="/한글">K</a>
<a>no href</a></body></html>"""


def test_taxonomy_from_a_model_callable(spark):
    from gleaner.operators.taxonomy import ask_model, batch_titles, classify_taxonomy_with

    calls = []

    def model(prompt: str):
        # A made-up stand-in model: fails the first call of each prompt, then
        # answers one JSON line per numbered title.
        calls.append(prompt)
        if calls.count(prompt) == 1:
            return None
        lines = prompt.split("\n")
        return "\n".join('{"brand": "B%d", "category_large": " L ", "category_mid": "L", '
                         '"category_small": null}' % i for i, _ in enumerate(lines))

    titles = spark.createDataFrame(
        [(0, "아이폰"), (1, "갤럭시"), (2, None), (5, " "), (6, ""), (7, "나이키")],
        "vec_id long, title string")
    answers = ask_model(batch_titles(titles), model).collect()
    assert sorted((r.batch_id, r.attempt, r.response is None) for r in answers) == [
        (0, 1, True), (0, 2, False), (1, 1, True), (1, 2, False)]
    out = {r.vec_id: r for r in classify_taxonomy_with(titles, model).collect()}
    assert out[0].brand == "B0" and out[1].brand == "B1" and out[2].brand == "B2"
    assert out[0].category_path == "B0 > L"
    assert out[7].brand == "B2" and out[5].brand == "B0"
