"""Pages with unusual markup, against the results that the HTML5 rules give."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleaner.functions.html import read_cards, read_page


@pytest.mark.parametrize(("html", "title", "text", "hrefs"), [
    ("<p>one</p><![foo[ x ]]><p>two</p><a href='/x'>l</a>", None, "one\ntwo\nl", ["/x"]),
    ("<a href='/q?a=1&copy=2'>l</a>", None, "l", ["/q?a=1&copy=2"]),
    ("<a href='/q?a=1&noti=2&amp;b&#65;&copy;&copy'>l</a>", None, "l", ["/q?a=1&noti=2&bA©©"]),
    ("<title>a <b>x</b></title>", "a <b>x</b>", "a <b>x</b>", []),
    ("<textarea><a href=/no>t</a></textarea>", None, "<a href=/no>t</a>", []),
    ("a\r\nb\rc", None, "a\nb\nc", []),
    ("x<!-- c --!>y", None, "x\ny", []),
    ("x<!-->y<!--->z<!-- open", None, "x\ny\nz", []),
    ("<script>if (a</b) '<a href=1>'</script >t", None, "t", []),
    ("a < b <3 </> </ x> <?php ?>c", None, "a < b <3\nc", []),
    ("<a title='>' href = /x/ >l</a><a href='/open>z</a>", None, "l", ["/x/"]),
    ("<A HREF=1 href=2>l", None, "l", ["1"]),
    ("&notit; &amp &#x41;", None, "¬it; & A", []),
    ("", None, "", []),
])
def test_unusual_markup(html, title, text, hrefs):
    page = read_page(html)
    assert (page["title"], page["text"], page["hrefs"]) == (title, text, hrefs)


def test_cards_on_both_sides_of_a_marked_section():
    card = "<a data-gtm='search_article' href='/a'><div><div></div><div><div></div><div></div></div></div></a>"
    assert len(read_cards(f"{card}<![foo[ x ]]>{card}")) == 2


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "</", "<!--", "-->", "<a", " href=", "'", '"', "=", "&", "amp;", "/", "x", " ", "\n",
                                 "<title>", "</title>", "<script>", "<![", "]]>", "<p>", "é"]), max_size=25))
def test_every_text_is_read_to_its_end(parts):
    read_page("".join(parts))
    assert read_page("".join(parts) + "x'\"></title></script>--><b>end</b>")["text"].endswith("end")
