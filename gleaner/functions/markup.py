"""Splits an HTML page into tags, comments and text, by the HTML5 rules.

The rules leave no text without a reading, so every page is read to its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5

# Elements whose content is text up to their end tag: with and without character references.
TEXT_ONLY = frozenset(("title", "textarea"))
RAW = frozenset(("script", "style", "xmp", "iframe", "noembed", "noframes"))

_MARKUP = re.compile(r"<(?=[A-Za-z/!?])")
_NAME = re.compile(r"[^\t\n\f />]*")
_ATTRIBUTE = re.compile(
    r"""[\t\n\f /]*(?:(?P<end>>)|(?P<name>=?[^\t\n\f />=]*)"""
    r"""(?:[\t\n\f ]*=[\t\n\f ]*(?:"(?P<double>[^"]*)"|'(?P<single>[^']*)'|(?!["'])(?P<bare>[^\t\n\f >]*)))?)""")
_COMMENT_END = re.compile(r"--!?>")
_OPEN_QUOTE = re.compile(r"""[\t\n\f ]*=[\t\n\f ]*["']""")
_REFERENCE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)(=?)")

# ("start", name, attributes), ("end", name, None), ("text", text, None) or ("comment", "", None)
Token = tuple[str, str, dict | None]


def attribute_text(value: str) -> str:
    """An attribute's value with its character references decoded. A name without
    semicolon that goes on with a letter, digit or ``=`` is part of a URL's query."""
    def decoded(match: re.Match) -> str:
        name, equals = match.groups()
        known = name[0] == "#" or name in html5 and (name[-1] == ";" or not equals)
        return unescape("&" + name) + equals if known else match[0]

    return _REFERENCE.sub(decoded, value) if "&" in value else value


def tokens(html: str) -> Iterator[Token]:
    """The tags, comments and texts of a page in order."""
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        start = found.start() if found else len(html)
        if start > at:
            yield "text", unescape(html[at:start]), None
        if not found:
            return
        following = html[start + 1]
        closing = following == "/"
        if following in "!?" or closing and not html[start + 2:start + 3].isalpha():
            at = _comment_end(html, start)
            if not html.startswith("</>", start):
                yield "comment", "", None
            continue
        name = _NAME.match(html, start + 1 + closing)
        attributes, at = _attributes(html, name.end())
        if at < 0:  # the page ends within the tag
            return
        tag = name[0].lower()
        yield ("end", tag, None) if closing else ("start", tag, attributes)
        if not closing and tag in TEXT_ONLY | RAW:
            close = re.compile(rf"</{tag}(?=[\t\n\f />])", re.I).search(html, at)
            inside = html[at:close.start() if close else len(html)]
            if tag == "textarea":
                inside = inside.removeprefix("\n")
            if inside:
                yield "text", inside if tag in RAW else unescape(inside), None
            at = close.start() if close else len(html)


def _comment_end(html: str, start: int) -> int:
    """Where the comment, declaration or other markup without element at ``start`` ends."""
    if html.startswith("<!--", start):
        for short in (">", "->"):
            if html.startswith(short, start + 4):
                return start + 4 + len(short)
        end = _COMMENT_END.search(html, start + 4)
        return end.end() if end else len(html)
    return html.find(">", start) + 1 or len(html)


def _attributes(html: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes from ``at``, of which the first of a name counts, and the end of
    the tag, or -1 if the page ends before."""
    values: dict[str, str] = {}
    while at < len(html):
        match = _ATTRIBUTE.match(html, at)
        if match["end"]:
            return values, match.end()
        value = next((v for v in (match["double"], match["single"], match["bare"]) if v is not None), None)
        if match.end() == at or value is None and _OPEN_QUOTE.match(html, match.end()):
            return values, -1
        if match["name"]:
            values.setdefault(match["name"].lower(), attribute_text(value or ""))
        at = match.end()
    return values, -1
