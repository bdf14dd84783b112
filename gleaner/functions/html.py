"""A small HTML tree builder and the page readers that run inside Spark tasks.

Captured pages are parsed once per row inside Arrow-batched pandas UDFs (see
``gleaner.operators.pages`` and ``gleaner.operators.extract``); everything
after parsing -- URL resolution, filtering, deduplication, counting -- is done
by Spark expressions. The builder follows the HTML5 rules that matter for
these pages: void elements, ``<p>`` closed by block elements, ``<li>``/``<dd>``/
``<dt>`` closing their open sibling, a new ``<a>`` closing an open one,
comments kept out of text, and end tags without an open element ignored. It does not
repair tables or rebuild formatting elements across blocks.
"""

from __future__ import annotations

from gleaner.functions.markup import tokens

VOID = frozenset("area base br col embed hr img input link meta param source track wbr "
                 "keygen".split())
CLOSES_P = frozenset("address article aside blockquote center details dialog dir div dl "
                     "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
                     "hgroup hr main menu nav ol p pre section summary table ul li dd dt "
                     "listing plaintext xmp".split())
HIDDEN = frozenset(("script", "style", "noscript"))
SCOPE_STOP = frozenset(("ul", "ol", "dl", "table", "html", "#document"))


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "text")

    def __init__(self, tag, attrs=None, parent=None, text=None):
        self.tag = tag
        self.attrs = attrs or {}
        self.children = []
        self.parent = parent
        self.text = text

    def elements(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if node.tag not in ("#text", "#comment"):
                yield node
                stack.extend(reversed(node.children))

    def child_elements(self, tag=None):
        return [c for c in self.children
                if c.tag not in ("#text", "#comment") and (tag is None or c.tag == tag)]

    def text_content(self) -> str:
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if node.tag == "#text":
                parts.append(node.text)
            elif node.tag != "#comment":
                stack.extend(reversed(node.children))
        return "".join(parts)

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def attr_contains(self, attr: str, part: str) -> bool:
        value = self.attrs.get(attr)
        return value is not None and part in value

    def closest(self, tag: str):
        node = self.parent
        while node is not None and node.tag != tag:
            node = node.parent
        return node


class _Builder:
    """Builds the tree from a page's tags, comments and texts."""

    def __init__(self):
        self.root = Node("#document")
        self.stack = [self.root]

    def _pop_to(self, tag: str, stop=frozenset()) -> bool:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return True
            if t in stop:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._pop_to("p", SCOPE_STOP | {"button"})
        if tag == "li":
            self._pop_to("li", SCOPE_STOP)
        elif tag in ("dd", "dt"):
            self._pop_to("dd", SCOPE_STOP) or self._pop_to("dt", SCOPE_STOP)
        elif tag == "a":
            self._pop_to("a")
        elif tag == "option":
            self._pop_to("option", SCOPE_STOP)
        parent = self.stack[-1]
        node = Node(tag, attrs, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self._pop_to(tag)

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and parent.children[-1].tag == "#text":
            parent.children[-1].text += data
        else:
            parent.children.append(Node("#text", parent=parent, text=data))

    def handle_comment(self):
        self.stack[-1].children.append(Node("#comment", parent=self.stack[-1]))


def parse(html: str | None) -> Node | None:
    """The tree of a page; None for NULL. Every text has one, however broken."""
    if html is None:
        return None
    builder = _Builder()
    for kind, value, attributes in tokens(html):
        if kind == "start":
            builder.handle_starttag(value, attributes)
        elif kind == "end":
            builder.handle_endtag(value)
        elif kind == "text":
            builder.handle_data(value)
        else:
            builder.handle_comment()
    return builder.root


def _visible_nodes(root: Node):
    """Text nodes and elements outside script, style and noscript, in order."""
    stack = list(reversed(root.children))
    while stack:
        node = stack.pop()
        if node.tag == "#comment" or node.tag in HIDDEN:
            continue
        yield node
        if node.tag != "#text":
            stack.extend(reversed(node.children))


# --- generic web pages -------------------------------------------------------

def read_page(html: str | None) -> dict:
    """title (NULL without a title element), visible text (one trimmed text
    node per line) and the raw href of every link, in document order."""
    root = parse(html)
    if root is None:
        return {"title": None, "text": None, "hrefs": None}
    title = next((n for n in root.elements() if n.tag == "title"), None)
    texts, hrefs = [], []
    for node in _visible_nodes(root):
        if node.tag == "#text":
            t = node.text.strip()
            if t:
                texts.append(t)
        elif node.tag == "a" and "href" in node.attrs:
            hrefs.append(node.attrs["href"])
    return {"title": title.text_content().strip() if title is not None else None,
            "text": "\n".join(texts), "hrefs": hrefs}


# --- marketplace list pages --------------------------------------------------

CARD_FIELDS = ("well_formed", "href", "badge", "title", "price", "location", "time", "category")


def _first(node: Node | None, pred) -> Node | None:
    if node is None:
        return None
    return next((n for n in node.elements() if pred(n)), None)


def _text(node: Node | None) -> str:
    return node.text_content().strip() if node is not None else ""


def read_cards(html: str | None) -> list[dict]:
    """One dict per search-result anchor (``a[data-gtm=search_article]``), in
    document order. ``well_formed``: the anchor's first child div has two
    child divs (thumbnail, text) and the text div two (info, meta). Parts that
    are absent give ''."""
    root = parse(html)
    if root is None:
        return []
    out = []
    for a in root.elements():
        if a.tag != "a" or a.attrs.get("data-gtm") != "search_article":
            continue
        wrapper = next(iter(a.child_elements("div")), None)
        blocks = wrapper.child_elements("div") if wrapper is not None else []
        thumb = blocks[0] if blocks else None
        text_divs = blocks[1].child_elements("div") if len(blocks) > 1 else []
        info = text_divs[0] if text_divs else None
        meta = text_divs[1] if len(text_divs) > 1 else None
        spans = [n for n in info.elements() if n.tag == "span"] if info is not None else []
        loc = _first(meta, lambda n: n.tag == "span" and _has_ancestor(n, "span", meta))
        cat = _first(a, lambda n: n.tag == "a" and n.attr_contains("href", "category_id"))
        out.append({
            "well_formed": len(blocks) >= 2 and len(text_divs) >= 2,
            "href": a.attrs.get("href"),
            "badge": _text(_first(thumb, lambda n: n.tag == "span")),
            "title": _text(spans[0]) if spans else "",
            "price": _text(spans[1]) if len(spans) > 1 else "",
            "location": _text(loc),
            "time": _text(_first(meta, lambda n: n.tag == "time")),
            "category": _text(cat),
        })
    return out


def _has_ancestor(node: Node, tag: str, stop: Node) -> bool:
    p = node.parent
    while p is not None and p is not stop:
        if p.tag == tag:
            return True
        p = p.parent
    return False


def read_cards_by_path(html: str | None, anchors: tuple, fields: dict, retry: dict,
                       retry_base: tuple) -> list[dict]:
    """Cards addressed by caller-supplied paths.

    A path is a tuple of steps ``(axis, tag, index)``: axis ``"child"`` or
    ``"desc"`` (any depth), ``index`` the 1-based position among same-tag
    siblings or None for all, as in XPath ``div[2]`` / ``.//time``. ``anchors``
    starts at the element with id ``main-content``; field paths start at an
    anchor, and the first match gives the trimmed text ('' when absent). When
    title, price and neighbourhood are all empty the ``retry`` paths are tried
    under the ``retry_base`` element of the anchor, the time only if it is
    empty too. ``href`` is the raw attribute (None when absent)."""
    root = parse(html)
    if root is None:
        return []
    main = _first(root, lambda n: n.attrs.get("id") == "main-content")
    if main is None:
        return []
    out = []
    for anchor in follow(main, anchors):
        row = {k: _text(next(iter(follow(anchor, p)), None)) for k, p in fields.items()}
        if not (row.get("title") or row.get("price") or row.get("neighborhood")):
            base = next(iter(follow(anchor, retry_base)), None)
            for k, p in retry.items():
                if k == "time_text" and row.get(k):
                    continue
                row[k] = _text(next(iter(follow(base, p)), None)) if base is not None else ""
        row["href"] = anchor.attrs.get("href")
        out.append(row)
    return out


def _nth_ok(node: Node, index) -> bool:
    if index is None:
        return True
    same = node.parent.child_elements(node.tag) if node.parent is not None else [node]
    return 0 < index <= len(same) and same[index - 1] is node


def follow(node: Node, path: tuple) -> list[Node]:
    """Elements reached from ``node`` by ``path`` (see ``read_cards_by_path``),
    in document order."""
    current = [node]
    for axis, tag, index in path:
        nxt, seen = [], set()
        for n in current:
            pool = n.child_elements() if axis == "child" else list(n.elements())
            for m in pool:
                if (tag is None or m.tag == tag) and _nth_ok(m, index) and id(m) not in seen:
                    seen.add(id(m))
                    nxt.append(m)
        current = nxt
    return current


# --- marketplace item pages --------------------------------------------------

DETAIL_FIELDS = ("title", "description", "image_count", "seller_nickname", "location",
                 "category", "chat_count", "interest_count", "view_count",
                 "manner_temperature")


def _chain(root: Node, preds) -> list[Node]:
    """Elements matching a descendant-combinator chain of predicates, in order."""
    last = preds[-1]
    out = []
    for node in root.elements():
        if not last(node):
            continue
        i = len(preds) - 2
        p = node.parent
        while i >= 0 and p is not None:
            if preds[i](p):
                i -= 1
            p = p.parent
        if i < 0:
            out.append(node)
    return out


def _tag(t):
    return lambda n: n.tag == t


def _tag_cls(t, c):
    return lambda n: n.tag == t and n.has_class(c)


def _main(n):
    return n.attrs.get("id") == "main-content"


def _second_section(n):
    if n.tag != "section" or n.parent is None:
        return False
    sections = n.parent.child_elements("section")
    return len(sections) > 1 and sections[1] is n


# What the reader returns for each detail field: the field's own text, or the
# texts among which Spark expressions choose (see gleaner.functions.details).
RAW_PARTS = {
    "description": ("body_text", "other_texts", "article_text"),
    "chat_count": ("statistics",),
    "interest_count": ("statistics",),
    "view_count": ("statistics",),
    "seller_nickname": ("user_links",),
}
LIST_PARTS = frozenset(("other_texts", "statistics", "user_links"))


def raw_parts(fields) -> list[str]:
    """The distinct parts that the detail ``fields`` need, in order."""
    return list(dict.fromkeys(part for f in fields for part in RAW_PARTS.get(f, (f,))))


def read_detail(html: str | None, parts) -> dict:
    """The ``parts`` of an item page ('' or an empty list when absent, None for
    a NULL page); only the requested parts are looked for."""
    root = parse(html)
    if root is None:
        return dict.fromkeys(parts)
    want = set(parts)
    out = {part: [] if part in LIST_PARTS else "" for part in parts}
    if "title" in want:
        title = (_chain(root, [_main, _tag("article"), _tag_cls("div", "_4y5lbr4"), _tag("h1")])
                 or _chain(root, [_main, _tag("article"), _tag("h1")])
                 or _chain(root, [_tag("article"), _tag("h1")]))
        if title:
            out["title"] = _text(title[0])
    if want & set(RAW_PARTS["description"]):
        out.update(_description_texts(root))
    if "category" in want:
        h2 = (_chain(root, [_main, _tag("article"), _second_section, _tag("div"),
                            _tag_cls("h2", "_4y5lbr9")])
              or _chain(root, [_main, _tag("article"), _second_section, _tag("div"), _tag("h2")]))
        if h2:
            link = (_first(h2[0], lambda n: n.tag == "a" and n.attr_contains("href", "category_id"))
                    or _first(h2[0], _tag("a")))
            out["category"] = _text(link)
    if "statistics" in want:
        out["statistics"] = _statistics(root)
    if "manner_temperature" in want:
        temp = (next((n for n in root.elements() if n.tag == "span" and n.has_class("yzp7msi")),
                     None)
                or next(iter(_chain(root, [_main, _tag("article"),
                                           lambda n: n.attr_contains("class", "yzp7ms"),
                                           _tag("span")])), None))
        if temp is not None and "°" in temp.text_content():
            out["manner_temperature"] = _text(temp)
    if want & {"user_links", "location"}:
        out.update({k: v for k, v in _seller_block(root).items() if k in want})
    if "image_count" in want:
        images = set()
        for preds in ([_tag("article"), _tag("img")],
                      [lambda n: n.attr_contains("class", "image"), _tag("img")],
                      [_tag("main"), _tag("img")]):
            images.update(id(n) for n in _chain(root, preds))
        out["image_count"] = str(len(images)) if images else ""
    return out


def _description_texts(root: Node) -> dict:
    """The body paragraph, the first match of each other place a description can
    stand in, and the first article, as they are."""
    body = next((n for n in root.elements() if n.tag == "p" and n.has_class("_4y5lbrd")), None)
    article = next((n for n in root.elements() if n.tag == "article"), None)
    others = []
    for preds in ([_tag("article"), _tag("section"), _tag("p")],
                  [_tag("article"), lambda n: n.attr_contains("class", "content")],
                  [_tag("main"), _tag("section"), _tag("p")],
                  [_tag("article"), _tag("p")]):
        others += [n.text_content() for n in _chain(root, preds)[:1]]
    return {"body_text": body.text_content() if body is not None else "",
            "other_texts": others,
            "article_text": article.text_content() if article is not None else ""}


def _statistics(root: Node) -> list[str]:
    section = _chain(root, [_main, _tag("article"), _second_section])
    return [n.text_content() for n in (section[0].elements() if section else ())
            if n.tag == "span" and n.has_class("_1pwsqmme")]


def _seller_block(root: Node) -> dict:
    """Texts of the user links, and the location, around the profile link."""
    profile = next((n for n in root.elements()
                    if n.tag == "a" and n.attr_contains("aria-label", "프로필")), None)
    box = profile.closest("div") if profile is not None else None
    if box is None:
        return {"user_links": [], "location": ""}
    return {"user_links": [a.text_content() for a in box.elements()
                           if a.tag == "a" and a.attr_contains("href", "/kr/users/")],
            "location": _text(_first(box, lambda n: n.tag == "a" and n.attr_contains("href", "in=")))}
