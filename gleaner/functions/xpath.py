"""Paths to elements of a parsed page, in the part of XPath that page layouts need.

A path is a row of steps, ``/`` to children or ``//`` to any depth, each a tag name or ``*`` with
conditions: ``[2]``, ``[@name]``, ``[@name='value']`` or ``[contains(@name, 'part')]``. A position counts what
the conditions before it leave among the children of one element. A path that starts with a slash begins at the
page, any other at the given element.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from gleaner.functions.html import Node

_STEP = re.compile(r"(//?)([\w-]+|\*)")
_VALUE = r"""(?:'(?P<{0}1>[^']*)'|"(?P<{0}2>[^"]*)")"""
_CONDITION = re.compile(r"\[\s*(?:(?P<place>[0-9]+)|@(?P<name>[\w:-]+)(?:\s*=\s*" + _VALUE.format("is") + ")?"
                        r"|contains\(\s*@(?P<within>[\w:-]+)\s*,\s*" + _VALUE.format("has") + r"\s*\))\s*\]")

# (any depth, tag or None, conditions); a condition is a place, or (attribute, value or None, whole value).
Step = tuple[bool, str | None, tuple]
Path = tuple[bool, tuple[Step, ...]]


def compile_path(text: str) -> Path:
    """(begins at the page, steps) of an XPath; ValueError for what isn't supported."""
    from_page, rest = text.startswith("/"), text.strip()
    rest = rest.removeprefix(".") if rest.startswith(("./", ".//")) or rest == "." else rest
    if rest and not rest.startswith("/"):
        rest = "/" + rest
    steps, at = [], 0
    while at < len(rest):
        step = _STEP.match(rest, at)
        if not step:
            raise ValueError(f"unsupported path {text!r} at {rest[at:]!r}")
        at, conditions = step.end(), []
        while rest.startswith("[", at):
            found = _CONDITION.match(rest, at)
            if not found:
                raise ValueError(f"unsupported condition in {text!r}: {rest[at:]!r}")
            at = found.end()
            if found["place"]:
                conditions.append(int(found["place"]))
            elif found["name"]:
                conditions.append((found["name"], found["is1"] if found["is1"] is not None else found["is2"], True))
            else:
                conditions.append((found["within"], found["has1"] if found["has1"] is not None else found["has2"], False))
        steps.append((step[1] == "//", None if step[2] == "*" else step[2], tuple(conditions)))
    return from_page, tuple(steps)


def _fitting(nodes: list[Node], conditions: tuple) -> list[Node]:
    for condition in conditions:
        if isinstance(condition, int):
            nodes = nodes[condition - 1:condition] if condition else []
        else:
            name, value, whole = condition
            nodes = [n for n in nodes if name in n.attrs and (
                value is None or (n.attrs[name] == value if whole else value in (n.attrs[name] or "")))]
    return nodes


class Page:
    """A parsed page, whose elements are found in document order."""

    def __init__(self, root: Node):
        self.root = root
        self.order = {id(node): place for place, node in enumerate(root.elements())}

    def find(self, start: Iterable[Node], path: Path) -> list[Node]:
        """All elements that ``path`` leads to from any of ``start``."""
        from_page, steps = path
        current = {id(n): n for n in ([self.root] if from_page else start)}
        for deep, tag, conditions in steps:
            parents = dict(current)
            if deep:
                parents.update((id(n), n) for node in current.values() for n in node.elements())
            current = {id(n): n for parent in parents.values() for n in _fitting(parent.child_elements(tag), conditions)}
        return sorted(current.values(), key=lambda n: self.order.get(id(n), -1))

    def text(self, start: Sequence[Node], path: Path) -> str:
        """The trimmed text of the first element found, or ''."""
        found = self.find(start, path)
        return found[0].text_content().strip() if found else ""
