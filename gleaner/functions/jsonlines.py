"""Line-wise JSON objects inside free-text model answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.text import _col, strip

TAXONOMY_KEYS = ("brand", "category_large", "category_mid", "category_small")
_OBJECT = r"\{[^{}]*\}"
# Of a text that isn't valid JSON, the parser keeps this column alone.
_INVALID = "_invalid"
# A string, or a key and its number; strings are matched whole, so nothing is found inside them.
_NUMBERS = (r'("(?:[^"\\]++|\\.)*+")(?:(\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity)(?=\s*[,}]))?')
# Never part of valid JSON.
_MARK = "\x01"


def json_objects(response: Column | str, keys=TAXONOMY_KEYS) -> Column:
    """Array of the objects found line by line in a text, in order.

    Per line: trim; skip blank lines, lines starting with '#' and lines holding
    a code fence; take the first ``{...}`` without inner braces and keep it if
    it is valid JSON. NaN, Infinity and -Infinity count as numbers, and the last of repeated
    keys counts. Each object becomes a struct of ``keys`` as text (JSON
    null or absent -> NULL, numbers as written). NULL text -> []."""
    lines = F.transform(F.split(F.coalesce(_col(response), F.lit("")), "\n"), strip)
    kept = F.filter(lines, lambda x: (x != "") & ~x.startswith("#") & ~x.contains("```"))
    found = F.transform(kept, lambda x: F.regexp_extract(x, _OBJECT, 0))
    schema = ", ".join(f"`{k}` string" for k in (*keys, _INVALID))
    objects = F.filter(found, lambda o: (o != "") & ~o.contains(_MARK))
    # Numbers are put in quotes, for the parser would write them in its own way.
    marked = F.transform(objects, lambda o: F.regexp_replace(o, _NUMBERS, f"$1$2{_MARK}$3{_MARK}"))
    quoted = F.transform(marked, lambda o: F.replace(F.replace(o, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"')))
    parsed = F.transform(quoted, lambda o: F.from_json(o, schema, {
        "columnNameOfCorruptRecord": _INVALID, "allowSingleQuotes": "false"}))
    return F.transform(F.filter(parsed, lambda o: o[_INVALID].isNull()), lambda o: F.struct(*[o[k].alias(k) for k in keys]))


def category_path(brand: Column, large: Column, mid: Column, small: Column) -> Column:
    """Brand as is, then each trimmed level, skipping blanks and repeats,
    joined by ' > ' ('' when nothing is left)."""
    parts = F.array(F.coalesce(brand, F.lit("")),
                     *[F.coalesce(strip(c), F.lit("")) for c in (large, mid, small)])
    return F.array_join(F.array_distinct(F.filter(parts, lambda x: x != "")), " > ")
