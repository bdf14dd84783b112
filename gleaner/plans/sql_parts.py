"""Fragments of the DuckDB reference SQL that the jobs are tested against.

The reference SQL states each job's result directly over the stored tables
(registered as views under their table names), independently of the Spark
code. DuckDB's ``\\s`` and ``trim`` are ASCII-only, so white space is spelled
out as the same character class the Spark expressions use.
"""

from __future__ import annotations

# Unicode white space (U+200B and U+FEFF are not white space).
WS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip(expr: str) -> str:
    """SQL that trims Unicode white space from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


# One row per card: rows equal in (list_id, pos) are copies.
CARDS = "cards AS (SELECT DISTINCT ON (list_id, pos) * FROM listing_cards)"

# The displayed price as whole won: ',' and '원' removed, first digit run.
PRICE_WON = ("TRY_CAST(NULLIF(regexp_extract(replace(replace(price, ',', ''), '원', ''), "
             "'[0-9]+', 0), '') AS BIGINT)")

_BADGE = strip("coalesce(badge, '')")
# Sale status under the full/slim badge set and under the sold badge set.
STATUS = f"CASE WHEN {_BADGE} IN ('예약중', '거래완료') THEN {_BADGE} ELSE '판매중' END"
STATUS_SOLD = (f"CASE WHEN {_BADGE} IN ('예약중', '거래완료', '판매완료') THEN {_BADGE} "
               "ELSE '판매중' END")

ALLOWED = "('디지털기기', '남성패션/잡화', '티켓/교환권', 'e쿠폰')"

# Per exact non-empty url, the card with the smallest (list_id, pos).
REPRESENTATIVES = (
    "rep AS (SELECT * FROM cards WHERE coalesce(url, '') <> '' "
    "QUALIFY row_number() OVER (PARTITION BY url ORDER BY list_id, pos) = 1)")

# The UTC calendar date of a timestamp with time zone.
def utc_day(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


# Per url, the fetch with the latest fetched_at (copies are identical).
LATEST_DETAIL = (
    "latest AS (SELECT * FROM listing_details "
    "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1)")
# Per url, the successful fetch with the latest fetched_at.
LATEST_OK_DETAIL = (
    "latest_ok AS (SELECT * FROM listing_details WHERE error IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1)")


def normalized_title(expr: str) -> str:
    """Classification form of a title: lower case, unit words, white space."""
    inner = f"replace(replace(lower({expr}), '기가', 'gb'), '만원', '0000')"
    return strip(f"regexp_replace({inner}, '{WS}+', ' ', 'g')")


def rule_label(t: str) -> str:
    """First matching keyword rule of a normalised title, or NULL."""
    def any_of(words):
        return " OR ".join(f"contains({t}, '{w}')" for w in words)
    return (f"CASE WHEN {any_of(('상품권', '기프티콘', '문화상품권', '백화점'))} THEN '금액형' "
            f"WHEN {any_of(('아이폰', '갤럭시', '맥북', '아이패드', 'rtx', '그래픽카드', '플레이스테이션', 'ps5'))} "
            "THEN 'SKU형' "
            f"WHEN {any_of(('구찌', '샤넬', '루이비통', '나이키', '리바이스', '프라다', '발렌시아가'))} "
            "THEN '브랜드형' END")


# Seed centroids (element-wise mean as doubles) and the cosine of every
# title vector to every centroid.
CENTROIDS = (
    "dims AS (SELECT label, label_order, i, avg(CAST(v AS DOUBLE)) v FROM "
    "(SELECT label, label_order, unnest(embedding) v, unnest(range(1, len(embedding) + 1)) i "
    "FROM label_examples) GROUP BY ALL), "
    "centroids AS (SELECT d.label, d.label_order, n_seeds, list(v ORDER BY i) centroid "
    "FROM dims d JOIN (SELECT label, count(*) n_seeds FROM label_examples GROUP BY 1) c "
    "USING (label) GROUP BY d.label, d.label_order, n_seeds)")
SCORES = (
    "scores AS (SELECT t.vec_id, c.label, c.label_order, "
    "CASE WHEN t.embedding IS NULL THEN NULL "
    "WHEN list_dot_product(CAST(t.embedding AS DOUBLE[]), CAST(t.embedding AS DOUBLE[])) = 0 "
    "THEN NULL ELSE list_dot_product(CAST(t.embedding AS DOUBLE[]), c.centroid) / "
    "(sqrt(list_dot_product(CAST(t.embedding AS DOUBLE[]), CAST(t.embedding AS DOUBLE[]))) * "
    "sqrt(list_dot_product(c.centroid, c.centroid))) END score "
    "FROM title_vectors t CROSS JOIN centroids c)")
BEST = (
    "best AS (SELECT v.vec_id, b.label, b.score FROM title_vectors v LEFT JOIN "
    "(SELECT * FROM scores WHERE score IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY vec_id ORDER BY score DESC, label_order) = 1) b USING (vec_id))")
PREDICTED = "CASE WHEN score IS NULL OR score < 0.4 THEN '불확실' ELSE label END"

# Model answers: every kept JSON object of every non-NULL response, numbered
# per (batch_id, attempt) from 0.
_LINE = strip("line")
PARSED_OBJECTS = (
    "lines AS (SELECT batch_id, attempt, unnest(string_split(response, chr(10))) line, "
    "unnest(range(1, len(string_split(response, chr(10))) + 1)) ln "
    "FROM model_responses WHERE response IS NOT NULL), "
    f"found AS (SELECT batch_id, attempt, ln, regexp_extract({_LINE}, '\\{{[^{{}}]*\\}}', 0) o "
    f"FROM lines WHERE {_LINE} <> '' AND NOT starts_with({_LINE}, '#') "
    "AND NOT contains(line, '```')), "
    "objects AS (SELECT batch_id, attempt, "
    "CAST(row_number() OVER (PARTITION BY batch_id, attempt ORDER BY ln) - 1 AS INTEGER) idx, "
    "json_extract_string(o, '$.brand') brand, "
    "json_extract_string(o, '$.category_large') category_large, "
    "json_extract_string(o, '$.category_mid') category_mid, "
    "json_extract_string(o, '$.category_small') category_small "
    "FROM found WHERE o <> '' AND json_valid(o))")


def category_path(brand: str, large: str, mid: str, small: str) -> str:
    b = f"coalesce({brand}, '')"
    l1, l2, l3 = (strip(f"coalesce({c}, '')") for c in (large, mid, small))
    return (f"concat_ws(' > ', NULLIF({b}, ''), "
            f"CASE WHEN {l1} <> '' AND {l1} <> {b} THEN {l1} END, "
            f"CASE WHEN {l2} <> '' AND {l2} NOT IN ({b}, {l1}) THEN {l2} END, "
            f"CASE WHEN {l3} <> '' AND {l3} NOT IN ({b}, {l1}, {l2}) THEN {l3} END)")
