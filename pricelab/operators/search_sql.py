"""Reference SQL (DuckDB) for the search jobs with their default query.

The query's terms are computed here with the same token rule and stop
words as the Spark jobs, then written into the SQL as a literal list.
"""

from ..functions.text import TOKEN_PATTERN, portuguese_stop_words, query_tokens

DEFAULT_QUERY = "café"
#: Its terms, so that the constants below need no running session.
DEFAULT_TERMS = ["café"]


def _terms(q: str) -> list[str]:
    if q == DEFAULT_QUERY:
        return DEFAULT_TERMS
    if q is None or len(q) < 2:
        return []
    stop = set(portuguese_stop_words())
    return sorted({t for t in query_tokens(q) if t not in stop})


def _matches(q: str) -> str:
    terms = _terms(q)
    n = len(terms)
    term_list = "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in terms) + "]::VARCHAR[]"
    return f"""
p AS (
  SELECT sku, ean, any_value(name) AS name, any_value(brand) AS brand, any_value(url) AS url,
         any_value(image) AS image
  FROM products GROUP BY sku, ean),
t AS (
  SELECT *, list_concat(coalesce(regexp_extract_all(lower(name), '{TOKEN_PATTERN}'), []::VARCHAR[]),
                        coalesce(regexp_extract_all(lower(brand), '{TOKEN_PATTERN}'), []::VARCHAR[])) AS toks
  FROM p),
q AS (SELECT unnest({term_list}) AS term),
hits AS (
  SELECT t.sku, t.ean, len(list_filter(t.toks, lambda x: x = q.term)) AS tf,
         list_position(t.toks, q.term) - 1 AS fp
  FROM t, q WHERE list_contains(t.toks, q.term)),
m AS (
  SELECT sku, ean, avg(tf / (tf + 1.0)) / (1 + max(fp) - min(fp) - ({n} - 1)) AS rank
  FROM hits GROUP BY sku, ean HAVING count(*) = {n} AND {n} > 0),
latest AS (
  SELECT sku, ean, price, list_price, available FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, ean
      ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, price DESC NULLS LAST,
               list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
    FROM prices) WHERE rn = 1),
found AS (
  SELECT p.sku, p.ean, p.name, p.brand, p.url, p.image, l.price, l.list_price, l.available, m.rank
  FROM m JOIN p ON m.sku = p.sku AND m.ean = p.ean
  LEFT JOIN latest l ON l.sku = m.sku AND l.ean = m.ean)
"""


def _brl(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE "
            f"'R$ ' || translate(printf('%,.2f', round(CAST({col} AS DECIMAL(38,4)), 2)), ',.', '.,') END")


def search_sql(q: str = DEFAULT_QUERY, limit: int = 20, order: str = "key") -> str:
    by = "rank DESC, sku, ean" if order == "rank" else "sku, ean"
    return "WITH " + _matches(q) + f"SELECT * FROM found ORDER BY {by} LIMIT {int(limit)}\n"


def suggestions_sql(q: str = DEFAULT_QUERY) -> str:
    return "WITH " + _matches(q.strip()) + (
        f"SELECT sku, ean, name, brand, url, image, price, {_brl('price')} AS price_label\n"
        "FROM (SELECT * FROM found ORDER BY sku, ean LIMIT 5)\n"
    )


def browse_sql(q: str = DEFAULT_QUERY, sort: str = "relevance", page: int = 1, page_size: int = 40) -> str:
    keys = {"relevance": "position", "price_asc": "price ASC NULLS LAST, position",
            "price_desc": "price DESC NULLS LAST, position"}[sort]
    first = (page - 1) * page_size
    return "WITH " + _matches(q) + f""",
page_hits AS (
  SELECT CAST(row_number() OVER (ORDER BY sku, ean) - 1 AS INTEGER) AS position, *
  FROM (SELECT * FROM found ORDER BY sku, ean LIMIT 200)),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {keys}) - 1 AS slot, count(*) OVER () AS total FROM page_hits)
SELECT position, sku, ean, name, price,
       CASE WHEN price IS NULL THEN 'Indisponível' ELSE {_brl('price')} END AS label,
       total, total > {first + page_size} AS has_more
FROM ranked WHERE slot >= {first} AND slot < {first + page_size}
"""


SEARCH_PRODUCTS_SQL = search_sql()
SEARCH_PRODUCTS_RANKED_SQL = search_sql(order="rank")
SEARCH_SUGGESTIONS_SQL = suggestions_sql()
BROWSE_RESULTS_SQL = browse_sql()
SEARCH_PAGE_SQL = browse_sql(sort="price_asc")
