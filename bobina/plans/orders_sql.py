"""Reference SQL (DuckDB dialect) for the order queries, over views named after the source tables
(``po_lines``, ``supplier_groups``, ``payment_terms``). The cell rules are re-stated in SQL so the
Spark jobs can be checked against an independent implementation."""

from __future__ import annotations

from bobina.functions.text import WHITESPACE_CHARS

AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_TIME = r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME
_DMY = "|".join(rf"[0-9]{{1,2}}{s}[0-9]{{1,2}}{s}[0-9]{{4}}{_TIME}" for s in ("/", r"\.", "-"))


def trim_sql(x: str) -> str:
    return f"trim({x}, '{WHITESPACE_CHARS}')"


def number_sql(x: str) -> str:
    """Strict number text to double."""
    t = trim_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)"


def date_sql(x: str, serials: bool = True) -> str:
    """Date cell text to timestamp: day serials, ISO and day-first text."""
    t = trim_sql(x)
    time_part = f"regexp_extract({t}, '[ T]([0-9]{{2}}):([0-9]{{2}})(:([0-9]{{2}}))?$', ['h', 'm', 'x', 's'])"

    def stamp(y: str, mo: str, d: str) -> str:
        return (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {mo}, {d}, "
                f"coalesce(TRY_CAST(nullif({time_part}.h, '') AS INT), 0), "
                f"coalesce(TRY_CAST(nullif({time_part}.m, '') AS INT), 0), "
                f"coalesce(TRY_CAST(nullif({time_part}.s, '') AS INT), 0)), '%Y-%m-%d %H:%M:%S')")

    dmy = f"regexp_extract({t}, '^([0-9]{{1,2}})[/.-]([0-9]{{1,2}})[/.-]([0-9]{{4}})', ['d', 'mo', 'y'])"
    serial = (f"WHEN regexp_full_match({t}, '{_PLAIN}') THEN CASE WHEN TRY_CAST({t} AS DECIMAL(38,12)) BETWEEN 20000 AND 90000 "
              f"THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round(TRY_CAST({t} AS DECIMAL(38,12)) * 86400000000) AS BIGINT)) END "
              if serials else f"WHEN regexp_full_match({t}, '{_PLAIN}') THEN NULL ")
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = '' THEN NULL {serial}"
        f"WHEN regexp_full_match({t}, '{_ISO}') THEN "
        f"{stamp(f'CAST(substr({t}, 1, 4) AS INT)', f'CAST(substr({t}, 6, 2) AS INT)', f'CAST(substr({t}, 9, 2) AS INT)')} "
        f"WHEN regexp_full_match({t}, '{_DMY}') THEN "
        f"{stamp(f'CAST({dmy}.y AS INT)', f'CAST({dmy}.mo AS INT)', f'CAST({dmy}.d AS INT)')} END)"
    )


def key_sql(x: str) -> str:
    return f"regexp_replace({trim_sql(f'CAST({x} AS VARCHAR)')}, '\\.0$', '')"


PREPARED_CTE = f"""
groups AS (
  SELECT {key_sql('group_number')} AS k, first(description ORDER BY row_idx) AS description
  FROM supplier_groups WHERE {key_sql('group_number')} IS NOT NULL GROUP BY 1
),
terms AS (
  SELECT {key_sql('payment_term')} AS k, first(term_description ORDER BY row_idx) AS term_description,
         first({number_sql('maturity_days')} ORDER BY row_idx) AS maturity_days
  FROM payment_terms WHERE {key_sql('payment_term')} IS NOT NULL GROUP BY 1
),
typed AS (
  SELECT line_id, order_no, pos_no, supplier_name, supplier_group AS group_code, supplier_country, clerk_name,
         currency, part_no, part_name, payment_terms,
         {date_sql('order_date')} AS order_date, {date_sql('desired_date')} AS desired_date,
         {date_sql('conf_date')} AS conf_date, {date_sql('delivery_date')} AS delivery_date,
         coalesce({number_sql('order_qty')}, 0) AS order_qty, coalesce({number_sql('open_qty')}, 0) AS open_qty,
         coalesce({number_sql('delivered_qty')}, 0) AS delivered_qty, coalesce({number_sql('pos_value')}, 0) AS spend,
         {number_sql('price_hc')} AS price_hc
  FROM po_lines
),
prepared AS (
  SELECT t.line_id, t.order_no, t.pos_no, coalesce(t.supplier_name, 'N/A') AS supplier_name,
         coalesce(g.description, 'Sem grupo') AS supplier_group, coalesce(t.supplier_country, 'N/A') AS supplier_country,
         coalesce(t.clerk_name, 'N/A') AS buyer, coalesce(t.currency, 'N/A') AS currency,
         coalesce(t.part_no, 'N/A') AS part_no, coalesce(t.part_name, 'N/A') AS part_name,
         p.term_description, p.maturity_days, t.order_date, t.desired_date, t.conf_date, t.delivery_date,
         t.order_qty, t.open_qty, t.delivered_qty, t.spend, t.price_hc,
         CASE WHEN t.order_qty > 0 THEN t.spend * (t.open_qty / t.order_qty) ELSE 0 END AS open_value,
         CASE WHEN t.order_qty > 0 THEN t.delivered_qty / t.order_qty END AS fill_rate,
         t.open_qty > 0 AS is_open,
         t.open_qty > 0 AND t.conf_date IS NOT NULL AND t.conf_date < {AS_OF} AS is_overdue,
         t.open_qty > 0 AND t.conf_date IS NOT NULL AND t.desired_date IS NOT NULL AND t.conf_date > t.desired_date AS is_risk,
         CASE WHEN t.open_qty > 0 AND t.conf_date IS NOT NULL AND t.conf_date < {AS_OF}
              THEN (epoch_us({AS_OF}) - epoch_us(t.conf_date)) // 86400000000 ELSE 0 END AS days_late,
         strftime(t.order_date, '%Y-%m') AS order_month, CAST(year(t.order_date) AS INT) AS order_year
  FROM typed t
  LEFT JOIN groups g ON {key_sql('t.group_code')} = g.k
  LEFT JOIN terms p ON {key_sql('t.payment_terms')} = p.k
)"""


def _with(body: str) -> str:
    return f"WITH {PREPARED_CTE}\n{body}"


SUMMARY_COLUMNS = """
  CAST(coalesce(sum(CAST(spend AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_spend,
  CAST(coalesce(sum(CASE WHEN is_open THEN CAST(open_value AS DECIMAL(38,6)) END), 0) AS DOUBLE) AS open_value,
  CAST(coalesce(sum(CASE WHEN is_overdue THEN CAST(open_value AS DECIMAL(38,6)) END), 0) AS DOUBLE) AS overdue_value,
  CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS open_lines,
  CAST(count(*) FILTER (WHERE is_overdue) AS BIGINT) AS overdue_lines,
  CAST(count(DISTINCT order_no) AS BIGINT) AS orders, CAST(count(DISTINCT supplier_name) AS BIGINT) AS suppliers,
  CAST(count(DISTINCT part_no) AS BIGINT) AS parts,
  CASE WHEN sum(order_qty) <> 0 THEN sum(delivered_qty) / sum(order_qty) END AS fill_rate,
  CASE WHEN sum(spend) <> 0 THEN sum(spend * coalesce(maturity_days, 0)) / sum(spend) END AS pmp,
  CASE WHEN sum(spend) <> 0 THEN coalesce(sum(spend) FILTER (WHERE supplier_country <> 'BRA'), 0) / sum(spend) END AS import_share"""

ORACLE_SQL = {
    "coerce_order_numbers": "SELECT line_id, " + ", ".join(
        f"{number_sql(c)} AS {'spend' if c == 'pos_value' else c}"
        for c in ("order_qty", "open_qty", "delivered_qty", "pos_value", "price_hc", "price", "conv_rate")) + " FROM po_lines",
    "parse_order_dates": "SELECT line_id, " + ", ".join(
        f"{date_sql(c)} AS {c}" for c in ("order_date", "desired_date", "conf_date", "delivery_date")) + " FROM po_lines",
    "attach_supplier_groups": _with("SELECT line_id, supplier_group FROM prepared"),
    "attach_payment_terms": _with("SELECT line_id, term_description, maturity_days FROM prepared"),
    "order_line_measures": _with("SELECT line_id, spend, order_qty, open_qty, delivered_qty, open_value, fill_rate, "
                                 "order_month, order_year FROM prepared"),
    "delivery_status": _with("SELECT line_id, is_open, is_overdue, is_risk, CAST(days_late AS BIGINT) AS days_late FROM prepared"),
    "spend_summary": _with(f"SELECT {SUMMARY_COLUMNS} FROM prepared"),
    "spend_summary_by_year": _with(f"SELECT order_year, {SUMMARY_COLUMNS} FROM prepared GROUP BY order_year"),
    "monthly_spend": _with("SELECT order_month, CAST(sum(CAST(spend AS DECIMAL(38,6))) AS DOUBLE) AS spend "
                           "FROM prepared WHERE order_month IS NOT NULL GROUP BY 1"),
    "backlog_aging": _with("""
SELECT b.bucket, CAST(b.bucket_order AS INT) AS bucket_order, CAST(coalesce(sum(CAST(p.open_value AS DECIMAL(38,6))), 0) AS DOUBLE) AS open_value
FROM (VALUES ('Em dia', 1, 0, 0), ('1-7', 2, 1, 7), ('8-15', 3, 8, 15), ('16-30', 4, 16, 30), ('31-60', 5, 31, 60),
             ('>60', 6, 61, 1000000000)) b(bucket, bucket_order, lo, hi)
LEFT JOIN prepared p ON p.is_open AND p.days_late BETWEEN b.lo AND b.hi
GROUP BY 1, 2"""),
    "supplier_scorecard": _with("""
SELECT supplier_group, supplier_name, CAST(sum(CAST(spend AS DECIMAL(38,6))) AS DOUBLE) AS spend,
       CAST(count(DISTINCT order_no) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CAST(open_value AS DECIMAL(38,6))) AS DOUBLE) AS open_value, avg(maturity_days) AS maturity_days,
       avg(maturity_days) AS pmp, avg(fill_rate) AS fill_rate
FROM prepared GROUP BY 1, 2"""),
    "buyer_scorecard": _with("""
SELECT buyer, CAST(sum(CAST(spend AS DECIMAL(38,6))) AS DOUBLE) AS spend, CAST(count(DISTINCT order_no) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT supplier_name) AS BIGINT) AS suppliers,
       avg(fill_rate) AS fill_rate, avg(maturity_days) AS pmp, CAST(sum(CAST(open_value AS DECIMAL(38,6))) AS DOUBLE) AS backlog
FROM prepared GROUP BY 1"""),
    "payment_days_by_supplier": _with("""
SELECT supplier_name, sum(spend) AS spend, CASE WHEN sum(spend) <> 0 THEN sum(spend * maturity_days) / sum(spend) END AS pmp,
       CAST(count(DISTINCT order_no) AS BIGINT) AS orders
FROM prepared WHERE maturity_days IS NOT NULL GROUP BY 1"""),
    "payment_days_by_group": _with("""
SELECT supplier_group, sum(spend) AS spend, CASE WHEN sum(spend) <> 0 THEN sum(spend * maturity_days) / sum(spend) END AS pmp
FROM prepared WHERE maturity_days IS NOT NULL GROUP BY 1"""),
    "abc_suppliers": _with("""
, s AS (SELECT supplier_name, sum(CAST(spend AS DECIMAL(38,6))) AS spend, CAST(count(DISTINCT order_no) AS BIGINT) AS orders,
               CAST(count(*) AS BIGINT) AS lines FROM prepared GROUP BY 1),
r AS (SELECT *, sum(spend) OVER (ORDER BY spend DESC, supplier_name ROWS UNBOUNDED PRECEDING) AS cum,
             sum(spend) OVER () AS total, row_number() OVER (ORDER BY spend DESC, supplier_name) AS rank FROM s)
SELECT supplier_name, CAST(spend AS DOUBLE) AS spend, orders, lines,
       CASE WHEN total > 0 THEN CAST(spend AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END AS share,
       CASE WHEN total > 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END AS cum_share,
       CASE WHEN total <= 0 THEN 'A' WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc,
       CAST(rank AS BIGINT) AS rank
FROM r""".replace("\n, s AS", ", s AS", 1)),
    "top_buyers": _with("""
SELECT buyer, CAST(sum(CAST(spend AS DECIMAL(38,6))) AS DOUBLE) AS spend, CAST(count(DISTINCT order_no) AS BIGINT) AS orders,
       CAST(row_number() OVER (ORDER BY sum(CAST(spend AS DECIMAL(38,6))) DESC, buyer) AS INT) AS rank
FROM prepared GROUP BY 1 QUALIFY rank <= 15"""),
    "top_groups_overview": _with("""
SELECT supplier_group, CAST(sum(CAST(spend AS DECIMAL(38,6))) AS DOUBLE) AS spend,
       CAST(row_number() OVER (ORDER BY sum(CAST(spend AS DECIMAL(38,6))) DESC, supplier_group) AS INT) AS rank
FROM prepared GROUP BY 1 QUALIFY rank <= 12"""),
    "top_backlog_suppliers": _with("""
SELECT supplier_name, CAST(sum(CAST(open_value AS DECIMAL(38,6))) AS DOUBLE) AS open_value,
       CAST(row_number() OVER (ORDER BY sum(CAST(open_value AS DECIMAL(38,6))) DESC, supplier_name) AS INT) AS rank
FROM prepared WHERE is_open GROUP BY 1 QUALIFY rank <= 15"""),
    "part_price_stats": _with("""
SELECT part_no, arg_max(price_hc, (order_date, line_id)) AS last_price, avg(price_hc) AS avg_price,
       min(price_hc) AS min_price, max(price_hc) AS max_price, CAST(count(*) AS BIGINT) AS price_points
FROM prepared WHERE order_date IS NOT NULL AND price_hc IS NOT NULL GROUP BY 1"""),
    "price_changes": _with("""
, kept AS (SELECT part_no, order_date, price_hc, arg_max(line_id, line_id) AS line_id,
                  arg_max(part_name, line_id) AS part_name, arg_max(supplier_name, line_id) AS supplier_name
           FROM prepared WHERE order_date IS NOT NULL AND price_hc IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT *, row_number() OVER (PARTITION BY part_no ORDER BY order_date DESC, line_id DESC) AS k FROM kept),
pairs AS (SELECT l.part_no, l.part_name, l.supplier_name, p.order_date AS prev_date, p.price_hc AS prev_price,
                 l.order_date AS last_date, l.price_hc AS last_price
          FROM n l JOIN n p ON l.part_no = p.part_no AND l.k = 1 AND p.k = 2)
SELECT *, last_price / prev_price - 1 AS change_pct, last_price - prev_price AS change_brl FROM pairs WHERE prev_price <> 0""".replace("\n, kept AS", ", kept AS", 1)),
}


def _abc_sql(keys: str, order: str, extra: str = "") -> str:
    return _with(f"""
, s AS (SELECT {keys}, sum(CAST(spend AS DECIMAL(38,6))) AS spend, CAST(count(DISTINCT order_no) AS BIGINT) AS orders,
               CAST(count(*) AS BIGINT) AS lines{extra} FROM prepared GROUP BY {keys}),
r AS (SELECT *, sum(spend) OVER (ORDER BY spend DESC, {order} ROWS UNBOUNDED PRECEDING) AS cum,
             sum(spend) OVER () AS total, row_number() OVER (ORDER BY spend DESC, {order}) AS rank FROM s)
SELECT *, CASE WHEN total > 0 THEN CAST(spend AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END AS share,
       CASE WHEN total > 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END AS cum_share,
       CASE WHEN total <= 0 THEN 'A' WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc
FROM r""")


def _select_from(inner: str, columns: str, where: str = "") -> str:
    """Wrap a WITH-query so a final projection (and filter) applies to its result."""
    head, _, body = inner.rpartition("\nSELECT ")
    return f"{head}\n, final AS (SELECT {body})\nSELECT {columns} FROM final {where}"


_ITEMS = _abc_sql("part_no, part_name", "part_no, part_name", ", avg(price_hc) AS avg_price")
_SUPPLIERS = _abc_sql("supplier_name", "supplier_name")
_CHANGES = ORACLE_SQL["price_changes"]

ORACLE_SQL.update({
    "abc_items": _select_from(_ITEMS, "part_no, part_name, CAST(spend AS DOUBLE) AS spend, orders, lines, avg_price, "
                                      "share, cum_share, abc, CAST(rank AS BIGINT) AS rank"),
    "pareto_suppliers": _select_from(_SUPPLIERS, "supplier_name, CAST(spend AS DOUBLE) AS spend, cum_share * 100 AS cum_pct, "
                                                 "abc, CAST(rank AS BIGINT) AS rank", "WHERE rank <= 20"),
    "pareto_items": _select_from(_ITEMS, "part_no, part_name, CAST(spend AS DOUBLE) AS spend, cum_share * 100 AS cum_pct, "
                                         "abc, CAST(rank AS BIGINT) AS rank", "WHERE rank <= 20"),
    "top_groups_scorecard": ORACLE_SQL["top_groups_overview"].replace("rank <= 12", "rank <= 15"),
    "top_overdue_suppliers": _with("""
SELECT supplier_name, CAST(sum(CAST(open_value AS DECIMAL(38,6))) AS DOUBLE) AS overdue_value, avg(days_late) AS avg_days_late,
       CAST(row_number() OVER (ORDER BY sum(CAST(open_value AS DECIMAL(38,6))) DESC, supplier_name) AS INT) AS rank
FROM prepared WHERE is_overdue GROUP BY 1 QUALIFY rank <= 15"""),
    "follow_up_list": _with("""
SELECT line_id, order_no, pos_no, supplier_name, part_no, part_name, buyer, desired_date, conf_date, delivery_date,
       order_qty, delivered_qty, open_qty, open_value, CAST(days_late AS BIGINT) AS days_late,
       CAST(row_number() OVER (ORDER BY is_overdue DESC, days_late DESC, open_value DESC, line_id) AS BIGINT) AS rank
FROM prepared WHERE is_open"""),
    "supplier_360": _select_from(_abc_sql("supplier_name", "supplier_name", """,
        CASE WHEN sum(spend) FILTER (WHERE maturity_days IS NOT NULL) <> 0 THEN
             sum(spend * maturity_days) FILTER (WHERE maturity_days IS NOT NULL) / sum(spend) FILTER (WHERE maturity_days IS NOT NULL) END AS pmp,
        CAST(coalesce(sum(CAST(open_value AS DECIMAL(38,6))) FILTER (WHERE is_open), 0) AS DOUBLE) AS open_value,
        CAST(coalesce(sum(CAST(open_value AS DECIMAL(38,6))) FILTER (WHERE is_overdue), 0) AS DOUBLE) AS overdue_value,
        avg(days_late) FILTER (WHERE is_overdue) AS avg_days_late, avg(fill_rate) AS fill_rate,
        CAST(count(*) FILTER (WHERE is_risk) AS BIGINT) AS risk_lines"""),
        "supplier_name, CAST(spend AS DOUBLE) AS spend, orders, abc, CAST(rank AS BIGINT) AS rank, pmp, open_value, "
        "overdue_value, avg_days_late, fill_rate, risk_lines"),
    "price_risers": _select_from(_CHANGES, "part_no, part_name, supplier_name, prev_price, last_price, change_pct, change_brl, "
                                           "CAST(row_number() OVER (ORDER BY change_pct DESC, part_no) AS INT) AS rank",
                                 "QUALIFY rank <= 20"),
    "price_fallers": _select_from(_CHANGES, "part_no, part_name, supplier_name, prev_price, last_price, change_pct, change_brl, "
                                            "CAST(row_number() OVER (ORDER BY change_pct ASC, part_no) AS INT) AS rank",
                                  "QUALIFY rank <= 20"),
    "radar_price_movers": _select_from(_CHANGES, "*", "").replace(
        "SELECT * FROM final ",
        "SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY change_pct DESC, part_no) AS INT) AS rank, part_no, change_pct, change_brl "
        "FROM final QUALIFY rank <= 15 UNION ALL "
        "SELECT 'down', CAST(row_number() OVER (ORDER BY change_pct ASC, part_no) AS INT) AS rank, part_no, change_pct, change_brl "
        "FROM final QUALIFY rank <= 15"),
    "price_history": _with("""
SELECT line_id, part_no, order_date, price_hc, supplier_name,
       CAST(row_number() OVER (PARTITION BY part_no ORDER BY order_date, line_id) AS BIGINT) AS seq
FROM prepared WHERE order_date IS NOT NULL AND price_hc IS NOT NULL"""),
    "filter_order_lines": _with("""
SELECT line_id, order_year, currency, spend FROM prepared WHERE order_year IN (2025, 2026) AND currency IN ('EUR', 'USD')"""),
    "order_facets": _with("""
, v AS (SELECT DISTINCT 'order_year' AS facet, CAST(order_year AS VARCHAR) AS value, order_year AS num FROM prepared WHERE order_year IS NOT NULL
        UNION ALL SELECT DISTINCT 'supplier_group', supplier_group, NULL FROM prepared
        UNION ALL SELECT DISTINCT 'buyer', buyer, NULL FROM prepared
        UNION ALL SELECT DISTINCT 'supplier_name', supplier_name, NULL FROM prepared
        UNION ALL SELECT DISTINCT 'supplier_country', supplier_country, NULL FROM prepared
        UNION ALL SELECT DISTINCT 'currency', currency, NULL FROM prepared)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY num NULLS LAST, value) AS INT) AS position FROM v"""),
})

PREPARED_SQL = _with("""
SELECT line_id, order_no, pos_no, supplier_name, supplier_group, supplier_country, buyer, currency, part_no, part_name,
       term_description, maturity_days, order_date, desired_date, conf_date, delivery_date, order_qty, open_qty,
       delivered_qty, spend, price_hc, open_value, fill_rate, is_open, is_overdue, is_risk,
       CAST(days_late AS BIGINT) AS days_late, order_month, order_year
FROM prepared""")


def br_number_sql(x: str, decimals: int) -> str:
    """pt-BR number text: '.' groups thousands, ',' marks decimals."""
    return f"translate(format('{{:,.{decimals}f}}', CAST({x} AS DOUBLE)), ',.', '.,')"


ORACLE_SQL["supplier_scorecard_report"] = _select_from(
    ORACLE_SQL["supplier_scorecard"],
    "supplier_group, supplier_name, "
    f"CASE WHEN spend IS NULL THEN '-' ELSE 'R$ ' || {br_number_sql('spend', 0)} END AS spend_text, "
    f"CASE WHEN orders IS NULL THEN '-' ELSE {br_number_sql('orders', 0)} END AS orders_text, "
    f"CASE WHEN lines IS NULL THEN '-' ELSE {br_number_sql('lines', 0)} END AS lines_text, "
    f"CASE WHEN open_value IS NULL THEN '-' ELSE 'R$ ' || {br_number_sql('open_value', 0)} END AS open_value_text, "
    "maturity_days, pmp, fill_rate",
)


def _duck_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def normalize_sql(x: str) -> str:
    """Matching key in DuckDB: NULL -> '', strip, lower-case, NFKD to ASCII, blanks collapsed.
    Uses the same generated tables as the Spark expression."""
    from bobina.functions.text import fold_tables

    from_chars, to_chars, expansions = fold_tables()
    pairs = ", ".join(f"{_duck_text(k)}: {_duck_text(v)}" for k, v in sorted(expansions.items()))
    empty = "''"
    text = f"lower({trim_sql(f'coalesce(CAST({x} AS VARCHAR), {empty})')})"
    expanded = (f"coalesce(list_aggregate(list_transform(string_split({text}, ''), "
                f"lambda c: coalesce(MAP {{{pairs}}}[c], c)), 'string_agg', ''), '')")
    folded = (f"regexp_replace(translate({expanded}, {_duck_text(from_chars)}, {_duck_text(to_chars)}), "
              "'[^\\x00-\\x7f]', '', 'g')")
    return f"regexp_replace({folded}, '[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f ]+', ' ', 'g')"


ORACLE_SQL["normalize_supplier_keys"] = (
    f"SELECT supplier_name, {normalize_sql('supplier_name')} AS supplier_key, CAST(count(*) AS BIGINT) AS lines "
    "FROM po_lines GROUP BY supplier_name"
)
