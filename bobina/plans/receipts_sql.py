"""Reference SQL (DuckDB dialect) for the receipt queries, over a view named ``receipts``. The
cleaning rules are re-stated in SQL so the Spark jobs can be checked independently."""

from __future__ import annotations

from bobina.plans.orders_sql import br_number_sql, date_sql, trim_sql


def amount_sql(x: str) -> str:
    """Receipt amount text to double (Brazilian or US style, no dot repair)."""
    t = trim_sql(x)
    kept = f"regexp_replace(regexp_replace({t}, 'R\\$|\\$|€|%| ', '', 'g'), '[^0-9,.\\-]', '', 'g')"
    canonical = (
        f"(CASE WHEN strpos({kept}, ',') > 0 AND strpos({kept}, '.') > 0 THEN "
        f"  CASE WHEN regexp_matches({kept}, ',[^.]*$') THEN replace(replace({kept}, '.', ''), ',', '.') "
        f"       ELSE replace({kept}, ',', '') END "
        f"WHEN strpos({kept}, ',') > 0 THEN replace({kept}, ',', '.') "
        f"WHEN length({kept}) - length(replace({kept}, '.', '')) > 1 THEN NULL ELSE {kept} END)"
    )
    return (
        f"(CASE WHEN {t} IS NULL OR lower({t}) IN ('', 'nan', 'none', '-', '--') THEN NULL "
        f"WHEN {kept} IN ('', '-', '.', ',') THEN NULL "
        f"WHEN regexp_full_match({canonical}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({canonical} AS DOUBLE) END)"
    )


def month_sql(x: str) -> str:
    t = trim_sql(x)
    parsed = date_sql(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}[/.][0-9]{{4}}') THEN "
        f"  CASE WHEN CAST(split_part(replace({t}, '.', '/'), '/', 1) AS INT) BETWEEN 1 AND 12 THEN "
        f"    make_date(CAST(split_part(replace({t}, '.', '/'), '/', 2) AS INT), CAST(split_part(replace({t}, '.', '/'), '/', 1) AS INT), 1) END "
        f"ELSE CAST(date_trunc('month', {parsed}) AS DATE) END)"
    )


def label_name_sql(x: str) -> str:
    t = trim_sql(x)
    return (f"(CASE WHEN strpos({t}, ' / ') > 0 THEN {trim_sql(f'substr({t}, strpos({t}, chr(32) || chr(47) || chr(32)) + 3)')} "
            f"WHEN length({t}) >= 10 THEN {trim_sql(f'substr({t}, 10)')} ELSE {t} END)")


CLEAN_CTE = f"""
typed AS (
  SELECT receipt_id, {trim_sql(f"substr({trim_sql('supplier_name')}, 1, 6)")} AS supplier_code,
         {label_name_sql('supplier_name')} AS supplier, {trim_sql('mat_description')} AS mat_description,
         {trim_sql('material_group')} AS material_group, {amount_sql('quantity_kg')} AS quantity_kg,
         {amount_sql('value_eur')} AS value_eur, {month_sql('month_year')} AS month_date
  FROM receipts
),
clean AS (
  SELECT receipt_id, supplier_code, supplier, mat_description, material_group, quantity_kg, value_eur,
         value_eur / quantity_kg AS eur_per_kg, month_date, CAST(year(month_date) AS INT) AS year,
         CAST(month(month_date) AS INT) AS month
  FROM typed
  WHERE supplier IS NOT NULL AND supplier <> '' AND month_date IS NOT NULL AND quantity_kg > 0 AND value_eur > 0
)"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_CTE}\n{body}"


def _ranking(where: str) -> str:
    return _with(f"""
, s AS (SELECT supplier, sum(CAST(quantity_kg AS DECIMAL(38,6))) AS kg, sum(CAST(value_eur AS DECIMAL(38,6))) AS eur
        FROM clean WHERE {where} GROUP BY 1)
SELECT supplier, CAST(kg AS DOUBLE) AS quantity_kg, CAST(eur AS DOUBLE) AS value_eur,
       CASE WHEN kg <> 0 THEN CAST(eur AS DOUBLE) / CAST(kg AS DOUBLE) END AS price_avg,
       CASE WHEN sum(kg) OVER () <> 0 THEN CAST(kg AS DOUBLE) / CAST(sum(kg) OVER () AS DOUBLE) * 100 ELSE 0 END AS share_pct,
       CAST(row_number() OVER (ORDER BY kg DESC, supplier) AS INT) AS rank
FROM s""")


ORACLE_SQL = {
    "parse_receipt_amounts": f"SELECT receipt_id, {amount_sql('quantity_kg')} AS quantity_kg, {amount_sql('value_eur')} AS value_eur FROM receipts",
    "parse_receipt_months": f"""SELECT receipt_id, m AS month_date, CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month
FROM (SELECT receipt_id, {month_sql('month_year')} AS m FROM receipts)""",
    "split_supplier_labels": f"""SELECT receipt_id, {trim_sql(f"substr({trim_sql('supplier_name')}, 1, 6)")} AS supplier_code,
       {label_name_sql('supplier_name')} AS supplier FROM receipts""",
    "clean_receipts": _with("SELECT * FROM clean"),
    "monthly_volume": _with("""
SELECT year, month, CAST(sum(CAST(quantity_kg AS DECIMAL(38,6))) AS DOUBLE) AS quantity_kg,
       CAST(sum(CAST(quantity_kg AS DECIMAL(38,6))) AS DOUBLE) / 1000 AS quantity_ton,
       CAST(sum(CAST(value_eur AS DECIMAL(38,6))) AS DOUBLE) AS value_eur,
       CAST(sum(CAST(value_eur AS DECIMAL(38,6))) AS DOUBLE) / CAST(sum(CAST(quantity_kg AS DECIMAL(38,6))) AS DOUBLE) AS eur_per_kg
FROM clean GROUP BY 1, 2"""),
    "receipt_summary": _with("""
SELECT CAST(coalesce(sum(CAST(quantity_kg AS DECIMAL(38,6))), 0) AS DOUBLE) / 1000 AS quantity_ton,
       CAST(coalesce(sum(CAST(value_eur AS DECIMAL(38,6))), 0) AS DOUBLE) AS value_eur,
       CASE WHEN sum(quantity_kg) <> 0 THEN CAST(sum(CAST(value_eur AS DECIMAL(38,6))) AS DOUBLE) / CAST(sum(CAST(quantity_kg AS DECIMAL(38,6))) AS DOUBLE) END AS eur_per_kg,
       CAST(count(DISTINCT supplier) AS BIGINT) AS suppliers, CAST(count(DISTINCT mat_description) AS BIGINT) AS materials,
       max(month_date) AS latest_month
FROM clean"""),
    "supplier_ranking_latest_month": _ranking("month_date = (SELECT max(month_date) FROM clean)"),
    "supplier_ranking_ytd": _ranking("year(month_date) = year((SELECT max(month_date) FROM clean)) "
                                     "AND month_date <= (SELECT max(month_date) FROM clean)"),
}

ORACLE_SQL.update({
    "filter_receipts": _with("""
SELECT receipt_id, year, month, material_group, supplier FROM clean
WHERE year IN (2025) AND material_group IN ('KRAFT', 'CARTAO') AND month IN (1, 2, 3)"""),
    "receipts_latest_month": _with("""
SELECT receipt_id, month_date, supplier, mat_description, quantity_kg, value_eur FROM clean
WHERE month_date = (SELECT max(month_date) FROM clean)"""),
    "receipts_year_to_date": _with("""
SELECT receipt_id, month_date, supplier, mat_description, quantity_kg, value_eur FROM clean
WHERE year(month_date) = year((SELECT max(month_date) FROM clean)) AND month_date <= (SELECT max(month_date) FROM clean)"""),
    "monthly_volume_grid": _with("""
, m AS (SELECT year, month, CAST(sum(CAST(quantity_kg AS DECIMAL(38,6))) AS DOUBLE) / 1000 AS quantity_ton,
               CAST(sum(CAST(value_eur AS DECIMAL(38,6))) AS DOUBLE) / CAST(sum(CAST(quantity_kg AS DECIMAL(38,6))) AS DOUBLE) AS eur_per_kg
        FROM clean GROUP BY 1, 2),
g AS (SELECT y.year, CAST(x.month AS INT) AS month FROM (SELECT DISTINCT year FROM m) y, range(1, 13) x(month))
SELECT g.year, g.month, ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'][g.month] AS label,
       coalesce(m.quantity_ton, 0) AS quantity_ton, m.eur_per_kg
FROM g LEFT JOIN m USING (year, month)"""),
    "receipt_facets": _with("""
, v AS (SELECT DISTINCT 'year' AS facet, CAST(year AS VARCHAR) AS value, year AS num FROM clean
        UNION ALL SELECT DISTINCT 'material_group', material_group, NULL FROM clean WHERE material_group IS NOT NULL
        UNION ALL SELECT DISTINCT 'supplier', supplier, NULL FROM clean
        UNION ALL SELECT DISTINCT 'month', CAST(month AS VARCHAR), month FROM clean)
SELECT facet, value,
       CASE WHEN facet = 'month' THEN ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'][CAST(value AS INT)] ELSE value END AS label,
       CAST(row_number() OVER (PARTITION BY facet ORDER BY num NULLS LAST, value) AS INT) AS position FROM v"""),
})

ORACLE_SQL["receipt_detail"] = _with("""
SELECT receipt_id, year, month, supplier, mat_description, quantity_kg, value_eur, eur_per_kg, material_group,
       CAST(row_number() OVER (ORDER BY year, month, supplier NULLS LAST, mat_description NULLS LAST, receipt_id) AS BIGINT) AS rank
FROM clean""")


ORACLE_SQL["format_supplier_ranking"] = "SELECT supplier, " + ", ".join(
    f"coalesce({br_number_sql(col, d)}, '') AS {name}"
    for col, d, name in (("quantity_kg", 0, "quantity_kg_text"), ("value_eur", 0, "value_eur_text"),
                         ("price_avg", 2, "price_avg_text"), ("share_pct", 1, "share_text"))
) + " FROM (" + ORACLE_SQL["supplier_ranking_latest_month"] + ")"
