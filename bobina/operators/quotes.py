"""Supplier price-quote workbooks: from header-less cells to typed, deduplicated offers.

Workbooks arrive as a long table of cells (``source, sheet, row_idx, col_idx, kind, value``). The
steps, all per workbook (``source``), never merging offers across workbooks:

1. :func:`workbook_layouts`: find the header row, the one of the first fifty with the most known
   header words, and the names of its columns;
2. :func:`field_bindings`: bind the names to the sixteen canonical fields by alias rules;
3. :func:`data_cells`: the cells below the header with their column's name and field;
4. :func:`offer_rows`: pivot the bound cells into one typed row per offer (amounts parsed once per
   cell while the data is still long), then derive missing cost fields from the workbook's layout;
5. :func:`clean_quotes` and :func:`dedupe_quotes`: keep valid offers, then the newest per offer key.

The layouts (one row per workbook) meet the cells in one plain equi-join: adaptive execution measures
them at run time and broadcasts them when they are small, and splits skewed partitions when one
workbook is very large. The cell table itself is only ever
shuffled by (source, row) keys.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobina.functions.dates import parse_dates
from bobina.functions.numbers import parse_amounts
from bobina.functions.text import clean_header, normalize_key
from bobina.sources.tables import QUOTE_CELLS_SCHEMA, conform

QUOTE_SHEET = "Preços e Condições"
ASSUMPTIONS_SHEET = "Premissas"
# Header words whose presence marks the header row, and how many must occur.
HEADER_TOKENS = ("impress type", "supplier", "current price")
HEADER_MIN_SCORE = 2
HEADER_SEARCH_ROWS = 50

# Canonical quote fields in binding order, each with its header aliases in priority order.
QUOTE_FIELDS = (
    ("material_no", ("Material Number", "Material", "Código Material", "Codigo Material", "Item Code")),
    ("paper_type", ("Impress Type", "Print Type")),
    ("width_mm", ("Width (mm)", "Width mm", "Width", "Largura", "Largura (mm)")),
    ("gsm", ("g/m2", "g/m²", "Gramatura", "gsm")),
    ("supplier", ("Supplier", "Fornecedor")),
    ("currency", ("Currency", "Moeda")),
    ("current_price", ("Current Price", "Preço Atual", "Preco Atual", "CurrentPrice")),
    ("bonus_ton", ("Paper bonus (t)", "Paper bonus", "Bonus", "Bonus (t)")),
    ("lot_ton", ("Lot (ton)", "Lot", "Lote", "Lote (ton)")),
    ("tco_kg", ("TCO (R$/KG)", "TCO R$/KG", "TCO KG", "TCO")),
    ("tco_m2", ("TCO (R$/M2)", "TCO R$/M2", "TCO M2")),
    ("payment_terms", ("Payment Terms", "Payment Term", "Prazo Pagamento")),
    ("working_days", ("Working days", "Dias uteis", "Dias úteis")),
    ("pv_kg", ("P.Value (R$/KG)", "P.Value R$/KG", "P Value (R$/KG)", "Present Value", "PV KG", "P.Value")),
    ("pv_m2", ("P.Value (R$/M2)", "P.Value R$/M2", "P Value (R$/M2)", "PV M2")),
    ("price_updated_at", ("Última Atualização de Preço", "Ultima Atualizacao de Preco", "Last Price Update", "Last Update")),
)
FIELD_NAMES = tuple(f for f, _ in QUOTE_FIELDS)
NUMERIC_FIELDS = ("width_mm", "gsm", "current_price", "bonus_ton", "lot_ton", "tco_kg", "tco_m2",
                  "working_days", "pv_kg", "pv_m2")
TEXT_FIELDS = ("paper_type", "supplier", "currency", "payment_terms")
DATE_FIELD = "price_updated_at"
# The offer key of deduplication, where the workbook has these fields (bound or derived).
DEDUPE_KEY = ("paper_type", "gsm", "supplier", "current_price", "currency", "pv_kg", "pv_m2",
              "payment_terms", "lot_ton")
OFFER_COLUMNS = (
    "source", "row_idx", "paper_type", "gsm", "supplier", "currency", "current_price", "bonus_ton",
    "lot_ton", "tco_kg", "tco_m2", "payment_terms", "working_days", "pv_kg", "pv_m2",
    "price_updated_at",
)
# Fixed cells (zero-based row, column) of the cost assumptions on the assumptions sheet.
ASSUMPTION_CELLS = (
    ("freight_eu", 4, 2),
    ("freight_cn", 5, 2),
    ("usd_brl", 23, 2),
    ("eur_brl", 24, 2),
    ("cny_brl", 25, 2),
)


def sheet_cells(cells: DataFrame, sheet: str) -> DataFrame:
    """Cells of one sheet, also those without a value. Copies of a cell may occur; every step below is insensitive to them (maxima, distinct counts) or removes them
    where it emits cells."""
    cells = conform(cells, QUOTE_CELLS_SCHEMA)
    return cells.filter(F.col("sheet") == sheet)


def has_value(value: Column) -> Column:
    """Whether a cell holds anything: neither NULL nor empty text."""
    return F.coalesce(value != "", F.lit(False))


def workbook_layouts(cells: DataFrame) -> DataFrame:
    """One row per workbook with a quote sheet: the best header score, the earliest row reaching it
    (``header_row``, NULL when the score is below 2) and that row's ``columns`` as (col_idx, header),
    left to right, with '.1', '.2', ... appended to names already used further left.

    Only the first fifty rows are searched; all later ones share one group, so the sheet is reduced
    to at most fifty-one rows per workbook before the shuffle.
    """
    searched = (F.col("row_idx") >= 0) & (F.col("row_idx") < HEADER_SEARCH_ROWS)
    quote = sheet_cells(cells, QUOTE_SHEET).select(
        "source", F.when(searched, F.col("row_idx")).alias("_row"), "col_idx", "value")
    found = F.col("_row").isNotNull()
    per_row = quote.withColumn("_norm", F.when(found, normalize_key(F.col("value")))).groupBy("source", "_row").agg(
        *[F.max(F.col("_norm").contains(tok).cast("int")).alias(f"_t{i}") for i, tok in enumerate(HEADER_TOKENS)],
        F.collect_set(F.when(found & has_value(F.col("value")), F.struct("col_idx", clean_header(F.col("value")).alias("header")))).alias("names"),
    )
    score = sum(F.coalesce(F.col(f"_t{i}"), F.lit(0)) for i in range(len(HEADER_TOKENS)))
    best = per_row.groupBy("source").agg(
        F.max(F.struct(score.alias("score"), (-F.col("_row")).alias("neg_row"), F.array_sort("names").alias("names"))).alias("b"))
    earlier = lambda name, i: F.size(F.filter(F.slice("b.names", 1, i), lambda left: left.header == name.header))
    numbered = F.transform("b.names", lambda name, i: F.struct(
        name.col_idx.alias("col_idx"),
        F.concat(name.header, F.when(earlier(name, i) > 0, F.concat(F.lit("."), earlier(name, i))).otherwise("")).alias("header")))
    is_header = F.col("b.score") >= HEADER_MIN_SCORE
    return best.select(
        "source", F.when(is_header, -F.col("b.neg_row")).cast("int").alias("header_row"),
        F.col("b.score").cast("int").alias("score"), F.when(is_header, numbered).alias("columns"))


def detect_header_rows(cells: DataFrame) -> DataFrame:
    """Per workbook with a quote sheet: the best header score and the earliest row reaching it
    (NULL when the score is below 2). Only the first fifty rows are searched."""
    return workbook_layouts(cells).drop("columns")


def _by_column(entries: Column, value: str) -> Column:
    """Map from column index to a field of the entries."""
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e.col_idx, e[value])))


def data_cells(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Quote-sheet cells below their workbook's header row (copies included), each with the
    ``header`` and the canonical ``field`` of its column, and the workbook's ``bound`` fields."""
    bindings = field_bindings(F.col("columns"))
    bits = F.aggregate("bindings", F.lit(0), lambda bits, b: bits + F.pow(F.lit(2), b.field_order).cast("int"))
    found = layouts.filter(F.col("header_row").isNotNull()).withColumn("bindings", bindings).select(
        "source", "header_row", _by_column(F.col("columns"), "header").alias("_headers"),
        _by_column(F.col("bindings"), "field").alias("_fields"), bits.alias("bound"))
    below = sheet_cells(cells, QUOTE_SHEET).join(found, on="source", how="inner").filter(F.col("row_idx") > F.col("header_row"))
    return below.select(
        "source", "row_idx", "col_idx", "kind", "value",
        F.try_element_at("_headers", F.col("col_idx")).alias("header"),
        F.try_element_at("_fields", F.col("col_idx")).alias("field"), "bound")


def filled_rows(below: DataFrame) -> DataFrame:
    """The cells of rows in which at least one cell has a value, each once."""
    in_row = Window.partitionBy("source", "row_idx")
    filled = below.withColumn("_filled", F.max(has_value(F.col("value"))).over(in_row)).filter("_filled").drop("_filled")
    return filled.dropDuplicates(["source", "row_idx", "col_idx"])


def promote_headers(cells: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Every quote-sheet cell below its workbook's header row, once, named by its column's header
    ('Unnamed: c' for a column whose header cell is missing or empty). Rows without any value are
    left out."""
    below = data_cells(cells, workbook_layouts(cells) if layouts is None else layouts)
    return filled_rows(below).select(
        "source", "row_idx", "col_idx",
        F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), F.col("col_idx").cast("string"))).alias("header"),
        "kind", "value",
    )


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@lru_cache(maxsize=1)
def _alias_keys() -> dict[str, str]:
    """The matching key of every alias."""
    aliases = [alias for _, aliases in QUOTE_FIELDS for alias in aliases]
    keys = F.transform(F.array(*map(F.lit, aliases)), normalize_key)
    return dict(zip(aliases, SparkSession.active().range(1).select(keys).first()[0]))


def _alias_table() -> Column:
    """Array literal of (field_order, field, alias_order, normalized alias), as one SQL expression."""
    items = ", ".join(
        f"named_struct('field_order', {fi}, 'field', {_sql_text(field)}, "
        f"'alias_order', {ai}, 'alias', {_sql_text(_alias_keys()[alias])})"
        for fi, (field, aliases) in enumerate(QUOTE_FIELDS)
        for ai, alias in enumerate(aliases)
    )
    return F.expr(f"array({items})")


def field_bindings(columns: Column) -> Column:
    """Bind a workbook's columns, an array of (col_idx, header), to canonical fields: an array of
    (field_order, field, col_idx, header).

    For each field, the first alias (in priority order) that some column equals or contains decides;
    an exact match beats a containing one, and the leftmost column wins. When a later field binds a
    column already bound, the later field keeps it and the earlier field is unbound.
    """
    keyed = F.transform(columns, lambda c: F.struct(c.col_idx.alias("col_idx"), c.header.alias("header"), normalize_key(c.header).alias("key")))
    matches = F.array_sort(F.flatten(F.transform(keyed, lambda c: F.transform(
        F.filter(_alias_table(), lambda a: F.contains(c.key, a["alias"])),
        lambda a: F.struct(a.field_order.alias("field_order"), a.alias_order.alias("alias_order"), (c.key != a["alias"]).alias("inexact"),
                           c.col_idx.alias("col_idx"), a.field.alias("field"), c.header.alias("header"))))))
    # Matches lie in order of preference within each field: fold them to the first of every field,
    # where a later field replaces an earlier one in the same column.
    chosen = F.aggregate(
        matches, F.filter(matches, lambda m: F.lit(False)),
        lambda kept, m: F.when(F.exists(kept, lambda k: k.field_order == m.field_order), kept).otherwise(F.array_append(kept, m)))
    return F.transform(
        F.filter(chosen, lambda m: ~F.exists(chosen, lambda k: (k.col_idx == m.col_idx) & (k.field_order > m.field_order))),
        lambda m: F.struct(m.field_order.alias("field_order"), m.field.alias("field"), m.col_idx.alias("col_idx"), m.header.alias("header")))


def conform_quote_schema(names: DataFrame) -> DataFrame:
    """Bind header names ``(source, col_idx, header)`` to canonical fields (see :func:`field_bindings`)."""
    columns = names.groupBy("source").agg(F.collect_list(F.struct("col_idx", "header")).alias("columns"))
    return bound_columns(columns)


def bound_columns(layouts: DataFrame) -> DataFrame:
    """One row per bound field of each workbook: its column and header."""
    return layouts.select("source", F.explode(field_bindings(F.col("columns"))).alias("b")).select(
        "source", "b.field", F.col("b.col_idx").cast("int").alias("col_idx"), "b.header")


def _bound(field: str) -> Column:
    return F.coalesce(F.col(f"bound_{field}"), F.lit(False))


def derived_flags() -> dict[str, Column]:
    """Whether each cost field exists in the workbook, bound or derivable from bound fields."""
    has_tco_kg = _bound("tco_kg") | _bound("current_price")
    has_pv_kg = _bound("pv_kg") | has_tco_kg
    return {
        "has_tco_kg": has_tco_kg,
        "has_pv_kg": has_pv_kg,
        "has_tco_m2": _bound("tco_m2") | (has_tco_kg & _bound("gsm")),
        "has_pv_m2": _bound("pv_m2") | (has_pv_kg & _bound("gsm")),
    }


def offer_rows(cells: DataFrame) -> DataFrame:
    """One row per data row of :func:`data_cells` with a value, with every canonical field typed.

    Numeric cells: numbers as they are, text by the amount rule (dots repaired), datetimes NULL.
    Text fields: the cell value unchanged. Price date: a datetime cell's value, or text in one of
    the two date forms. Unbound fields are NULL; ``present_<field>`` tells whether the row has a
    cell in the bound column, and ``bound_<field>`` whether the workbook has the field.
    """
    cells = parse_amounts(cells, {"_text_amount": "value"}, repair_dots=True)
    cells = parse_dates(cells, {"_text_date": "value"}, serials=False)
    cells = cells.withColumns({
        "_amount": F.when(F.col("kind") == "number", F.col("value").try_cast("double"))
        .when(F.col("kind") == "text", F.col("_text_amount")),
        "_date": F.when(F.col("kind") == "datetime", F.col("value").try_cast("timestamp_ntz"))
        .when(F.col("kind") == "text", F.col("_text_date")),
    })
    field = F.col("field")
    rows = cells.groupBy("source", "row_idx").agg(
        *[F.max(F.when(field == f, F.col("_amount"))).alias(f) for f in NUMERIC_FIELDS],
        *[F.max(F.when(field == f, F.col("value"))).alias(f) for f in TEXT_FIELDS],
        F.max(F.when(field == DATE_FIELD, F.col("_date"))).alias(DATE_FIELD),
        *[F.max(field == f).alias(f"present_{f}") for f in ("paper_type", "supplier")],
        F.max("bound").alias("bound"), F.max(has_value(F.col("value"))).alias("_filled"),
    )
    flags = {f"bound_{f}": F.col("bound").bitwiseAND(1 << i) != 0 for i, f in enumerate(FIELD_NAMES)}
    return rows.filter("_filled").withColumns(flags).drop("_filled", "bound")


def derive_costs(rows: DataFrame) -> DataFrame:
    """Fill cost fields the workbook lacks, in order: tco_kg from current_price, pv_kg from tco_kg,
    tco_m2 = tco_kg * (gsm / 1000), pv_m2 = pv_kg * (gsm / 1000). Bound fields are never filled."""
    flags = derived_flags()
    out = rows.withColumn("tco_kg", F.when(_bound("tco_kg"), F.col("tco_kg"))
                          .when(_bound("current_price"), F.col("current_price")))
    out = out.withColumn("pv_kg", F.when(_bound("pv_kg"), F.col("pv_kg"))
                         .when(flags["has_tco_kg"], F.col("tco_kg")))
    out = out.withColumn("tco_m2", F.when(_bound("tco_m2"), F.col("tco_m2"))
                         .when(flags["has_tco_kg"] & _bound("gsm"), F.col("tco_kg") * (F.col("gsm") / 1000.0)))
    out = out.withColumn("pv_m2", F.when(_bound("pv_m2"), F.col("pv_m2"))
                         .when(flags["has_pv_kg"] & _bound("gsm"), F.col("pv_kg") * (F.col("gsm") / 1000.0)))
    return out.withColumns(flags)


class QuoteWorkbooks:
    """The shared intermediate tables of one run over a cell table, each built on first use: one
    layout row per workbook, the cells below the headers and the typed offers with derived costs.
    Offers take two scans of the cells, one for the layouts and one joined with them."""

    def __init__(self, cells: DataFrame, layouts: DataFrame | None = None):
        self.cells = cells
        if layouts is not None:
            self.layouts = layouts

    @cached_property
    def layouts(self) -> DataFrame:
        """Layout per workbook; pass a written copy to the constructor to reuse it."""
        return workbook_layouts(self.cells)

    @cached_property
    def headers(self) -> DataFrame:
        return self.layouts.drop("columns")

    @cached_property
    def bindings(self) -> DataFrame:
        return bound_columns(self.layouts)

    @cached_property
    def below(self) -> DataFrame:
        return data_cells(self.cells, self.layouts)

    @cached_property
    def offers(self) -> DataFrame:
        return derive_costs(offer_rows(self.below))

    def promoted(self) -> DataFrame:
        return promote_headers(self.cells, self.layouts)

    def clean(self) -> DataFrame:
        return clean_quotes(self.offers)

    def deduped(self) -> DataFrame:
        return dedupe_quotes(self.clean())


def quote_offers(cells: DataFrame) -> DataFrame:
    """All data rows of all quote workbooks, typed and with derived costs (before validation)."""
    return QuoteWorkbooks(cells).offers


def keep_offer() -> Column:
    """Validity of a typed offer row: paper type and supplier present where bound, and a price
    (current_price, or tco_kg when the workbook has no current price column)."""
    type_ok = ~_bound("paper_type") | F.coalesce(F.col("present_paper_type"), F.lit(False))
    supplier_ok = ~_bound("supplier") | F.coalesce(F.col("present_supplier"), F.lit(False))
    price_ok = (
        F.when(_bound("current_price"), F.col("current_price").isNotNull())
        .when(_bound("tco_kg"), F.col("tco_kg").isNotNull())
        .otherwise(F.lit(True))
    )
    return type_ok & supplier_ok & price_ok


def clean_quotes(offers: DataFrame) -> DataFrame:
    """Valid offers with the canonical columns (and the workbook flags, for deduplication)."""
    return offers.filter(keep_offer())


def number_repeats(offers: DataFrame, *within: str) -> DataFrame:
    """Number the offers of each workbook with the same key (``repeat``, newest first) and
    normalize their text keys; rows that differ in the columns ``within`` are told apart.

    The key is whichever of :data:`DEDUPE_KEY` the workbook has (absent fields are NULL in every
    row of the workbook, so they never split a group); a workbook with none of them keys on all
    fields but the price date. Ties: NULL dates last, then the smallest row index.
    """
    flags = derived_flags()
    has = {f: _bound(f) for f in DEDUPE_KEY}
    has["pv_kg"] = flags["has_pv_kg"]
    has["pv_m2"] = flags["has_pv_m2"]
    none_of_key = ~F.greatest(*[has[f] for f in DEDUPE_KEY])
    normalized = offers.withColumns({f: F.when(_bound(f), normalize_key(F.col(f))) for f in TEXT_FIELDS})
    others = {f"_k_{f}": F.when(none_of_key, F.col(f)) for f in ("bonus_ton", "tco_kg", "tco_m2", "working_days")}
    newest = Window.partitionBy("source", *within, *DEDUPE_KEY, *others).orderBy(
        F.col(DATE_FIELD).desc_nulls_last(), F.col("row_idx").asc())
    return normalized.withColumns(others).withColumn("repeat", F.row_number().over(newest)).drop(*others)


def dedupe_quotes(clean: DataFrame) -> DataFrame:
    """Newest row per workbook and offer key; text keys normalized in the output too."""
    return number_repeats(clean).filter(F.col("repeat") == 1).drop("repeat")


def extract_assumptions(cells: DataFrame) -> DataFrame:
    """The five cost assumptions of each workbook's assumptions sheet, from fixed cells."""
    sheet = parse_amounts(sheet_cells(cells, ASSUMPTIONS_SHEET), {"_text_amount": "value"}, repair_dots=True)
    amount = (
        F.when(F.col("kind") == "number", F.col("value").try_cast("double"))
        .when(F.col("kind") == "text", F.col("_text_amount"))
    )
    return sheet.groupBy("source").agg(*[
        F.max(F.when((F.col("row_idx") == r) & (F.col("col_idx") == c), amount)).alias(name)
        for name, r, c in ASSUMPTION_CELLS
    ])
