"""Report specs and the shared report transform.

The three published reports differ only in data: which headers are parsed
how, which values decide that a page fails, renames and constant columns.
A :class:`ReportSpec` holds that; one transform serves all of them.

Per page (inside the page row, no shuffle): take the report's table, drop
its last row, cut texts to 255 characters, null the missing markers (not in
the Symbol column), parse the typed columns and decide whether the page
fails. Then rows are exploded, joined to the universe of the page's screen
snapshot (one copy per universe row of the same ticker) and numbered
``id`` 1..N per page in table row order, copies adjacent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optscreen.functions.parsing import (
    normalize_name,
    parse_currency,
    parse_expiry,
    parse_percent,
    parse_whole,
)
from optscreen.operators.html_tables import (
    cell,
    drop_last_row,
    null_markers_except,
    positions,
    truncate_cells,
)
from optscreen.operators.irregular_html import with_any_table
from optscreen.operators.joins import repeat_rows

TEXT, MONEY, PERCENT, EXPIRY, WHOLE = "text", "money", "percent", "expiry", "whole"

PARSERS = {MONEY: parse_currency, PERCENT: parse_percent, EXPIRY: parse_expiry, WHOLE: parse_whole}
_TYPES = {TEXT: "string", MONEY: "double", PERCENT: "double", EXPIRY: "timestamp", WHOLE: "bigint"}


@dataclass(frozen=True)
class Column_:
    header: str
    kind: str = TEXT
    checked: bool = False  # a non-null value that does not parse fails the page


@dataclass(frozen=True, eq=False)
class ReportSpec:
    name: str  # report value and table id
    target: str | None  # published table name
    columns: tuple[Column_, ...]
    renames: dict = field(default_factory=dict)
    constants: tuple[tuple[str, object, str], ...] = ()
    symbol_header: str = "Symbol"

    def out_name(self, header: str) -> str:
        n = normalize_name(header)
        return self.renames.get(n, n)

    @property
    def out_columns(self) -> list[str]:
        return [self.out_name(c.header) for c in self.columns] + [n for n, _, _ in self.constants]

    @property
    def checked_headers(self) -> list[str]:
        return [c.header for c in self.columns if c.checked]


_ACTIVE = (("is_active", True, "boolean"), ("is_featured", True, "boolean"))

CREDIT_SPREADS = ReportSpec(
    name="CreditSpreadFile",
    target="investing_credit_spread",
    columns=(
        Column_("Symbol"),
        Column_("Strategy"),
        Column_("Type"),
        Column_("Price", MONEY, True),
        Column_("Sell Strike"),
        Column_("Buy Strike"),
        Column_("Expiry"),
        Column_("Premium"),
        Column_("Width"),
        Column_("Prem/Width"),
        Column_("IV Rank", PERCENT, True),
        Column_("Earnings Date"),
    ),
    renames={"iv_rank": "rank"},
)

COVERED_CALLS = ReportSpec(
    name="coveredCalls",
    target="investing_covered_calls",
    columns=(
        Column_("Symbol"),
        Column_("Company"),
        Column_("Stock Price", MONEY, True),
        Column_("Strike"),
        Column_("Expiry", EXPIRY, True),
        Column_("Days", WHOLE),
        Column_("Premium"),
        Column_("Static Return"),
        Column_("If Called"),
        Column_("Volume", WHOLE),
        Column_("IV Rank"),
        Column_("Earnings Date"),
    ),
    constants=(("comment", "comment", "string"), ("on_date", " ", "string")) + _ACTIVE,
)

SHORT_PUTS = ReportSpec(
    name="shortPuts",
    target="investing_shortput",
    columns=(
        Column_("Symbol"),
        Column_("Company"),
        Column_("Stock Price", MONEY, True),
        Column_("Strike"),
        Column_("Expiry", EXPIRY, True),
        Column_("Days", WHOLE),
        Column_("Premium"),
        Column_("Return"),
        Column_("Annualized"),
        Column_("IV Rank"),
        Column_("Earnings Date"),
    ),
    constants=(("comment", " ", "string"), ("on_date", " ", "string")) + _ACTIVE,
)

# The shared transform without price parsing: only the expiry is parsed and
# checked. Applied to short put pages; nothing is written.
GENERIC = ReportSpec(
    name="shortPuts",
    target=None,
    columns=tuple(
        Column_(c.header, TEXT, False) if c.header == "Stock Price" else c for c in SHORT_PUTS.columns
    ),
    constants=SHORT_PUTS.constants,
)

SPECS = {s.name: s for s in (CREDIT_SPREADS, COVERED_CALLS, SHORT_PUTS)}


def spec_for(report: str) -> ReportSpec:
    """The spec of a known report name; any other name is rejected."""
    try:
        return SPECS[report]
    except KeyError:
        raise ValueError(f"unknown report {report!r}; known: {sorted(SPECS)}") from None


def cleaned_cells(pages: DataFrame, table_id: str | None = None) -> DataFrame:
    """Pages with their table's rows, last row dropped and cut to 255 characters.

    ``raw_cells`` keeps the cut texts as extracted (what staging writes);
    ``cells`` also has the missing markers nulled (what parsing reads).
    """
    t = with_any_table(pages, table_id).withColumn("raw_cells", truncate_cells(drop_last_row(F.col("cells"))))
    return t.withColumn("cells", null_markers_except(F.col("raw_cells"), F.col("headers")))


def _typed_row(spec: ReportSpec, row: Column) -> Column:
    fields = []
    for i, col in enumerate(spec.columns):
        raw = row[i]
        name = spec.out_name(col.header)
        if col.kind == TEXT:
            fields.append(raw.alias(name))
            continue
        parsed = PARSERS[col.kind](raw)
        fields.append(parsed.alias(name))
        if col.checked:
            fields.append((raw.isNotNull() & parsed.isNull()).alias(f"_bad_{name}"))
    return F.struct(*fields)


def typed_pages(pages: DataFrame, spec: ReportSpec) -> DataFrame:
    """Per page of ``spec``, its table without the last row, cut and typed by :func:`typed_tables`.

    ``raw_cells`` (the cut texts as extracted) is kept for staging.
    """
    own = cleaned_cells(pages.where(F.col("report") == F.lit(spec.name)), spec.name)
    return typed_tables(own.drop("cells"), spec)


def typed_tables(tables: DataFrame, spec: ReportSpec) -> DataFrame:
    """Typed ``rows`` of tables ``has_table, headers, raw_cells``, and whether the page has ``failed``.

    Missing markers become null before parsing. A page fails when it holds no
    table of the report, when that table has no header or when a checked column
    has a non-null value that does not parse.
    """
    bad_cols = [f"_bad_{spec.out_name(h)}" for h in spec.checked_headers]

    def row_bad(r: Column) -> Column:
        out = F.lit(False)
        for b in bad_cols:
            out = out | r.getField(b)
        return out

    names = F.array(*[F.lit(c.header) for c in spec.columns])
    # Each column is looked up once per page, and each cell once per row.
    t = tables.withColumn("_places", F.transform(names, lambda name: F.nullif(F.array_position("headers", name), F.lit(0)).cast("int")))
    own = F.transform("raw_cells", lambda r: F.transform("_places", lambda place: F.try_element_at(r, place)))
    t = t.withColumn("_cells", null_markers_except(own, names))
    t = t.withColumn("rows", F.transform("_cells", lambda r: _typed_row(spec, r)))
    failed = ~F.col("has_table") | (F.size("headers") == 0) | F.exists(F.col("rows"), row_bad)
    return t.withColumn("failed", failed).drop("_cells", "_places")


def failure_reason() -> Column:
    """Why a typed page fails: ``no_table``, ``no_header`` or ``bad_value``; null for the others."""
    return F.when(~F.col("has_table"), "no_table").when(F.size("headers") == 0, "no_header").when(F.col("failed"), "bad_value")


def first_bad_cell(spec: ReportSpec) -> Column:
    """The first cell of a typed page that does not parse: ``header, row_pos, text``."""

    def bad_cells(row: Column, i: Column) -> Column:
        def found(header: str) -> Column:
            text = cell(F.col("headers"), F.try_element_at("raw_cells", i + 1), header)
            return F.when(row.getField(f"_bad_{spec.out_name(header)}"), F.struct(F.lit(header).alias("header"), (i + 1).cast("int").alias("row_pos"), text.alias("text")))

        return F.array_compact(F.array(*[found(h) for h in spec.checked_headers]))

    return F.try_element_at(F.flatten(F.transform("rows", bad_cells)), F.lit(1))


def report_rows(typed: DataFrame, spec: ReportSpec) -> DataFrame:
    """Exploded rows of the pages that do not fail: page columns, ``row_pos``, fields."""
    names = [spec.out_name(c.header) for c in spec.columns]
    keep = [c for c in typed.columns if c not in ("rows", "headers", "failed", "has_table", "raw_cells")]
    # Exploding an empty array for failed pages, rather than filtering them,
    # keeps the optimizer from pushing the page check below the projections
    # and re-deriving the whole extraction inside the filter.
    rows = F.when(~F.col("failed"), F.col("rows"))
    return (
        positions(typed, rows, "_r", "_row", keep)
        .select(*keep, (F.col("_r") + 1).cast("int").alias("row_pos"), *[F.col("_row").getField(n).alias(n) for n in names])
    )


def number_copies(rows: DataFrame, copies: str = "copies", order: str = "row_pos") -> DataFrame:
    """Repeat each row ``copies`` times and number a page's rows ``id`` 1..N.

    ids follow table row order, and the copies of one row are adjacent. The
    running sum is taken over report rows (before the copies exist), in a
    window per page; a page is small, so no partition is skewed.
    """
    w = Window.partitionBy("page_id").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(copies).over(w) - F.col(copies)
    with_start = rows.where(F.col(copies) >= 1).withColumn("_start", start)
    out = with_start.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
    return out.withColumn("id", (F.col("_start") + F.col("_k")).cast("bigint")).drop("_start", "_k", copies)


def with_constants(df: DataFrame, spec: ReportSpec) -> DataFrame:
    return df.withColumns({n: F.lit(v).cast(t) for n, v, t in spec.constants})


def published_counts(rows: DataFrame, universe_counts: DataFrame, spec: ReportSpec) -> DataFrame:
    """How many rows :func:`publish_rows` gives per page, without making them."""
    sym = spec.out_name(spec.symbol_header)
    uc = universe_counts.select(F.col("scan_ts").alias("snap_ts"), F.col("symbol").alias(sym), "universe_rows")
    return rows.select("page_id", "snap_ts", sym).join(uc, ["snap_ts", sym]).groupBy("page_id").agg(F.sum("universe_rows").alias("rows"))


def publish_rows(
    rows: DataFrame,
    universe_counts: DataFrame,
    spec: ReportSpec,
    semi_join: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Report rows repeated per universe row of their snapshot and ticker, numbered.

    ``rows`` carries ``page_id``, ``snap_ts``, ``row_pos`` and the spec's
    fields. With ``semi_join`` a row is kept once if its ticker is in the
    universe at all, never repeated. Columns of ``rows`` named in ``keep`` stay.
    """
    sym = spec.out_name(spec.symbol_header)
    uc = universe_counts.select(
        F.col("scan_ts").alias("snap_ts"), F.col("symbol").alias(sym), "universe_rows"
    )
    joined = rows.join(uc, ["snap_ts", sym], "inner")
    copies = F.lit(1).cast("bigint") if semi_join else F.col("universe_rows")
    numbered = number_copies(joined.withColumn("copies", copies).drop("universe_rows"))
    out = with_constants(numbered, spec)
    return out.select("page_id", "id", *spec.out_columns, *keep)


__all__ = [
    "ReportSpec",
    "CREDIT_SPREADS",
    "COVERED_CALLS",
    "SHORT_PUTS",
    "GENERIC",
    "SPECS",
    "spec_for",
    "cleaned_cells",
    "typed_pages",
    "typed_tables",
    "report_rows",
    "publish_rows",
    "number_copies",
    "repeat_rows",
]
