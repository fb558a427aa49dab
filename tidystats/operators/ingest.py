"""From raw workbook rows to the long fact table.

A workbook row is ``(source_path, sheet, row_no, cells)``; row 1 of a sheet is
its header. Only sheets whose name starts with the data-sheet prefix are
read. The header says which cell holds which field of the long format;
columns are matched by trimmed, case-sensitive name, so the same job reads
sheets whose columns come in any order, are padded, or are partly missing.

Header positions are computed per header row with array functions (no
explode), and joined back to the data rows on ``(source_path, sheet)``. The
header side has one small row per sheet. After a count shows it within
``HEADER_BROADCAST_ROWS`` it is broadcast, so the data rows (the large side,
cells included) are joined where they are read, without a shuffle, however
many rows one sheet holds. Beyond that bound both sides are shuffled and a
sheet holding a large share of all rows is split by adaptive skew-join
handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystats.functions.cells import (cell_at, cell_text_at, decode_trimmed_value, decode_trimmed_year, decode_value,
                                       decode_year)
from tidystats.functions.text import utrim
from tidystats.operators.quality import repeated_rows
from tidystats.operators.relate import broadcast_if_small

SHEET_KEY = ["source_path", "sheet"]
ROW_KEY = ["source_path", "sheet", "row_no"]

# Header names of the long format and the field each one fills.
HEADER_FIELDS = {
    "region_pos": "Gebiet",
    "value_pos": "Wert",
    "measure_pos": "Wertmerkmal",
    "year_pos": "Jahr",
    "unit_pos": "Masseinheit",
    "statistic_pos": "Statistik_Name",
}
DIMENSION_PREFIX = "Merkmal_"
POSITION_COLUMNS = list(HEADER_FIELDS) + ["dim1_pos", "dim2_pos"]

# Largest number of sheets whose header positions are broadcast to the tasks
# reading the data rows (about 100 bytes per sheet).
HEADER_BROADCAST_ROWS = 2_000_000


def is_selected(sheet: Column | str, prefix: str) -> Column:
    """The sheet name starts with ``prefix`` (case-sensitive, untrimmed)."""
    s = F.col(sheet) if isinstance(sheet, str) else sheet
    return s.startswith(prefix)


def table_code_of(sheet: Column | str) -> Column:
    """Table code: the sheet name with every ``csv-`` removed."""
    s = F.col(sheet) if isinstance(sheet, str) else sheet
    return F.replace(s, F.lit("csv-"), F.lit(""))


def sheet_select(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows of data sheets only, with their table code (every ``csv-`` removed)."""
    return (rows.filter(is_selected("sheet", prefix))
            .withColumn("table_code", table_code_of("sheet")))


def text_clean(df: DataFrame, cols: list[str], blank_as_null: bool = False) -> DataFrame:
    """Trim Unicode white space from ``cols``.

    NULL becomes ``''``; with ``blank_as_null`` a blank value becomes NULL
    instead (as for the breakdown columns).
    """
    out = df
    for c in cols:
        t = F.coalesce(utrim(c), F.lit(""))
        out = out.withColumn(c, F.when(t != "", t) if blank_as_null else t)
    return out


def header_names(cells: Column | str = "cells") -> Column:
    """Header cell texts trimmed of Unicode white space, NULL text kept."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.transform(c, lambda cell: utrim(cell.getField("text")))


def _last_position(names: Column, name: str) -> Column:
    return F.array_max(F.transform(names, lambda n, i: F.when(n == F.lit(name), i + 1)))


def _has(names: Column, name: str) -> Column:
    return F.coalesce(F.exists(names, lambda n: n == F.lit(name)), F.lit(False))


def header_usable(names: Column) -> Column:
    """The header has both a region (``Gebiet``) and a value (``Wert``) column."""
    return _has(names, HEADER_FIELDS["region_pos"]) & _has(names, HEADER_FIELDS["value_pos"])


def header_rows(rows: DataFrame, prefix: str) -> DataFrame:
    """One header row per selected sheet that has a row 1 (copies collapse)."""
    heads = rows.filter((F.col("row_no") == 1) & is_selected("sheet", prefix))
    return heads.dropDuplicates(SHEET_KEY)


def header_layout(rows: DataFrame, prefix: str) -> DataFrame:
    """Per selected sheet with a header: its positions and whether it is usable.

    Positions are 1-based; for a repeated name the last one counts. The first
    two ``Merkmal_*`` columns in header order are the two dimensions.
    """
    heads = header_rows(rows, prefix).select(*SHEET_KEY, header_names("cells").alias("names"))
    dims = F.filter(
        F.transform(F.col("names"), lambda n, i: F.when(n.startswith(DIMENSION_PREFIX), i + 1)),
        lambda p: p.isNotNull())
    return heads.select(
        *SHEET_KEY,
        table_code_of("sheet").alias("table_code"),
        *[_last_position(F.col("names"), name).alias(col) for col, name in HEADER_FIELDS.items()],
        F.get(dims, 0).alias("dim1_pos"),
        F.get(dims, 1).alias("dim2_pos"),
        header_usable(F.col("names")).alias("usable"),
    )


def header_align(rows: DataFrame, prefix: str) -> DataFrame:
    """Positions of every canonical field for each usable data sheet."""
    layout = header_layout(rows, prefix)
    return layout.filter("usable").select(*SHEET_KEY, "table_code", *POSITION_COLUMNS)


def _broadcast_layout(layout: DataFrame, rows: DataFrame, prefix: str) -> DataFrame:
    """A per-sheet layout marked for broadcast when the sheets are few enough.

    The count reads only the sheet keys of header rows, never the cells.
    """
    sheets = header_rows(rows, prefix).select(*SHEET_KEY)
    return broadcast_if_small(layout, HEADER_BROADCAST_ROWS, bound=sheets)


def data_rows(rows: DataFrame, prefix: str) -> DataFrame:
    """Data rows (row_no > 1) of usable sheets joined with their header positions.

    Repeated deliveries of a row stay repeated; the per-row reports drop
    copies after narrowing each row to what they report, so the cells are
    never shuffled.
    """
    body = rows.filter((F.col("row_no") > 1) & is_selected("sheet", prefix))
    layout = _broadcast_layout(header_align(rows, prefix), rows, prefix)
    return body.join(layout, on=SHEET_KEY, how="inner")


def value_decode(rows: DataFrame, prefix: str) -> DataFrame:
    """Each distinct data row's value cell as a number or a missing-value flag.

    Copies of a row share its cells, so dropping copies after decoding gives
    the same rows as before it.
    """
    decoded = decode_value(cell_at("cells", "value_pos"))
    return data_rows(rows, prefix).select(
        *ROW_KEY, decoded.getField("value").alias("value"),
        decoded.getField("value_flag").alias("value_flag")).distinct()


def year_decode(rows: DataFrame, prefix: str) -> DataFrame:
    """Each distinct data row's year as an integer when its text is plain digits."""
    return data_rows(rows, prefix).select(
        *ROW_KEY, decode_year(cell_at("cells", "year_pos")).alias("year")).distinct()


def unparsed_value_texts(rows: DataFrame, prefix: str) -> DataFrame:
    """Distinct trimmed value texts that cannot be read as numbers, with counts.

    Each distinct row counts once: the unparsed rows are narrowed to their
    key and text, and copies collapse before the texts are counted.
    """
    cell = cell_at("cells", "value_pos")
    flagged = data_rows(rows, prefix).select(
        *ROW_KEY, decode_value(cell).getField("value_flag").alias("flag"),
        utrim(cell.getField("text")).alias("raw_text"))
    distinct_rows = (flagged.filter(F.col("flag") == "unparsed")
                     .select(*ROW_KEY, "raw_text").distinct())
    return (distinct_rows.groupBy("raw_text")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.count_distinct("source_path").alias("n_workbooks")))


def tidy_observations(rows: DataFrame, prefix: str, with_text: bool = False) -> DataFrame:
    """Long fact rows from workbook rows: one per data row with a non-blank region.

    Repeated input rows stay repeated. Text is trimmed of Unicode white space;
    statistic and measure are '' when blank or absent, unit '' when blank and
    NULL when the sheet has no unit column, dimensions NULL when blank or
    absent. Year and value follow the cell decoding rules. ``with_text`` adds the
    sheet and the value cell's trimmed text (``raw_text``), to review values with.
    """
    # Every text is trimmed once, in a step of its own. In one step with what is made of it, each use
    # would trim it again, and the code generated for a row would grow too large to be compiled.
    texts = {name: cell_text_at("cells", f"{name}_pos").alias(f"{name}_text")
             for name in ("statistic", "region", "dim1", "dim2", "measure", "year", "unit", "value")}
    trimmed = data_rows(rows, prefix).select(
        "source_path", "sheet", "row_no", "table_code", "unit_pos", *texts.values(),
        cell_at("cells", "value_pos").getField("num").alias("num"))
    decoded = decode_trimmed_value(F.col("value_text"), F.col("num"))
    kept = trimmed.filter(F.coalesce("region_text", F.lit("")) != "")
    return kept.select(
        "source_path",
        "row_no",
        "table_code",
        F.coalesce("statistic_text", F.lit("")).alias("statistic"),
        F.col("region_text").alias("region"),
        F.when(F.col("dim1_text") != "", F.col("dim1_text")).alias("dimension_1"),
        F.when(F.col("dim2_text") != "", F.col("dim2_text")).alias("dimension_2"),
        F.coalesce("measure_text", F.lit("")).alias("measure"),
        decode_trimmed_year(F.col("year_text")).alias("year"),
        F.when(F.col("unit_pos").isNotNull(), F.coalesce("unit_text", F.lit(""))).alias("unit"),
        decoded.getField("value").alias("value"),
        decoded.getField("value_flag").alias("value_flag"),
        *(["sheet", F.col("value_text").alias("raw_text")] if with_text else []),
    )


def sheet_inventory(rows: DataFrame, prefix: str) -> DataFrame:
    """Every sheet of every workbook: selected, usable and its distinct data rows."""
    names = header_names("cells")
    per_sheet = rows.groupBy(*SHEET_KEY).agg(
        F.max(F.when(F.col("row_no") == 1, header_usable(names))).alias("__header_ok"),
        F.count_distinct(F.when(F.col("row_no") > 1, F.col("row_no"))).alias("data_rows"),
    )
    selected = is_selected("sheet", prefix)
    return per_sheet.select(
        *SHEET_KEY, selected.alias("selected"),
        F.when(selected, table_code_of("sheet")).alias("table_code"),
        (selected & F.coalesce(F.col("__header_ok"), F.lit(False))).alias("usable"),
        "data_rows")


def sheet_header_variants(rows: DataFrame, prefix: str) -> DataFrame:
    """Distinct header layouts of data sheets with how many sheets use each."""
    heads = header_rows(rows, prefix).select(header_names("cells").alias("header"))
    return (heads.groupBy("header").agg(F.count(F.lit(1)).alias("n_sheets"))
            .withColumn("usable", header_usable(F.col("header"))))


def ingest_quarantine(rows: DataFrame, prefix: str) -> DataFrame:
    """Each distinct workbook row the load leaves out, with the first reason.

    Reasons in order: ``not_selected``, ``header``, ``missing_columns``,
    ``blank_region``. Every row is tagged where it is read (the header
    layout is broadcast within the sheet bound); copies of a row share its
    cells and so its reason, and only the narrow ``(key, reason)`` rows of
    left-out rows are shuffled to collapse the copies (a hash aggregate,
    combined map-side).
    """
    layout = header_layout(rows, prefix).select(*SHEET_KEY, "usable", "region_pos")
    tagged = rows.join(_broadcast_layout(layout, rows, prefix), on=SHEET_KEY, how="left")
    region = F.coalesce(cell_text_at("cells", "region_pos"), F.lit(""))
    reason = (F.when(~is_selected("sheet", prefix), F.lit("not_selected"))
              .when(F.col("row_no") <= 1, F.lit("header"))
              .when(~F.coalesce(F.col("usable"), F.lit(False)), F.lit("missing_columns"))
              .when(region == "", F.lit("blank_region")))
    left_out = (tagged.select(*ROW_KEY, reason.alias("reason"))
                .filter(F.col("reason").isNotNull()))
    return left_out.distinct()


def repeated_sheet_rows(rows: DataFrame) -> DataFrame:
    """Per workbook and sheet: rows delivered more than once and the extra copies."""
    return repeated_rows(rows, ROW_KEY, SHEET_KEY, "repeated_rows", "extra_copies")
