"""HTML tables inside a column of pages, parsed on the executors with regexes.

HTML is not XML (unquoted attributes, bare ``<br>``), so Spark's ``xpath``
cannot read these pages.  Scripts, styles and comments are removed first;
then tables, rows and cells are cut out with ``regexp_extract_all`` and
numbered with ``posexplode``.  Everything stays inside one page's row: no
shuffle.  Nested tables and rows without closing tags are not handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_grouped_number, strip_token, trim_unicode

HIDDEN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
TABLE = r"(?is)<table\b[^>]*>(.*?)</table\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL = r"(?is)<t[dh]\b[^>]*>.*?</t[dh]\s*>"
CELL_INNER = r"(?is)^<t[dh]\b[^>]*>(.*)</t[dh]\s*>$"

# Common character entities, in the order in which they can be replaced one by
# one (``&amp;`` last so that an escaped entity is not decoded twice).
ENTITIES = (
    ("&nbsp;", " "), ("&#160;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
    ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&"),
)


# Words inside a state's name that stay in lower case.
SMALL_WORDS = ("of",)


def visible_html(html: Column) -> Column:
    """Page text without scripts, styles and comments."""
    return F.regexp_replace(html, HIDDEN, "")


def decoded(text: Column) -> Column:
    """Named, decimal and hexadecimal character entities as the characters they stand for."""
    unescape = F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"),
                         F.replace(text, F.lit("&apos;"), F.lit("'")))
    return F.when(F.contains(text, F.lit("&")), unescape).otherwise(text)


def cell_text(cell: Column) -> Column:
    """Text of one ``<td>``/``<th>`` element: tags removed, entities decoded, trimmed."""
    inner = F.regexp_extract(cell, CELL_INNER, 1)
    text = F.regexp_replace(inner, r"<[^>]*>", "")
    return trim_unicode(F.replace(decoded(text), F.lit("\u00a0"), F.lit(" ")))


def is_header_cell(cell: Column) -> Column:
    return F.lower(F.regexp_extract(cell, r"(?is)^<(t[dh])", 1)) == "th"


def _cells(row_html: Column) -> Column:
    return F.regexp_extract_all(row_html, F.lit(CELL), 0)


def page_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per table: its index, its rows' inner HTML and the header texts.

    ``headers`` holds the texts of the first row when that row consists of
    ``th`` cells only, else null.
    """
    tables = pages.select(id_col, *keep, F.posexplode(
        F.regexp_extract_all(visible_html(F.col(html_col)), F.lit(TABLE), 1)).alias("table_index", "table_html"))
    rows = F.regexp_extract_all(F.col("table_html"), F.lit(ROW), 1)
    first = _cells(F.get(F.col("rows"), 0))
    all_th = (F.size(first) > 0) & F.forall(first, is_header_cell)
    return (tables.withColumn("rows", rows)
            .withColumn("first_texts", F.transform(first, cell_text))
            .withColumn("headers", F.when(all_th, F.col("first_texts")))
            .drop("table_html"))


def table_cells(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per cell of every table: position, header flag, header name and text."""
    tables = page_tables(pages, id_col, html_col)
    rows = tables.select(id_col, "table_index", "headers",
                         F.posexplode("rows").alias("row_index", "row_html"))
    cells = rows.select(id_col, "table_index", "row_index", "headers",
                        F.posexplode(_cells(F.col("row_html"))).alias("col_index", "cell"))
    return cells.select(
        id_col, F.col("table_index").cast("int"), F.col("row_index").cast("int"), F.col("col_index").cast("int"),
        is_header_cell(F.col("cell")).alias("is_header"),
        F.get(F.col("headers"), F.col("col_index")).alias("header"),
        cell_text(F.col("cell")).alias("text"))


def first_path_segment(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)", 1)


def state_from_url(url: Column) -> Column:
    """State name from the first path segment: hyphens become spaces, every word but "of" is capitalised."""
    seg = first_path_segment(url)
    name = F.initcap(F.replace(seg, F.lit("-"), F.lit(" ")))
    for word in SMALL_WORDS:
        name = F.replace(name, F.lit(f" {word.capitalize()} "), F.lit(f" {word} "))
    return F.when(seg != "", name)


def population_rows(pages: DataFrame, required: tuple[str, ...] = ("Rank", "County", "Population"),
                    footer: str = "Census Bur") -> DataFrame:
    """County populations from each page's first table headed Rank, County, Population.

    Rows after the header become ``(page_id, state, county, pop)``; the footer
    row (first cell containing ``footer``) is dropped; ``County`` is removed
    from names and thousands commas from numbers; a missing cell is null.  The
    table is picked inside the page's row, so no page is shuffled.
    """
    def header(table: Column) -> Column:
        first = _cells(F.get(F.regexp_extract_all(table, F.lit(ROW), 1), F.lit(0)))
        return F.when((F.size(first) > 0) & F.forall(first, is_header_cell), F.transform(first, cell_text))

    wanted = F.array(*map(F.lit, required))
    tables = F.regexp_extract_all(visible_html(F.col("html")), F.lit(TABLE), 1)
    fits = F.filter(tables, lambda table: F.coalesce(F.size(F.array_except(wanted, header(table))) == 0, F.lit(False)))
    rows = (pages.select("page_id", "url", F.get(fits, F.lit(0)).alias("table")).where("table is not null")
            .select("page_id", "url", header(F.col("table")).alias("header"),
                    F.posexplode(F.regexp_extract_all("table", F.lit(ROW), 1)).alias("row_index", "row_html"))
            .where("row_index >= 1"))
    texts = rows.withColumn("texts", F.transform(_cells(F.col("row_html")), cell_text))
    county_at = F.array_position(F.col("header"), "County") - 1
    pop_at = F.array_position(F.col("header"), "Population") - 1
    first_cell = F.get(F.col("texts"), 0)
    kept = texts.where(F.coalesce(~first_cell.contains(footer), F.lit(True)))
    return kept.select(
        "page_id", state_from_url(F.col("url")).alias("state"),
        strip_token(F.get(F.col("texts"), county_at.cast("int")), "County").alias("county"),
        parse_grouped_number(F.get(F.col("texts"), pop_at.cast("int"))).alias("pop"))
