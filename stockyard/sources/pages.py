"""Stored scraped pages: the symbol drop-down and the transposed broker tables.

Parsing is regular expressions plus higher-order array functions, all inside
the JVM: pages are not well-formed XML, so ``xpath`` cannot read them, and a
per-row Python parser would leave whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE_EDGES = r"^\s+|\s+$"
TAG = r"<[^>]*>"


def clean_text(c: Column) -> Column:
    """Tag-free text with surrounding blanks, tabs and newlines removed."""
    return F.regexp_replace(F.regexp_replace(c, TAG, ""), SPACE_EDGES, "")


def _class_attr(name: str) -> str:
    return rf"""class\s*=\s*["'](?:[^"']*\s)?{name}(?:\s[^"']*)?["']"""


OPTION_LIST = rf"(?is)<ul[^>]*{_class_attr('select2-results__options')}[^>]*>(.*?)</ul>"
OPTION_ITEM = rf"(?is)<li[^>]*{_class_attr('select2-results__option')}[^>]*>(.*?)</li>"


def parse_symbol_list(pages: DataFrame, html: str = "html") -> DataFrame:
    """Symbols of every drop-down page in document order, numbered 1.. among kept entries.

    Entries are trimmed; empty ones and any containing 'Select Symbol' are dropped.
    """
    block = F.regexp_extract(F.col(html), OPTION_LIST, 1)
    items = F.regexp_extract_all(block, F.lit(OPTION_ITEM), 1)
    kept = F.filter(
        F.transform(items, clean_text), lambda s: (s != "") & ~s.contains("Select Symbol")
    )
    exploded = pages.select("page_id", "fetched_at", F.posexplode(kept).alias("__pos", "symbol"))
    return exploded.select(
        "page_id",
        F.col("fetched_at").cast("timestamp_ntz"),
        (F.col("__pos") + 1).cast("int").alias("position"),
        "symbol",
    )


ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
HEADER = r"(?is)<th[^>]*>(.*?)</th>"
CELL = r"(?is)<td[^>]*>(.*?)</td>"
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def table_columns(html: Column) -> Column:
    """The header rows of a transposed table as ``array<struct<h, cells>>``.

    Every ``tr`` with a ``th`` becomes (header text, its ``td`` texts); rows
    without ``th`` are ignored and a repeated header keeps its last row.
    """
    rows = F.regexp_extract_all(html, F.lit(ROW), 1)
    with_header = F.filter(rows, lambda r: r.rlike("(?i)<th[\\s>]"))
    parsed = F.transform(
        with_header,
        lambda r: F.struct(
            clean_text(F.regexp_extract(r, HEADER, 1)).alias("h"),
            F.transform(F.regexp_extract_all(r, F.lit(CELL), 1), clean_text).alias("cells"),
        ),
    )
    none = F.array().cast("array<struct<h:string,cells:array<string>>>")
    # One pass: each row takes the place of an earlier one with the same header.
    return F.aggregate(parsed, none, lambda kept, x: F.concat(F.filter(kept, lambda y: ~y["h"].eqNullSafe(x["h"])), F.array(x)))


def uneven(columns: Column) -> Column:
    """Whether the header rows of a table have different cell counts."""
    sizes = F.transform(columns, lambda x: F.size(x["cells"]))
    return F.coalesce(F.array_min(sizes) != F.array_max(sizes), F.lit(False))


def column_cells(columns: Column, header: str) -> Column:
    """Cells of the (last) row whose header is ``header``; NULL if there is none."""
    return F.try_element_at(F.filter(columns, lambda x: x["h"] == header), F.lit(1))["cells"]


def plain_quantity(cell: Column) -> Column:
    """A cell as a number when it is plain signed decimal text, else NULL ('1,200' is NULL)."""
    return F.when(cell.rlike(PLAIN_NUMBER), cell.try_cast(T.DecimalType(22, 4)))


def _side_rows(columns: Column, side: str) -> Column:
    brokers = column_cells(columns, "Broker")
    qty = column_cells(columns, "Quantity")
    n = F.greatest(F.coalesce(F.size(brokers), F.lit(0)), F.coalesce(F.size(qty), F.lit(0)))
    idx = F.sequence(F.lit(0), n - 1)
    return F.when(
        n > 0,
        F.transform(
            idx,
            lambda i: F.struct(
                F.try_element_at(brokers, i + 1).alias("broker"),
                plain_quantity(F.try_element_at(qty, i + 1)).alias("quantity"),
                F.lit(side).alias("type"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<broker:string,quantity:decimal(22,4),type:string>>"))


def parse_broker_pages(pages: DataFrame) -> DataFrame:
    """Each stored page with its buyer and seller tables parsed into header rows.

    Parsing is the expensive step; a job that needs both the rejects and the
    rows writes this frame once and derives both from it.
    """
    return pages.select(
        "page_id",
        "symbol",
        "period_range",
        F.col("scraped_at").cast("timestamp_ntz").alias("scraped_at"),
        table_columns(F.col("buyer_html")).alias("buy_columns"),
        table_columns(F.col("seller_html")).alias("sell_columns"),
    )


def rejects_of_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed pages whose buyer or seller table has header rows of unequal length."""
    bad_buy, bad_sell = uneven(F.col("buy_columns")), uneven(F.col("sell_columns"))
    return parsed.where(bad_buy | bad_sell).select(
        "page_id",
        "symbol",
        "scraped_at",
        F.when(bad_buy, F.lit("buyer")).otherwise(F.lit("seller")).alias("side"),
    )


def holdings_of_parsed(parsed: DataFrame) -> DataFrame:
    """Raw holding rows of every parsed page that is not rejected, buyer rows then seller rows."""
    kept = parsed.where(~uneven(F.col("buy_columns")) & ~uneven(F.col("sell_columns")))
    rows = F.concat(_side_rows(F.col("buy_columns"), "Buy"), _side_rows(F.col("sell_columns"), "Sell"))
    exploded = kept.select(
        "symbol", F.trim(F.col("period_range")).alias("period_range"), "scraped_at", F.inline(rows)
    )
    return exploded.select("broker", "quantity", "type", "symbol", "period_range", "scraped_at")


def broker_page_rejects(pages: DataFrame) -> DataFrame:
    """Pages whose buyer or seller table has header rows of unequal length."""
    return rejects_of_parsed(parse_broker_pages(pages))


def holdings_from_pages(pages: DataFrame) -> DataFrame:
    """Raw holding rows of every page that is not rejected, buyer rows then seller rows."""
    return holdings_of_parsed(parse_broker_pages(pages))
