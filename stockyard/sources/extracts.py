"""Dated CSV holding extracts stored as whole files in a text column.

Each extract is split into lines inside the JVM (``posexplode`` of the file
text), so a large extract fans out over rows instead of being parsed by one
Python call.  Fields split on commas outside double quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.operators.dedup import keep_first
from stockyard.schemas import HOLDING_COLUMNS
from stockyard.session import path_exists

LINE_BREAK = r"\r?\n"
# A comma followed by an even number of double quotes up to the end of the line.
UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def latest_extracts(extracts: DataFrame) -> DataFrame:
    """Per file name only the extract with the highest id (a rerun rewrites its file)."""
    return keep_first(extracts, ["file_name"], [F.col("extract_id").desc()])


def split_fields(line: Column) -> Column:
    """CSV fields of a line, surrounding quotes removed and doubled quotes unescaped.

    A line without any double quote is split on plain commas; only quoted
    lines pay for the quote-aware pattern.
    """
    quoted = F.transform(
        F.split(line, UNQUOTED_COMMA),
        lambda f: F.when(
            f.rlike(r'^".*"$'), F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
        ).otherwise(f),
    )
    return F.when(F.instr(line, '"') == 0, F.split(line, ",")).otherwise(quoted)


def _header(text: Column) -> Column:
    # The header is cut from the start of the text only, so exploding a large
    # file never re-reads the whole text for each of its lines.
    return F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")


def _lines(extracts: DataFrame, *per_file: Column) -> DataFrame:
    """Data lines of each extract (header and blank lines dropped) with ``per_file`` columns.

    ``per_file`` is projected before the explode, so it is evaluated once per
    extract rather than once per line.
    """
    files = extracts.select("extract_id", *per_file, "csv_text")
    kept = [c for c in files.columns if c != "csv_text"]
    return files.select(
        *kept, F.posexplode(F.split(F.col("csv_text"), LINE_BREAK)).alias("__n", "__line")
    ).where((F.col("__n") > 0) & (F.col("__line") != ""))


def header_names(header: Column) -> Column:
    """Header fields trimmed, lower-cased, inner spaces turned into underscores."""
    return F.transform(
        split_fields(header), lambda h: F.regexp_replace(F.lower(F.trim(h)), r"\s+", "_")
    )


def _cell(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _quantity(c: Column) -> Column:
    return _cell(c).try_cast(T.DecimalType(22, 4))


def read_holdings_by_name(extracts: DataFrame) -> DataFrame:
    """Holding rows matched to columns by header name.

    A line with more fields than its header is skipped, a shorter one is
    padded with NULL; a column absent from the header is '' in every row;
    blank cells become NULL.  The header is parsed once per extract: each
    line carries only the field count of its header and the position of
    every column in it.
    """
    names = header_names(_header(F.col("csv_text")))
    per_file = [F.size(names).alias("__width")] + [
        F.array_position(names, c).cast("int").alias(f"__pos_{c}") for c in HOLDING_COLUMNS
    ]
    lines = _lines(extracts, *per_file).select(
        "__width", *[f"__pos_{c}" for c in HOLDING_COLUMNS], split_fields(F.col("__line")).alias("__f")
    )
    lines = lines.where(F.size("__f") <= F.col("__width"))
    cols = []
    for c in HOLDING_COLUMNS:
        pos = F.col(f"__pos_{c}")
        cell = F.try_element_at(F.col("__f"), pos)
        value = F.when(pos > 0, _quantity(cell) if c == "quantity" else _cell(cell))
        if c != "quantity":
            value = value.otherwise(F.lit(""))
        cols.append(value.alias(c))
    return lines.select(*cols)


def read_holdings_by_position(extracts: DataFrame) -> DataFrame:
    """Holding rows by field position into the fixed six columns; lines over six fields are skipped."""
    lines = _lines(extracts).select(split_fields(F.col("__line")).alias("__f"))
    lines = lines.where(F.size("__f") <= len(HOLDING_COLUMNS))
    cols = []
    for i, c in enumerate(HOLDING_COLUMNS, start=1):
        cell = F.try_element_at(F.col("__f"), F.lit(i))
        cols.append((_quantity(cell) if c == "quantity" else _cell(cell)).alias(c))
    return lines.select(*cols)


EXTRACT_SCHEMA = "extract_id bigint, file_name string, csv_text string"


def extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files under ``path`` as extract rows (one row per file; none if ``path`` is absent).

    Each file is read whole, so a quoted field may hold a line break's
    neighbours without a file being split between tasks.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], EXTRACT_SCHEMA)
    files = spark.read.text(path, wholetext=True)
    name = F.col("_metadata.file_path")
    return files.select(F.xxhash64(name).alias("extract_id"), name.alias("file_name"), F.col("value").alias("csv_text"))


def read_holdings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Holding rows of the CSV files under ``path``, matched by header name (see ``read_holdings_by_name``)."""
    return read_holdings_by_name(extract_files(spark, path))


def read_holdings_csv_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Holding rows of the CSV files under ``path`` by field position, lines over six fields skipped."""
    return read_holdings_by_position(extract_files(spark, path))
