"""Stored API responses: company-list and quote payloads.

Bodies are parsed as ``VARIANT`` (``try_parse_json``): invalid JSON becomes
NULL instead of failing, a JSON string keeps its exact text, and a JSON number
keeps its exact decimal value, so reading it as text never produces
scientific notation the way a string-typed ``from_json`` leaf does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.slicing import latest_slice
from stockyard.schemas import COMPANY_JSON_FIELDS, QUOTE_JSON_FIELDS, RAW_QUOTE_COLUMNS


def _field(element: Column, name: str, dtype: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", dtype)


def _elements(body: str, path: str) -> tuple[Column, Column]:
    """(array of variant elements under ``path`` or NULL, whether the body is valid)."""
    v = F.try_parse_json(F.col(body))
    arr = F.try_variant_get(v, path, "array<variant>")
    return arr, arr.isNotNull()


def invalid_payloads(payloads: DataFrame, path: str, id_col: str = "payload_id", body: str = "body") -> DataFrame:
    """Payloads whose body is not JSON holding an array at ``path``."""
    _, valid = _elements(body, path)
    return payloads.where(~valid).select(id_col)


def parse_companies(payloads: DataFrame, body: str = "body") -> DataFrame:
    """One raw company row per element of ``result`` in every valid body.

    A missing key or JSON null gives NULL; text keeps its exact value.
    """
    arr, valid = _elements(body, "$.result")
    elements = payloads.where(valid).select(F.explode(arr).alias("__e"))
    e = F.col("__e")
    return elements.select(
        _field(e, COMPANY_JSON_FIELDS["company_id"], "bigint").alias("company_id"),
        _field(e, COMPANY_JSON_FIELDS["company_name"], "string").alias("company_name"),
        _field(e, COMPANY_JSON_FIELDS["stock_symbol"], "string").alias("stock_symbol"),
        _field(e, COMPANY_JSON_FIELDS["sector_id"], "int").alias("sector_id"),
        _field(e, COMPANY_JSON_FIELDS["sector_name"], "string").alias("sector_name"),
    )


def latest_company_fetch(payloads: DataFrame) -> DataFrame:
    """The pages of the latest fetch: every payload with the maximum ``fetched_at``."""
    return latest_slice(payloads, "fetched_at")


def _number_text(element: Column, path: str) -> Column:
    """A field as text; a JSON number written with an exponent becomes plain decimal text of equal value."""
    text = _field(element, path, "string")
    plain = F.rtrim(F.rtrim(_field(element, path, "decimal(38,10)").cast("string"), F.lit("0")), F.lit("."))
    is_double = F.schema_of_variant(_field(element, path, "variant")) == "DOUBLE"
    return F.when(text.contains("E") & is_double, plain).otherwise(text)


def parse_quotes(payloads: DataFrame, body: str = "body") -> DataFrame:
    """One raw text quote row per element of ``result.stocks``, with the payload's ``fetched_at``.

    ``payload_id`` is kept so rejected rows can be traced to their page.
    """
    arr, valid = _elements(body, "$.result.stocks")
    elements = payloads.where(valid).select("payload_id", "fetched_at", F.explode(arr).alias("__e"))
    e = F.col("__e")
    cols = [_number_text(e, QUOTE_JSON_FIELDS[c]).alias(c) for c in RAW_QUOTE_COLUMNS]
    return elements.select("payload_id", *cols, F.col("fetched_at").cast("timestamp_ntz"))
