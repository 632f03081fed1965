"""Hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL part of a surrogate key, so that NULL and '' differ.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-hex MD5 of the parts' text joined by '-', a NULL part replaced by a sentinel."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def md5_text(col: Column | str, null_as: str | None = None) -> Column:
    """Lower-hex MD5 of a text column, optionally hashing NULL as a fixed label."""
    c = F.col(col) if isinstance(col, str) else col
    if null_as is not None:
        c = F.coalesce(c, F.lit(null_as))
    return F.md5(c)
