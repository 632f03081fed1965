"""Relational building blocks shared by the models."""

from stockyard.operators.slicing import latest_slice, trailing_days
from stockyard.operators.components import connected_components
from stockyard.operators.dedup import dense_ids, keep_first, nulls_last_order
from stockyard.operators.ranking import top_and_bottom, top_n
from stockyard.operators.joins import not_in
from stockyard.operators.quality import check_not_null, check_unique

__all__ = [
    "connected_components",
    "latest_slice",
    "trailing_days",
    "dense_ids",
    "keep_first",
    "nulls_last_order",
    "top_and_bottom",
    "top_n",
    "not_in",
    "check_not_null",
    "check_unique",
]
