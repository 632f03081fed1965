"""Readers: landed tables, stored API payloads, scraped pages, CSV extracts, Avro and JDBC."""

from stockyard.sources.tables import read_table

__all__ = ["read_table"]
