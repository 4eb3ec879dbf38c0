"""Readers for the ledger tables and the gateway transport fan-out."""

from tessera.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
