"""Sources: table loading by name and scanning of raw report files."""

from settlekit.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
