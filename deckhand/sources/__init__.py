"""Source tables: declared schemas, batch and streaming readers, and loaders."""

from deckhand.sources.tables import SCHEMAS, Tables, read_csv_table, read_table, stream_table

__all__ = ["SCHEMAS", "Tables", "read_csv_table", "read_table", "stream_table"]
