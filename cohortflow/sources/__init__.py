"""Input logs and the scans the jobs start from."""

from cohortflow.sources.tables import Tables, read_stream, read_table, table_path

__all__ = ["Tables", "read_table", "read_stream", "table_path"]
