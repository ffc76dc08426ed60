"""Loading, describing, counting and publishing tables."""

from .tables import catalog, load_table, load_tables, preview, row_counts, run_sql, source_path, stored_spec
from .publish import PublishRefused, add_load, publish_and_read, publish_tables, published_catalog, read_published, \
    rewrite_table, write_table

__all__ = ["catalog", "load_table", "load_tables", "preview", "row_counts", "run_sql", "source_path", "stored_spec",
           "PublishRefused", "add_load", "publish_and_read", "publish_tables", "published_catalog", "read_published", "rewrite_table",
           "write_table"]
