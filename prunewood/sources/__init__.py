"""Reading feature tables and writing selected tables, reports and models."""

from prunewood.sources.readers import load_table, read_feature_parquet, read_feature_table
from prunewood.sources.writers import (
    load_model,
    read_report_csv,
    save_model,
    write_report_csv,
    write_selected_table,
)

__all__ = [
    "load_model",
    "load_table",
    "read_feature_parquet",
    "read_feature_table",
    "read_report_csv",
    "save_model",
    "write_report_csv",
    "write_selected_table",
]
