"""Sources and sinks: landed readings, the profile listing, the float registry."""

from seaprofile.sources.listing import load_listing, parse_listing, read_listing
from seaprofile.sources.readings import (
    ANALYSIS_COLUMNS,
    FLAGS,
    MEASUREMENTS,
    READINGS_SCHEMA,
    read_readings,
    scan_readings,
    table_path,
)
from seaprofile.sources.registry import read_platforms, read_qc_flag_codes
from seaprofile.sources.sinks import write_results, write_table
from seaprofile.sources.workspace import run_dir, shared_dir

__all__ = [
    "ANALYSIS_COLUMNS",
    "FLAGS",
    "MEASUREMENTS",
    "READINGS_SCHEMA",
    "load_listing",
    "parse_listing",
    "read_listing",
    "read_platforms",
    "read_qc_flag_codes",
    "read_readings",
    "run_dir",
    "scan_readings",
    "shared_dir",
    "table_path",
    "write_results",
    "write_table",
]
