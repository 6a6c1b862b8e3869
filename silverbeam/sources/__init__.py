"""Readers for raw folders, file listings, archives and stored tables."""

from silverbeam.sources.files import file_manifest, list_files, read_matching, read_raw
from silverbeam.sources.tables import read_named, read_table

__all__ = ["file_manifest", "list_files", "read_matching", "read_raw", "read_named", "read_table"]
