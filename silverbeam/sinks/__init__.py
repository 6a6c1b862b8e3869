"""Writers: safe table replacement, warehouse copies and catalog publishing."""

from silverbeam.sinks.tables import current_location, write_table

__all__ = ["current_location", "write_table"]
