"""Writers for delimited text, reports, tables and the snapshot archive."""
