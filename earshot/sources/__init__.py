"""Sources and sinks for play data: files, tables, catalogs and databases."""
