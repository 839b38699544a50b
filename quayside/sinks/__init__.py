"""Writers for output folders, catalog tables and tables that are replaced atomically."""
