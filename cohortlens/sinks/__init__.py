"""Writers for the landing folder, CSV exports, stored tables and warehouses."""
