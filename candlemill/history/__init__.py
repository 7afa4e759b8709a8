"""SCD Type 2 history tables for prices and signals: writes, reads and revision analysis."""
