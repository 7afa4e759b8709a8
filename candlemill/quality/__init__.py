"""Data quality tests and validations for invalid, missing, stale and duplicate rows."""
