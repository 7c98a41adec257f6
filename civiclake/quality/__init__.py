"""Data quality reports on issues in the raw records and those that remain after cleaning."""
