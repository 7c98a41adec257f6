"""Relational operators that stay exact and keep partitions balanced under heavy key skew."""
