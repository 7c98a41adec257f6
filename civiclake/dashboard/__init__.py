"""Compute dashboard panel data for any number of filter sets at once."""
