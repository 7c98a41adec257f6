"""Predictive models trained on past requests, fitted with aggregations and stored as tables."""
