"""Operational reports beyond the dashboard: demand, backlog, resolution and repeat addresses."""
