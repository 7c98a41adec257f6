"""Gold layer: build, store, serve and export the dashboard's summary tables."""
