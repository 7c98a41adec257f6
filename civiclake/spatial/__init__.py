"""Spatial analysis of requests: map layers, incidents, hotspot regions and demand centres."""
