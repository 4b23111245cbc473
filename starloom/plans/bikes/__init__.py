"""Bike-share trips and stations: validated loads, backfills and summary tables."""
