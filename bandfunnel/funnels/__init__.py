"""Funnel analysis over the typed tables: slab breakdowns, time series and event sequences."""
