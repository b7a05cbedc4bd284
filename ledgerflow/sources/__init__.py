"""Readers of exports and snapshots, the run store and the CSV export."""
