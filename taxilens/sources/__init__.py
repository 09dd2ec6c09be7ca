"""Readers for the trip tables and the raw CSV export."""
