"""Refresh published data in full, with quality and reconciliation gates, or incrementally."""
