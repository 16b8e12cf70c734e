"""Composed plans: the analysis frame, the full report and the table jobs."""
