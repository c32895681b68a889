"""Cluster execution helpers: materialized intermediates, bounded collects and parallel jobs."""
