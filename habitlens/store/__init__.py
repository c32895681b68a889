"""Maintenance of the grocery store's product catalogue and order history tables."""
