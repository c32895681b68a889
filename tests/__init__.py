"""Test suite for habitlens."""
