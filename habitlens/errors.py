"""Exceptions that callers are expected to handle."""


class InvalidInput(ValueError):
    """An input is empty, is missing a required column or references an unknown name."""


class TooManyValues(ValueError):
    """A column has too many distinct values to pivot or encode as a vector."""


class ModelStateError(RuntimeError):
    """A saved model is missing, incomplete or was trained for a different task."""
