"""Exceptions raised for invalid inputs and saved models."""


class MissingColumnError(ValueError):
    """An input is missing a required column."""


class NotEnoughDataError(ValueError):
    """The input has too few rows or non-null values for fitting."""


class IncompleteModelError(ValueError):
    """A saved model artifact is missing or inconsistent with the other artifacts."""
