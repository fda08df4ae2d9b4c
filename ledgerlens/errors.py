"""Errors raised when the input cannot support the requested analysis."""


class AnalysisError(ValueError):
    """Base class for all input errors raised by this package."""


class MissingInputError(AnalysisError):
    """A required file, table or tensor does not exist."""


class MissingColumnsError(AnalysisError):
    """A table is missing required columns."""

    def __init__(self, missing: list[str], found: list[str]):
        super().__init__(f"Missing required columns {missing}; found {found}")
        self.missing = missing


class NotEnoughDataError(AnalysisError):
    """There are too few rows to fit a model or to choose between results."""
