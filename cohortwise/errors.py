"""Exceptions raised by jobs, grouped by how the caller can handle them."""


class CohortwiseError(Exception):
    """Base class for all cohortwise errors."""


class InvalidParameterError(CohortwiseError, ValueError):
    """An argument is invalid regardless of the input data."""


class DataLoadError(CohortwiseError):
    """An input or a published output is missing or unreadable."""


class DataValidationError(CohortwiseError):
    """The data was loaded but failed validation."""


class MissingColumnError(DataValidationError):
    """A required column is missing."""


class UnsupportedAnalysisError(CohortwiseError):
    """The analysis does not support this variable type."""


class ModelTrainingError(CohortwiseError):
    """A model cannot be fitted to this data."""


class ConcurrentWriteError(CohortwiseError):
    """Another run published to the same folder first."""
