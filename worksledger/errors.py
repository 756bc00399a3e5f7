"""Exceptions raised when a data problem fails a job."""


class DataError(RuntimeError):
    """Base class for errors that abort a job to avoid publishing or reporting unreliable data."""


class MissingInputError(DataError):
    """A required table, landing directory or set of boundary geometries is missing."""


class DeliveryAuditError(DataError):
    """A required source delivery failed its audit."""


class TableValidationError(DataError):
    """A table failed the validation required to publish or use it."""


class TableWriteError(DataError):
    """A table could not be written completely."""


class QualityCheckError(DataError):
    """A quality check of severity ``stop`` found failing rows."""
