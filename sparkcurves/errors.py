"""Exceptions that callers can catch and handle."""


class CurveError(Exception):
    """Base class for this library's exceptions."""


class NotEnoughDataError(CurveError, ValueError):
    """The input has too few valid rows or distinct values for the job."""


class ColumnError(CurveError, ValueError):
    """A required column is missing or has the wrong type."""


class SourceError(CurveError, OSError):
    """A table or directory cannot be read."""


class CatalogError(CurveError, ValueError):
    """Publishing a result would overwrite a table that the job does not own."""


class WorkspaceError(CurveError, RuntimeError):
    """The cluster has no shared directory configured for intermediate results."""


class ConvergenceError(CurveError, RuntimeError):
    """An iterative fit did not converge."""
