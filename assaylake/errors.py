"""Exceptions that fail a job with an actionable error message."""


class AssayLakeError(Exception):
    """Base class for errors explicitly raised by this library."""


class MissingInputError(AssayLakeError, FileNotFoundError):
    """A required file, directory or table does not exist."""


class PseudonymCollisionError(AssayLakeError):
    """The pseudonym map would not be one-to-one."""


class EmptyWarehouseError(AssayLakeError):
    """No results are eligible for the fact table."""


class ExportMismatchError(AssayLakeError):
    """An export failed read-back validation against its source view."""


class RefusedStatementError(AssayLakeError):
    """An untrusted SQL statement violates the read-only rules."""
