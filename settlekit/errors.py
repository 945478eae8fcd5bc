"""Exceptions that abort a job before it publishes any output."""


class SettlekitError(Exception):
    """Base class for all errors raised by this library."""


class SourceError(SettlekitError):
    """A source is missing or lacks a required column."""


class QualityError(SettlekitError):
    """Data failed a quality check that protects downstream consumers."""


class StorageError(SettlekitError):
    """An output cannot be read or published."""
