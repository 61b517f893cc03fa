"""Exceptions that fail a job before it can produce incorrect or partial output."""


class CasemillError(Exception):
    """Base class for all exceptions explicitly raised by this library."""


class MissingInputError(CasemillError):
    """A required table, workbook or list does not exist."""


class UnreadableInputError(CasemillError):
    """A required table, workbook or list exists but is corrupt or inaccessible."""


class MissingColumnsError(CasemillError):
    """An input is missing required columns."""


class ConfigError(CasemillError):
    """A configuration file, parameter or session setting is missing or malformed."""


class OutputExistsError(CasemillError):
    """An output already exists and overwrite is not enabled."""
