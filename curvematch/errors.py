"""Exceptions that callers are expected to handle."""


class DataLoadError(Exception):
    """An input is missing, empty, malformed or lacks a required column."""


class TableError(Exception):
    """A stored table does not exist, or refused a write and kept its rows."""


class ConfigurationError(Exception):
    """The Spark session is missing a setting required to run the job safely."""


class StatementError(Exception):
    """A SQL statement was rejected before execution because it could have side effects."""
