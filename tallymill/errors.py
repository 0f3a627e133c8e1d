"""Exception types that let callers handle specific failures."""

from collections.abc import Sequence


class TallymillError(Exception):
    """Base class for all tallymill exceptions."""


class ConfigurationError(TallymillError):
    """A required job setting is missing or invalid."""


class MissingInputError(TallymillError, FileNotFoundError):
    """The input path does not exist."""


class EmptyInputError(TallymillError):
    """The input exists but contains no header or data."""


class MalformedInputError(TallymillError):
    """The input is not well-formed CSV."""


class MissingColumnsError(TallymillError):
    """The input is missing the required columns listed in ``columns``."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"input lacks the columns {', '.join(columns)}")
        self.columns = list(columns)


class DuplicateKeyError(TallymillError):
    """The rows to upsert contain duplicate keys."""


class StatementError(TallymillError):
    """A statement in a SQL file failed."""


class TableError(TallymillError):
    """A stored table is absent, has another definition or was changed by another writer."""


class DatabaseError(TallymillError):
    """The database rejected a statement, and the transaction was rolled back."""
