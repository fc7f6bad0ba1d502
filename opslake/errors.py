"""Exception types that callers can handle separately."""


class OpslakeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SchemaError(OpslakeError):
    """Rows do not have the declared columns, types or required values."""


class NotFoundError(OpslakeError):
    """The requested table, backup set or login does not exist."""


class AlreadyExistsError(OpslakeError):
    """The target already exists and the caller did not request an overwrite."""


class ReadOnlyError(OpslakeError):
    """A write was attempted on a read-only table."""


class VerificationError(OpslakeError):
    """Written data does not match its source."""


class BrokenBackupChainError(OpslakeError):
    """The available backup sets cannot restore to the requested point in time."""


class LimitExceededError(OpslakeError):
    """A job aborted without writing anything because its input exceeds a specified limit."""
