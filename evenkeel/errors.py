"""Exceptions raised by evenkeel jobs."""


class SyncError(Exception):
    """A table cannot be copied as requested."""


class ConstraintError(SyncError):
    """Rows violate a constraint on the target table."""


class SchemaError(SyncError):
    """A table is missing a column or key that the job requires."""


class MissingTableError(SyncError):
    """The table does not exist in the store."""


class RunStopped(BaseException):
    """Raise this from a progress callback to abort a run immediately.

    Like ``KeyboardInterrupt``, it does not subclass ``Exception``, so it is not handled as a table
    failure: the attempt stays ``in_progress``, exactly as if the process had been killed.
    """
