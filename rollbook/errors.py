"""Exceptions raised by Rollbook jobs."""


class ConstraintError(RuntimeError):
    """A batch that must be written atomically violates a table constraint."""


class StaleDataError(RuntimeError):
    """The freshness check found no users created on the run date."""


class ConcurrentWriteError(RuntimeError):
    """Another writer changed a table after it was opened, so the checks made against it are stale."""


class InputChangedError(RuntimeError):
    """A run's input differs from the input it has already written rows from."""


class RowCountMismatchError(RuntimeError):
    """A load's insert and quarantine row counts do not add up to its input row count."""
