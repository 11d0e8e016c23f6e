"""Exceptions raised when a job's inputs or environment prevent it from running."""


class EbbwatchError(Exception):
    """Base class of every error raised by this package."""


class EmptyInputError(EbbwatchError):
    """A cohort, a scan or a training set has no rows."""


class NotFoundError(EbbwatchError):
    """A completed run, model version or registry was not found at the expected location."""


class AlreadyExistsError(EbbwatchError):
    """A write would overwrite existing data."""


class MissingColumnError(EbbwatchError):
    """A table is missing a required column."""


class UnreadableDataError(EbbwatchError):
    """A file is corrupt or contains a value that cannot be parsed."""


class ModelTooLargeError(EbbwatchError):
    """A model exceeds the size limit for loading into memory and broadcasting to executors."""


class ConfigurationError(EbbwatchError):
    """A setting or argument is missing or invalid."""
