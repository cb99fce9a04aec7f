"""Exceptions that callers may want to handle separately."""


class DataCheckError(ValueError):
    """The data failed a validation check that a job depends on."""


class MissingInputError(FileNotFoundError):
    """An input table or the output of an upstream job does not exist."""


class WriteConflictError(RuntimeError):
    """A concurrent writer modified the table first; nothing was committed, so a retry is safe."""
