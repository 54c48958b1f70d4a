"""Exceptions for expected job failures."""


class MissingInputError(FileNotFoundError):
    """A required table, stored result or saved model does not exist."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class ChangedInputError(RuntimeError):
    """A static input has changed since the stream first read it."""


class StageError(RuntimeError):
    """A pipeline stage failed; subsequent stages were not started."""
