"""Exceptions raised for job input and output errors."""


class BarloomError(Exception):
    """Base class for all Barloom exceptions."""


class MissingInputError(BarloomError, FileNotFoundError):
    """An input table or directory is missing or only partially written."""


class MissingColumnsError(BarloomError, ValueError):
    """An input is missing required columns."""


class EmptyInputError(BarloomError, ValueError):
    """An input is empty, but the job requires at least one row."""


class HiddenFilesError(BarloomError, OSError):
    """Input files have names that Spark treats as hidden and skips."""


class OversizedOutputError(BarloomError, OverflowError):
    """A result is too large to store in a single value."""


class OccupiedOutputError(BarloomError, FileExistsError):
    """An output path already contains data that is not from a previous run."""


class IntegrityError(BarloomError, RuntimeError):
    """A load violates a constraint or fails row count reconciliation."""


class StageError(BarloomError, RuntimeError):
    """A pipeline stage failed, so subsequent stages were not started."""
