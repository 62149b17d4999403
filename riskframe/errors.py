"""Exceptions raised when a job cannot run."""


class RiskframeError(Exception):
    """Base class for errors that the library raises intentionally."""


class MissingInputError(RiskframeError):
    """A required table, column, model or saved output is missing."""


class UnusableDataError(RiskframeError):
    """The input exists but cannot produce a meaningful result."""


class RunInProgressError(RiskframeError):
    """The output directory is locked by another run."""


class OutputTakenError(RiskframeError):
    """The output path contains existing data that the job must not overwrite."""
