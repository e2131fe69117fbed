"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """Raised when a job cannot run as requested. The message explains what to fix."""


class MissingInputError(JobError):
    """Raised when an input table or directory is missing or contains no files."""


class MissingModelError(JobError):
    """Raised when a saved model or segmentation is missing, unfinished or incomplete."""
