"""Exceptions for problems that the user running a job can fix."""


class InputError(Exception):
    """Raised when the input files or job arguments cannot produce a reliable result."""


class NoMatchingStatsError(InputError):
    """Raised when no statistics file matches the requested build."""
