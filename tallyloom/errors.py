"""Exceptions raised by jobs."""


class ControlTotalError(RuntimeError):
    """Raised when a written table's row count or total amount does not match its source."""
