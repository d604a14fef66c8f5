"""The one error type raised by the stages."""

from __future__ import annotations


class StageError(Exception):
    """A stage failed.  ``stats`` holds the statistics recorded so far; it
    never contains connection options, URIs or passwords."""

    def __init__(self, message: str, stats: dict | None = None):
        super().__init__(message)
        self.stats = dict(stats or {})


class ConfigError(StageError):
    """A stage was given a parameter it cannot accept; raised before any I/O."""
