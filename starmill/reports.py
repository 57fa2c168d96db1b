"""Base class for job reports, and job failure exceptions."""

from __future__ import annotations

from abc import ABC, abstractmethod


class JobFailed(RuntimeError):
    """Raised when a job runs to completion but its data fails validation."""


class Interrupted(Exception):
    """Injected by a recovery test to interrupt a job at its worst-case failure point."""


class Report(ABC):
    """The outcome of a job. Returned even on failure so callers can inspect every finding."""

    @property
    @abstractmethod
    def error(self) -> str | None:
        """The failure reason, or None if the job succeeded."""

    @abstractmethod
    def details(self) -> list[str]:
        """Return one line per job action or finding."""

    @property
    def succeeded(self) -> bool:
        return self.error is None

    def raise_on_failure(self) -> None:
        if not self.succeeded:
            raise JobFailed(self.error)
