"""A file-based lease that enforces a single writer per location."""

from __future__ import annotations

import threading
import time
from uuid import uuid4

from zonetrail.sources.files import Location

LEASE_SECONDS = 120.0
_RELEASED = "released"


class LocationBusyError(RuntimeError):
    """Raised when another run holds the lease."""


class Lease:
    """Context manager that acquires the lease on entry and releases it on exit.

    A run acquires the lease by exclusively creating the next numbered file in ``lease_dir``, then
    renews it by refreshing that file's modification time. The highest-numbered file determines the
    holder. If the holder is killed, the lease expires after ``seconds`` and the next run can
    acquire it without manual cleanup.
    """

    def __init__(self, lease_dir: Location, seconds: float = LEASE_SECONDS):
        self._folder = lease_dir
        self._seconds = seconds
        self._token = uuid4().hex
        self._number = 0
        self._closing = threading.Event()
        self._rewriting = threading.Lock()
        self._renewal = threading.Thread(target=self._renew, daemon=True)

    def __enter__(self) -> Lease:
        latest_number = self._newest_number()
        if latest_number and self._is_held(self._file(latest_number)):
            raise LocationBusyError(
                f"another run holds {self._file(latest_number).path}"
            )
        self._number = latest_number + 1
        try:
            self._file(self._number).write_text(self._token, overwrite=False)
        except FileExistsError as error:
            raise LocationBusyError(f"another run has just taken {error}") from error
        self.confirm()
        self._renewal.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._closing.set()
        self._renewal.join()
        if self._file(self._number).read_text() == self._token:
            self._file(self._number).write_text(_RELEASED)

    def confirm(self) -> None:
        """Raise ``LocationBusyError`` if another run took the lease, e.g. after a long pause."""
        with self._rewriting:
            holder = self._file(self._newest_number()).read_text()
        if holder != self._token:
            raise LocationBusyError(f"another run has taken over {self._folder.path}")

    def _is_held(self, file: Location) -> bool:
        return (
            file.read_text() != _RELEASED
            and time.time() - file.modified_at() < self._seconds
        )

    def _renew(self) -> None:
        while not self._closing.wait(self._seconds / 4):
            with self._rewriting:
                self._file(self._number).write_text(self._token)

    def _newest_number(self) -> int:
        return max(map(int, self._folder.glob("[0-9]*")), default=0)

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:08d}"
