"""Lease-based locks that give a run exclusive access to a source for its entire duration.

Each run creates its own lock file and then checks for others. If two runs start concurrently, at
least one sees the other and backs off, so atomic file creation is not required. The holder rewrites
its file as a heartbeat. A file not renewed for a full lease period is considered stale.
"""

from __future__ import annotations

import hashlib
import random
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import Column
from pyspark.sql.functions import sha2

from tidegate.errors import ActiveRunError
from tidegate.sources.files import Folder

CLAIMS_FOLDER = "_claims"
LEASE_SECONDS = 120
MAX_ATTEMPTS = 4

_ALL_SOURCES = "all"


class Claim:
    """A lock on one source or, if no name is given, on all sources not locked by another run."""

    def __init__(self, folder: Folder, source_name: str | None) -> None:
        self._folder = folder
        self._subject = source_name or "all sources"
        self._scope = (
            hashlib.sha256(source_name.encode()).hexdigest()
            if source_name
            else _ALL_SOURCES
        )
        self._name = f"{self._scope}.{uuid.uuid4().hex}"

    @contextmanager
    def held(self) -> Iterator[Claim]:
        """Acquire the lock for the block, or raise ActiveRunError if another run holds it."""
        for _ in range(MAX_ATTEMPTS):
            with self._folder.marker(f"{CLAIMS_FOLDER}/{self._name}") as renew_lease:
                if not self._is_contested():
                    with _run_periodically(renew_lease, LEASE_SECONDS / 6):
                        yield self
                    return
            # Both runs may have backed off; jitter makes a simultaneous retry unlikely.
            time.sleep(random.uniform(0, 0.3))
        raise ActiveRunError(f"another run is at work on {self._subject}")

    def confirm(self) -> None:
        """Raise if another run took over the lock, which can happen if this run's lease expired."""
        if self._scope in self._rivals():
            # Check again, since a competing run's lock file exists briefly before it backs off.
            time.sleep(1)
            if self._scope in self._rivals():
                raise ActiveRunError(f"another run has taken over {self._subject}")

    def is_held_by_other(self, source_name: Column) -> Column:
        """Return a predicate that is true where another run holds a source-specific lock."""
        return sha2(source_name, 256).isin(list(self._rivals()))

    def _is_contested(self) -> bool:
        return not self._rivals().isdisjoint({self._scope, _ALL_SOURCES})

    def _rivals(self) -> set[str]:
        """Return the scopes of other runs' unexpired locks.

        Ages are measured against this lock file's modification time to avoid clock skew.
        """
        mtimes = self._folder.modification_times(CLAIMS_FOLDER)
        expiry_cutoff = mtimes.pop(self._name, time.time()) - LEASE_SECONDS
        return {
            name.partition(".")[0]
            for name, mtime in mtimes.items()
            if mtime > expiry_cutoff
        }


@contextmanager
def _run_periodically(action: Callable[[], None], seconds: float) -> Iterator[None]:
    stop_event = threading.Event()

    def run_until_stopped() -> None:
        while not stop_event.wait(seconds):
            # A lease spans several renewal intervals, so a single failed renewal is tolerable.
            with suppress(Py4JError):
                action()

    thread = threading.Thread(target=run_until_stopped, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
