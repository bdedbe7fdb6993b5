"""Lease-based locking between jobs that share only a file system."""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from adledger.sources.files import Location, TempLocation

log = logging.getLogger(__name__)

# A lease that is not renewed within this time expires, and its job is presumed dead.
LEASE_SECONDS = 120

# Maximum time a job waits to acquire a lease.
PATIENCE_SECONDS = 900


class LeaseTimeoutError(RuntimeError):
    """Timed out waiting for another job to release its lease on a table or dataset."""


class LeaseLostError(RuntimeError):
    """The lease was not renewed in time, so another job may have acquired the lock."""


class Lease:
    """A lease held by this job. An expired lease cannot be restored by renewing it."""

    def __init__(self, lease_file: TempLocation):
        self._claim = lease_file
        self._renewed_at = time.time()

    def confirm(self) -> None:
        """Raise `LeaseLostError` unless the lease has been held continuously."""
        if time.time() - self._renewed_at >= LEASE_SECONDS:
            raise LeaseLostError(f"{self._claim} has lapsed")

    def renew(self) -> None:
        """Touch the lease file as a heartbeat for other jobs."""
        started_at = time.time()
        self._claim.write_text("")
        self.confirm()
        self._renewed_at = started_at


@contextmanager
def exclusive(lock_dir: Location) -> Iterator[Lease]:
    """Wait for an exclusive lease on `lock_dir` and hold it until the context exits."""
    lease_file = _acquire_lease(lock_dir)
    lease = Lease(lease_file)
    released = threading.Event()

    def renew_until_released() -> None:
        while not released.wait(LEASE_SECONDS / 4):
            try:
                lease.renew()
            except Exception:
                log.exception("could not renew %s", lease_file)

    heartbeat_thread = threading.Thread(target=renew_until_released, daemon=True)
    heartbeat_thread.start()
    try:
        yield lease
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.remove()


def _acquire_lease(lock_dir: Location) -> TempLocation:
    """Create a lease file, retrying with jitter while another job holds an active lease.

    The file is written before the directory is listed, so at least one of two racing jobs sees
    the other. Lease age is relative to the new file, so only the file system's clock matters.
    """
    deadline = time.monotonic() + PATIENCE_SECONDS
    while True:
        lease_file = lock_dir.fresh("claim")
        lease_file.write_text("")
        mtimes = lock_dir.entries()
        expiry_cutoff = mtimes.pop(lease_file.name) - LEASE_SECONDS * 1000
        active_leases = sorted(
            name for name, mtime in mtimes.items() if mtime >= expiry_cutoff
        )
        if not active_leases:
            return lease_file
        lease_file.remove()
        if time.monotonic() >= deadline:
            raise LeaseTimeoutError(f"another job holds {lock_dir / active_leases[0]}")
        time.sleep(random.uniform(0.5, 3))
