"""Adaptive rate limiting that backs off when a service throttles requests, then recovers."""

from __future__ import annotations

import math
import re
import threading
import time
from email.utils import mktime_tz, parsedate_tz

from labelgraph.sources.journal import PartitionStatusStore

# The HTTP statuses "Too Many Requests" and "Service Unavailable".
OVERLOADED = (429, 503)
SLOWDOWN, RECOVERY = 2.0, 0.9
LONGEST_INTERVAL = 60.0
# A throttled task with no configured rate limit starts its backoff from this interval, or from
# the observed interval between its recent calls if that is shorter.
SHORTEST_INTERVAL = 0.005
SECONDS_BETWEEN_LOOKS = 1.0


def parse_retry_after(error: Exception) -> float | None:
    """Return an HTTP error's retry delay in seconds, or None if it is not a throttling error."""
    retry_after = str(
        (getattr(error, "headers", None) or {}).get("Retry-After", "")
    ).strip()
    if re.fullmatch(r"[0-9]+(\.[0-9]*)?", retry_after):
        return float(retry_after)
    if retry_date := parsedate_tz(retry_after):
        return max(mktime_tz(retry_date) - time.time(), 0.0)
    return 0.0 if getattr(error, "code", None) in OVERLOADED else None


class RateLimiter:
    """Keeps calls from one task's threads at least `min_interval` seconds apart.

    A throttled call pauses all threads for the requested delay and halves the rate. Each success
    raises the rate slightly until it is back at the configured limit.

    With a `status_store`, backoff propagates to running tasks within a second, and to new tasks
    before their first call. This requires roughly synchronized clocks across machines.
    """

    def __init__(
        self, min_interval: float, status_store: PartitionStatusStore | None = None
    ):
        self.least_interval = self.interval = min_interval
        self._next_start = self._last_start = self._slowed_at = self._next_look = (
            -math.inf
        )
        self._kept_interval = SHORTEST_INTERVAL
        self._board = status_store
        self._lock = threading.Lock()

    def _heed(self, refused_at: float, halted_until: float, interval: float) -> None:
        """Apply the remaining backoff from a shared throttling event. Idempotent.

        Each successful call takes one interval and shrinks it by a fixed fraction, so while calls
        succeed, the interval decreases by that fraction of the elapsed time.
        """
        now, wall_time = time.monotonic(), time.time()
        recovered = (1 - RECOVERY) * max(wall_time - halted_until, 0)
        self.interval = max(self.interval, interval - recovered)
        self._slowed_at = max(self._slowed_at, now - max(wall_time - refused_at, 0))
        self._next_start = max(self._next_start, now + halted_until - wall_time)

    def _look(self) -> None:
        if self._board and time.monotonic() >= self._next_look:
            for backoff_state in self._board.read():
                self._heed(**backoff_state)
            self._next_look = time.monotonic() + SECONDS_BETWEEN_LOOKS

    def wait(self) -> float:
        """Block until the next call is allowed and return its monotonic start time."""
        while True:
            with self._lock:
                self._look()
                now = time.monotonic()
                if now >= self._next_start:
                    gap = min(now - self._last_start, SHORTEST_INTERVAL)
                    self._kept_interval = (
                        RECOVERY * self._kept_interval + (1 - RECOVERY) * gap
                    )
                    self._last_start, self._next_start = now, now + self.interval
                    return now
                delay = self._next_start - now
            time.sleep(delay)

    def refused(self, started_at: float, seconds: float) -> None:
        """Record a throttled call and back off. Concurrent calls halve the rate only once."""
        with self._lock:
            now = time.monotonic()
            if started_at > self._slowed_at:
                backoff = min(
                    SLOWDOWN * max(self.interval, self._kept_interval), LONGEST_INTERVAL
                )
                self.interval, self._slowed_at = max(backoff, self.interval), now
            self._next_start = max(self._next_start, now + max(seconds, self.interval))
            if self._board:
                clock_offset = time.time() - now
                monotonic_times = {
                    "refused_at": self._slowed_at,
                    "halted_until": self._next_start,
                }
                wall_times = {
                    name: ts + clock_offset for name, ts in monotonic_times.items()
                }
                self._board.post(wall_times | {"interval": self.interval})

    def succeeded(self) -> None:
        """Record a successful call and reduce the interval toward its minimum."""
        with self._lock:
            self.interval = max(self.interval * RECOVERY, self.least_interval)
