"""Retries for transient failures. Only use them for idempotent steps."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retry:
    """The maximum number of retries for a failed step and the delay between attempts in seconds."""

    times: int = 2
    delay: float = 5.0

    def run(self, step: Callable[..., Result], *args: object) -> Result:
        """Call ``step``, retrying on failure. Raise the last error once retries are exhausted."""
        for attempt in range(1, self.times + 1):
            try:
                return step(*args)
            except Exception:
                log.exception("Attempt %d of %s failed", attempt, step.__name__)
                time.sleep(self.delay)
        return step(*args)


DEFAULT_RETRY_POLICY = Retry()
