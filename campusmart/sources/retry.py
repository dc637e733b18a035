"""Retry logic for transient source failures."""

import logging
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

RETRIES = 2
PAUSE_SECONDS = 1.0

_log = logging.getLogger(__name__)


def with_retries[Result](
    step: Callable[[], Result], description: str, retries: int = RETRIES
) -> Result:
    """Run an idempotent step, retrying up to ``retries`` times with linear backoff before raising the last error.

    Spark reads lazily, so the step must include the action that consumes the rows.
    """
    for attempt in range(1, retries + 1):
        try:
            return step()
        except (PySparkException, Py4JJavaError, OSError) as error:
            _log.warning(
                "%s failed (%s); retry %d of %d",
                description,
                type(error).__name__,
                attempt,
                retries,
            )
            time.sleep(PAUSE_SECONDS * attempt)
    return step()
