"""Test background jobs submitted through the `side_jobs` context manager."""

import time
from threading import Event

import pytest

from campusmart.session import side_jobs


def test_side_jobs_run_concurrently_and_can_depend_on_earlier_jobs(spark):
    released = Event()
    with side_jobs(spark) as submit:
        futures = [submit(released.wait, 30)]
        for _ in range(50):
            futures.append(submit(lambda previous: previous.result() + 1, futures[-1]))
        released.set()
    assert all(future.done() for future in futures) and futures[-1].result() == 51


def test_unawaited_job_failure_is_raised_after_all_jobs_finish(spark):
    with pytest.raises(ZeroDivisionError), side_jobs(spark) as submit:
        submit(divmod, 1, 0)
        slow_future = submit(time.sleep, 0.2)
    assert slow_future.done()
