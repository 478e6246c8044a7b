"""Tests for running steps concurrently."""

import time

import pytest

from palimpsest.concurrency import once, run_concurrently, locked_cached_property


def test_once_runs_step_once_across_threads(spark):
    results = []

    def slow_step():
        results.append(object())
        time.sleep(0.2)
        return results[-1]

    assert run_concurrently(spark, [once(slow_step)] * 5) == results * 5
    assert len(results) == 1


def test_once_propagates_failure_without_retrying(spark):
    divisors = [1, 1, 0]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [once(lambda: 1 / divisors.pop())] * 3)
    assert divisors == [1, 1]


def test_locked_cached_property_is_thread_safe_and_assignable(spark):
    class Holder:
        @locked_cached_property
        def value(self):
            time.sleep(0.2)
            return object()

    holder = Holder()
    assert len(set(run_concurrently(spark, [lambda: holder.value] * 5))) == 1
    holder.value = "given"
    assert holder.value == "given"
