"""Concurrent table writes of a build stage: ordering of dependent writes and failure reporting."""

import threading
import time

import pytest

from starforge.plans.warehouse import run_writes


def test_dependent_write_waits_for_earlier_one():
    done = []
    lock = threading.Lock()

    def slow(_):
        time.sleep(0.2)
        with lock:
            done.append("province")

    def dependent(earlier):
        earlier["province"].result()
        with lock:
            done.append("address")

    def other(_):
        with lock:
            done.append("channel")

    run_writes({"province": slow, "channel": other, "address": dependent}, parallelism=3)
    assert done.index("province") < done.index("address")
    assert sorted(done) == ["address", "channel", "province"]


def test_single_worker_runs_in_submission_order():
    done = []
    run_writes({n: (lambda _, n=n: done.append(n)) for n in "abc"}, parallelism=1)
    assert done == ["a", "b", "c"]


def test_failure_is_raised_after_every_write_finished():
    finished = []

    def fails(_):
        raise ValueError("disk full")

    def slow(_):
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ValueError, match="disk full"):
        run_writes({"bad": fails, "slow": slow}, parallelism=2)
    assert finished == ["slow"]
