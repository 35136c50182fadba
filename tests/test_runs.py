"""Tests for stage retries, run resumption and the lease that prevents concurrent runs."""

from datetime import timedelta

import pytest

from quotemill.plans.runs import ConcurrentRunError, RunPolicy, Status, run_stages

NO_RETRY_DELAY_POLICY = RunPolicy(retry_delay=timedelta(0))


class StageRecorder:
    """Records calls to stub stages ``a``, ``b`` and ``c``; ``b`` fails its first ``failures`` attempts."""

    def __init__(self, failures=0):
        self.calls, self.failures = "", failures
        self.stages = {name: lambda name=name: self.call(name) for name in "abc"}

    def call(self, name):
        self.calls += name
        if name == "b" and self.calls.count("b") <= self.failures:
            raise OSError("no connection")


def stage_statuses(report):
    return [stage.status for stage in report.stages.values()]


def test_failed_stage_is_retried_twice(store):
    recorder = StageRecorder(failures=2)
    report = run_stages(store, "run", recorder.stages, NO_RETRY_DELAY_POLICY)
    assert (recorder.calls, report.error, report.stages["b"].attempts) == (
        "abbbc",
        None,
        3,
    )


def test_run_stops_after_third_failure_and_resumes_on_restart(store):
    recorder = StageRecorder(failures=3)
    report = run_stages(store, "run", recorder.stages, NO_RETRY_DELAY_POLICY)
    assert stage_statuses(report) == [Status.SUCCEEDED, Status.FAILED, Status.NOT_RUN]
    with pytest.raises(OSError, match="no connection"):
        report.raise_on_failure()
    report = run_stages(store, "run", recorder.stages, NO_RETRY_DELAY_POLICY)
    assert stage_statuses(report) == [
        Status.DONE_BEFORE,
        Status.SUCCEEDED,
        Status.SUCCEEDED,
    ]
    assert recorder.calls == "abbbbc"


def test_completed_run_is_skipped_and_new_run_id_runs_all_stages(store):
    recorder = StageRecorder()
    for run_id in ("monday", "monday", "tuesday"):
        run_stages(store, run_id, recorder.stages, NO_RETRY_DELAY_POLICY)
    assert recorder.calls == "abcabc"


def test_running_a_stage_invalidates_downstream_stages(store):
    recorder = StageRecorder()
    run_stages(
        store,
        "run",
        {name: recorder.stages[name] for name in "ac"},
        NO_RETRY_DELAY_POLICY,
    )
    run_stages(store, "run", recorder.stages, NO_RETRY_DELAY_POLICY, stop_after="b")
    run_stages(store, "run", recorder.stages, NO_RETRY_DELAY_POLICY)
    assert recorder.calls == "acbc"


def test_concurrent_run_is_rejected(store):
    concurrent_run = StageRecorder()
    report = run_stages(
        store,
        "first",
        {"a": lambda: run_stages(store, "second", concurrent_run.stages)},
        NO_RETRY_DELAY_POLICY,
    )
    assert isinstance(report.error, ConcurrentRunError)
    assert concurrent_run.calls == ""


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (RunPolicy(lease=timedelta(0)), RunPolicy()),
        (RunPolicy(), RunPolicy(take_over=True)),
    ],
)
def test_run_aborts_after_losing_lease(store, first, second):
    stalled = StageRecorder()
    successor = StageRecorder()
    stages = {
        **stalled.stages,
        "a": lambda: run_stages(store, "second", successor.stages, second),
    }
    with pytest.raises(ConcurrentRunError):
        run_stages(store, "first", stages, first)
    assert (stalled.calls, successor.calls) == ("", "abc")


def test_unknown_stop_after_stage_is_rejected(store):
    with pytest.raises(ValueError, match="no stage"):
        run_stages(store, "run", StageRecorder().stages, stop_after="z")
