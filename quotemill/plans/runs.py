"""Run a job's stages in order under an exclusive lease, retrying failures and resuming interrupted runs."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields, is_dataclass
from datetime import timedelta
from enum import StrEnum
from typing import Any

from quotemill.sources.store import CommitConflictError, Store

log = logging.getLogger(__name__)

# Stages by name, in execution order. A stage may return a dataclass of summary metrics.
Stages = Mapping[str, Callable[[], Any]]


class ConcurrentRunError(RuntimeError):
    """Raised when another run holds the warehouse lease."""


class Status(StrEnum):
    SUCCEEDED = "succeeded"
    DONE_BEFORE = "done_before"
    FAILED = "failed"
    NOT_RUN = "not_run"


@dataclass(frozen=True)
class RunPolicy:
    """Retry and concurrency settings for a run.

    The ``lease`` is renewed before each attempt, so it must be longer than the slowest stage. If a run is
    killed, the next is blocked until the lease expires, unless an operator starts it with ``take_over``.
    """

    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=2)
    lease: timedelta = timedelta(hours=6)
    take_over: bool = False


@dataclass(frozen=True)
class StageResult:
    status: Status
    attempts: int = 0
    summary: Mapping[str, Any] = field(default_factory=dict)
    error: Exception | None = None


@dataclass(frozen=True)
class RunReport:
    stages: Mapping[str, StageResult]

    @property
    def error(self) -> Exception | None:
        """The exception that stopped the run, or ``None`` if no stage failed."""
        return next(
            (stage.error for stage in self.stages.values() if stage.error), None
        )

    def raise_on_failure(self) -> None:
        if self.error is not None:
            raise self.error


class _RunJournal:
    """Tracks a run's lease and completed stages in a store's commit metadata (``marks``)."""

    def __init__(self, store: Store, run_id: str, policy: RunPolicy) -> None:
        self._store = store
        self._run_id = run_id
        self._policy = policy
        self._holder = uuid.uuid4().hex

    def _new_lease(self) -> dict[str, Any]:
        return {
            "holder": self._holder,
            "until": time.time() + self._policy.lease.total_seconds(),
        }

    def _holds(self, metadata: Mapping[str, Any]) -> bool:
        return metadata.get("lease", {}).get("holder") == self._holder

    def acquire(self) -> dict[str, Any]:
        """Acquire the lease and return the summaries of this run's previously completed stages."""
        try:
            with self._store.transaction() as txn:
                metadata = txn.marks
                if (
                    metadata.get("lease", {}).get("until", 0) > time.time()
                    and not self._policy.take_over
                ):
                    raise ConcurrentRunError(
                        f"Run {metadata['run_id']} is still active."
                    )
                if metadata.get("run_id") != self._run_id:
                    metadata.update(run_id=self._run_id, finished={})
                metadata["lease"] = self._new_lease()
        except CommitConflictError as conflict:
            raise ConcurrentRunError(
                "Another run started at the same time."
            ) from conflict
        return metadata["finished"]

    def record(self, results: Mapping[str, StageResult]) -> None:
        """Renew the lease and overwrite the record of completed stages with ``results``."""
        with self._store.transaction() as txn:
            if not self._holds(txn.marks):
                raise ConcurrentRunError("Another run has taken over.")
            summaries = {name: result.summary for name, result in results.items()}
            txn.marks.update(lease=self._new_lease(), finished=summaries)

    def release(self) -> None:
        with self._store.transaction() as txn:
            if self._holds(txn.marks):
                del txn.marks["lease"]


def extract_metrics(result: object) -> dict[str, Any]:
    """Return the dataclass fields included in a stage result's ``repr``, which omits its DataFrames."""
    field_names = (
        [item.name for item in fields(result) if item.repr]
        if is_dataclass(result)
        else []
    )
    return {name: getattr(result, name) for name in field_names}


def _run_with_retries(
    name: str,
    stage: Callable[[], Any],
    policy: RunPolicy,
    renew_lease: Callable[[], None],
) -> StageResult:
    attempts = 0
    while True:
        attempts += 1
        renew_lease()
        try:
            result = stage()
        except Exception as error:
            log.warning("Stage %s failed on attempt %d: %s", name, attempts, error)
            if attempts > policy.retries:
                return StageResult(Status.FAILED, attempts, error=error)
            time.sleep(policy.retry_delay.total_seconds())
        else:
            return StageResult(Status.SUCCEEDED, attempts, extract_metrics(result))


def run_stages(
    store: Store,
    run_id: str,
    stages: Stages,
    policy: RunPolicy = RunPolicy(),
    stop_after: str | None = None,
) -> RunReport:
    """Run ``stages`` in order until one exhausts its retries or ``stop_after`` completes.

    Rerunning with the same ``run_id`` resumes from the first incomplete stage. If a run is interrupted after a
    stage finishes but before the journal records it, that stage runs again, so every stage must be idempotent.
    Raises ``ConcurrentRunError`` if another run is using ``store``.
    """
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"There is no stage {stop_after}; the stages are {', '.join(stages)}."
        )
    journal = _RunJournal(store, run_id, policy)
    previously_completed = journal.acquire()
    results: dict[str, StageResult] = {}
    try:
        for name, stage in stages.items():
            if name in previously_completed:
                results[name] = StageResult(
                    Status.DONE_BEFORE, summary=previously_completed[name]
                )
            else:
                # Downstream stages depend on this one, so invalidate their previous results.
                previously_completed = {}
                results[name] = _run_with_retries(
                    name, stage, policy, lambda: journal.record(results)
                )
                if results[name].status is Status.FAILED:
                    break
                journal.record(results)
            if name == stop_after:
                break
    finally:
        journal.release()
    report = RunReport(
        {name: results.get(name, StageResult(Status.NOT_RUN)) for name in stages}
    )
    for name, result in report.stages.items():
        log.info("Run %s, stage %s: %s %s", run_id, name, result.status, result.summary)
    return report
