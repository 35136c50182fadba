"""Publish runs to the shared store as plain landing files, verifying each copy before it becomes visible."""

import logging
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.names import TEST_RUN_MARKER, is_test_run, run_name
from quotemill.operators.skew import join_files
from quotemill.schemas import LANDING_FILE, LANDING_PRICES
from quotemill.scratch import materialize
from quotemill.sources.landing import FILE_KEY, PRICE_PREFIX, run_folder_name
from quotemill.sources.run_folders import RunFolders, run_path

log = logging.getLogger(__name__)

_BYTES_PER_MB = 1024 * 1024
_SCHEMA_WITH_SOURCE = StructType([LANDING_PRICES["file_path"], *LANDING_FILE])
# Sidecar file that identifies the source file versions a synced run was built from. Readers ignore it.
_SOURCE_MANIFEST = "_source_versions"


class RunNotFoundError(LookupError):
    """Raised when the requested run does not exist, or there is no non-test run to publish."""

    def __init__(self, run: str | None) -> None:
        super().__init__(
            "There is no real run to publish."
            if run is None
            else f"There is no run {run}."
        )


class IncompleteCopyError(RuntimeError):
    """Raised when a copy does not match its source. The copy is not published."""


class PublishAction(StrEnum):
    ADDED = "added"
    REPLACED = "replaced"
    KEPT = "kept"


@dataclass(frozen=True)
class PublishResult:
    run_name: str
    action: PublishAction
    rows: int
    size_mb: float

    @property
    def target_prefix(self) -> str:
        return f"{PRICE_PREFIX}/{run_folder_name(self.run_name)}/"

    @property
    def was_copied(self) -> bool:
        return self.action is not PublishAction.KEPT


def _fingerprint(columns: list[str]) -> Column:
    """Aggregate the row count and a checksum into a string that is independent of row order and file layout."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.xxhash64(*columns, *[F.isnull(column) for column in columns])
    return F.concat_ws(" ", F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).alias(
        "fingerprint"
    )


def _publish(
    target: RunFolders, run: str, fingerprint: str, draft_path: str | None = None
) -> PublishResult:
    """Move the verified draft, if any, into place and return the run's publish result."""
    action = PublishAction.KEPT
    if draft_path is not None:
        action = PublishAction.REPLACED if target.holds(run) else PublishAction.ADDED
        target.install(draft_path, run)
    size_mb = round(target.folder.size(run_path(run)) / _BYTES_PER_MB, 2)
    result = PublishResult(run, action, int(fingerprint.split()[0]), size_mb)
    log.info("%s", result)
    return result


def _publish_content(df: DataFrame, target: RunFolders, run: str) -> PublishResult:
    """Copy, verify and publish ``df``. Unchanged data is skipped so the loader does not treat it as new."""
    fingerprint = _fingerprint(df.columns)

    def compute_fingerprint(path: str) -> str:
        return target.read(path, df.schema).agg(fingerprint).first()[0]

    if (
        target.holds(run)
        and (existing := compute_fingerprint(run_path(run)))
        == df.agg(fingerprint).first()[0]
    ):
        return _publish(target, run, existing)
    source_metrics = Observation()
    draft_path = target.draft(df.observe(source_metrics, fingerprint))
    if (actual := compute_fingerprint(draft_path)) != source_metrics.get["fingerprint"]:
        raise IncompleteCopyError(
            f"The copy of run {run} in {target.folder.location} differs from its source."
        )
    return _publish(target, run, actual, draft_path)


def _get_current_versions(files: DataFrame) -> DataFrame:
    current = files.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    return materialize(
        current.withColumn("run", run_name(F.col("file_path"))), "current-files"
    )


def publish_run(
    files: DataFrame, target: RunFolders, run: str | None = None
) -> PublishResult:
    """Publish the current versions of the price ``files`` in ``run``, which defaults to the latest non-test run.

    Published rows contain the landing columns plus their source ``file_path``.
    """
    current = _get_current_versions(files)
    is_candidate = ~is_test_run(F.col("run")) if run is None else F.col("run") == run
    selected_run = current.filter(is_candidate).agg(F.max("run")).first()[0]
    if selected_run is None:
        raise RunNotFoundError(run)
    run_files = files.filter(
        F.col("file_path").contains(f"{run_folder_name(selected_run)}/")
    )
    source = join_files(
        run_files, current.filter(F.col("run") == selected_run), FILE_KEY, "left_semi"
    )
    return _publish_content(
        source.select(*_SCHEMA_WITH_SOURCE.names), target, selected_run
    )


def publish_extract(
    extracts: RunFolders, target: RunFolders, run: str | None = None
) -> PublishResult:
    """Publish a partition written by ``run_extract``. Defaults to the latest non-test run."""
    selected_run = run or max(
        (name for name in extracts.runs() if TEST_RUN_MARKER not in name), default=None
    )
    if selected_run is None or not extracts.holds(selected_run):
        raise RunNotFoundError(run)
    return _publish_content(extracts.read(run_path(selected_run)), target, selected_run)


def _get_synced_fingerprint(target: RunFolders, run: str, versions: str) -> str | None:
    """Return the run's fingerprint in ``target`` if its manifest matches the source ``versions``, else ``None``."""
    path = f"{run_path(run)}/{_SOURCE_MANIFEST}"
    recorded, _, fingerprint = (
        target.folder.read_text(path) if target.folder.exists(path) else ""
    ).partition("\n")
    return fingerprint if recorded == versions else None


def sync_runs(files: DataFrame, target: RunFolders) -> list[PublishResult]:
    """Sync every non-test run in the price ``files`` to ``target`` and return one result per run.

    Runs whose files are unchanged since the last sync are neither read nor written. The rest are copied in a single
    job, and all copies are verified before any is moved into place.
    """
    current = _get_current_versions(files).filter(~is_test_run(F.col("run")))
    # Collects only one row per run.
    versions = dict(current.groupBy("run").agg(_fingerprint(FILE_KEY)).collect())
    synced_fingerprints = {
        run: _get_synced_fingerprint(target, run, versions[run])
        for run in sorted(versions)
    }
    results = [
        _publish(target, run, fingerprint)
        for run, fingerprint in synced_fingerprints.items()
        if fingerprint
    ]
    if stale_runs := [
        run for run, fingerprint in synced_fingerprints.items() if not fingerprint
    ]:
        numbered = current.withColumn(
            "run_no", F.array_position(F.lit(stale_runs), F.col("run"))
        ).filter("run_no > 0")
        source = join_files(files, numbered, FILE_KEY).select(
            *LANDING_FILE.names, "run_no"
        )
        draft_path = target.draft(source, partition_by="run_no")
        expected, actual = (
            dict(df.groupBy("run_no").agg(_fingerprint(LANDING_FILE.names)).collect())
            for df in (source, target.read(draft_path, source.schema))
        )
        if actual != expected:
            raise IncompleteCopyError(
                f"The copies in {target.folder.location} differ from their sources."
            )
        for run_no, run in enumerate(stale_runs, start=1):
            partition_path = f"{draft_path}/run_no={run_no}"
            target.folder.write_text(
                f"{partition_path}/{_SOURCE_MANIFEST}",
                f"{versions[run]}\n{actual[run_no]}",
            )
            results.append(_publish(target, run, actual[run_no], partition_path))
    return sorted(results, key=lambda result: result.run_name)


def summarize_published_sources(target: RunFolders, result: PublishResult) -> DataFrame:
    """Read the output of ``publish_run`` back from ``target`` and count rows and tickers per source path."""
    return (
        target.read(run_path(result.run_name), _SCHEMA_WITH_SOURCE)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
        )
        .select(
            F.lit(result.run_name).alias("run_name"),
            "file_path",
            F.lit(result.target_prefix).alias("target_prefix"),
            "row_count",
            "ticker_count",
            F.lit(result.size_mb).alias("size_mb"),
        )
    )
