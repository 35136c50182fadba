"""Scheduled entry points: the daily ingest, and the refresh that also builds and tests the marts."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from quotemill.operators.extraction import LOOK_BACK_DAYS
from quotemill.plans.extract import ExtractSummary, run_extract
from quotemill.plans.load import LoadAbortedError, LoadSummary, OnError, load_files
from quotemill.plans.marts import MartBuild
from quotemill.plans.publish import PublishResult, publish_extract
from quotemill.plans.runs import RunPolicy, RunReport, Stages, run_stages
from quotemill.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RejectedExtract:
    refused: str


@dataclass(frozen=True)
class DailyIngest:
    """Extract, publish and load one run. Stages exchange data only through files.

    ``run_date`` and ``run_time`` identify the run; restarting with the same values resumes it.
    """

    warehouse: Warehouse
    universe_symbols: DataFrame
    vendor_quotes: DataFrame
    run_date: date
    run_time: datetime
    look_back_days: int = LOOK_BACK_DAYS

    def run(
        self, policy: RunPolicy = RunPolicy(), stop_after: str | None = None
    ) -> RunReport:
        """Ingest the run's prices into the raw table. Any invalid row aborts the load without adding rows."""
        return self._run({"load": self.load}, policy, stop_after)

    def refresh(
        self,
        pending_files: DataFrame,
        marts: MartBuild,
        policy: RunPolicy = RunPolicy(),
        stop_after: str | None = None,
    ) -> RunReport:
        """Run the ingest, load pending landing files, then build and test the marts.

        An extract with an invalid row is rejected in full and reported, but does not block the other files.
        """
        downstream_stages = {
            "load_extract": self._load_or_refuse,
            "load_landing": lambda: load_files(
                self.warehouse.raw, pending_files, self.run_time
            ),
            **marts.stages(),
        }
        return self._run(downstream_stages, policy, stop_after)

    def _run(
        self, downstream_stages: Stages, policy: RunPolicy, stop_after: str | None
    ) -> RunReport:
        stages = {
            "extract": self._extract,
            "publish": self.publish,
            **downstream_stages,
        }
        return run_stages(
            self.warehouse.journal,
            f"{self.run_date} at {self.run_time}",
            stages,
            policy,
            stop_after,
        )

    def _extract(self) -> ExtractSummary:
        return run_extract(
            self.universe_symbols,
            self.vendor_quotes,
            self.warehouse.extracts,
            self.run_date,
            self.run_time,
            self.look_back_days,
        )

    def publish(self) -> PublishResult:
        """Publish the run's extract."""
        return publish_extract(
            self.warehouse.extracts, self.warehouse.published, str(self.run_date)
        )

    def load(self) -> LoadSummary:
        """Load the published run atomically."""
        files = self.warehouse.published.landing_rows(str(self.run_date))
        return load_files(
            self.warehouse.raw, files, self.run_time, on_error=OnError.ABORT
        )

    def _load_or_refuse(self) -> LoadSummary | RejectedExtract:
        try:
            return self.load()
        except LoadAbortedError as error:
            log.error("%s", error)
            return RejectedExtract(str(error))
