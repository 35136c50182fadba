"""Incremental daily ingest: fetch only missing, suspect or re-adjusted prices instead of the full five years."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.repairs import readjusted_tickers, refetch_plan
from quotemill.operators.extraction import (
    get_current_universe,
    request_join_condition,
    get_quote_cells,
)
from quotemill.operators.validation import usable_prices
from quotemill.plans.daily import DailyIngest
from quotemill.plans.extract import extract_universe_bars, write_extract
from quotemill.plans.runs import RunPolicy, RunReport, run_stages
from quotemill.plans.warehouse import FETCH_PLAN, FETCH_RESULTS, RAW_TABLE
from quotemill.schemas import RAW_PRICES
from quotemill.scratch import materialize

log = logging.getLogger(__name__)

PLANNED, READJUSTED = "planned", "readjusted"

_REQUEST_COLUMNS = ["ticker", "start_date", "end_date"]


@dataclass(frozen=True)
class FetchSummary:
    requests: int
    unanswered_requests: int


@dataclass(frozen=True)
class Backfill:
    """Plan, extract, publish and load an ``ingest`` run for a subset of tickers and dates.

    ``requests`` specifies the subset by ``ticker``, ``start_date`` and exclusive ``end_date``. It defaults to the
    output of ``refetch_plan`` plus the full look-back window of each ticker the vendor has re-adjusted. The staging
    layer stores the plan, so a restart fetches the same ranges, and records whether each request returned data.
    """

    ingest: DailyIngest
    requests: DataFrame | None = None

    def run(
        self, policy: RunPolicy = RunPolicy(), stop_after: str | None = None
    ) -> RunReport:
        """Run the backfill stages.

        Any invalid row fails the load. If no request returns data, the run succeeds without publishing or loading.
        """
        ingest = self.ingest
        stages = {
            "plan": self._plan,
            "extract": self._extract,
            "publish": self._if_fetched(ingest.publish),
            "load": self._if_fetched(ingest.load),
        }
        run_id = f"top-up of {ingest.run_date} at {ingest.run_time}"
        return run_stages(ingest.warehouse.journal, run_id, stages, policy, stop_after)

    def with_reasons(self, new_rows: DataFrame) -> DataFrame:
        """Add a ``fetch_reason`` column to the raw rows appended by this run."""
        planned = self.ingest.warehouse.staging.read(FETCH_PLAN).filter(
            F.col("fetch_reason") == PLANNED
        )
        matched, unmatched = (
            new_rows.join(planned, request_join_condition(new_rows, planned), how)
            for how in ("semi", "anti")
        )
        return matched.withColumn("fetch_reason", F.lit(PLANNED)).union(
            unmatched.select("*", F.lit(READJUSTED))
        )

    def _universe(self) -> DataFrame:
        return get_current_universe(self.ingest.universe_symbols, self.ingest.run_date)

    def _answers(self, tickers: DataFrame) -> DataFrame:
        cells = get_quote_cells(
            self.ingest.vendor_quotes, self.ingest.run_date, self.ingest.look_back_days
        )
        return extract_universe_bars(cells, materialize(tickers, "universe"))

    def _plan(self) -> None:
        warehouse = self.ingest.warehouse
        run_date = self.ingest.run_date
        look_back_days = self.ingest.look_back_days
        plan_columns = [*_REQUEST_COLUMNS, F.lit(PLANNED).alias("fetch_reason")]
        if self.requests is not None:
            plan = self.requests.select(*plan_columns).distinct()
        else:
            with warehouse.raw.transaction() as txn:
                txn.create_if_absent(RAW_TABLE, RAW_PRICES)
            usable = materialize(usable_prices(warehouse.staged_prices()), "usable")
            gaps = refetch_plan(
                usable, self._universe(), run_date, look_back_days=look_back_days
            )
            readjusted = readjusted_tickers(usable, self._answers(self._universe()))
            full_window_columns = map(
                F.lit, (run_date - timedelta(days=look_back_days), run_date, READJUSTED)
            )
            plan = gaps.select(*plan_columns).union(
                readjusted.select("ticker", *full_window_columns)
            )
        warehouse.staging.replace(FETCH_PLAN, plan)

    def _extract(self) -> FetchSummary:
        warehouse = self.ingest.warehouse
        plan = warehouse.staging.read(FETCH_PLAN)
        bars = materialize(
            self._answers(self._universe().join(plan, "ticker", "left_semi")), "answers"
        )
        answered, unanswered = (
            plan.join(bars, request_join_condition(bars, plan), how)
            for how in ("semi", "anti")
        )
        results = answered.withColumn("answered", F.lit(True)).union(
            unanswered.select("*", F.lit(False))
        )
        results = warehouse.staging.replace(FETCH_RESULTS, results)
        summary = FetchSummary(
            *results.agg(F.count("*"), F.count_if(~F.col("answered"))).first()
        )
        if summary.unanswered_requests:
            log.warning(
                "%d requests got no answer; see the table %s",
                summary.unanswered_requests,
                FETCH_RESULTS,
            )
        if summary.unanswered_requests < summary.requests:
            requested_bars = bars.join(
                plan, request_join_condition(bars, plan), "left_semi"
            )
            write_extract(
                requested_bars,
                warehouse.extracts,
                str(self.ingest.run_date),
                self.ingest.run_time,
            )
        return summary

    def _if_fetched(self, stage: Callable[[], object]) -> Callable[[], object]:
        staging = self.ingest.warehouse.staging
        return lambda: (
            None
            if staging.read(FETCH_RESULTS).filter("answered").isEmpty()
            else stage()
        )
