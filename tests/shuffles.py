"""Test helper for collecting Spark shuffle metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_writes(action: Callable[[], object]) -> tuple[int, int]:
    """Run ``action`` and return the total shuffle records and bytes written by its jobs."""
    sc = SparkSession.active().sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_ids = [
        stage_id
        for stage_id in stage_ids
        if sc.statusTracker().getStageInfo(stage_id).isDefined()
    ]
    stages = [sc.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )
