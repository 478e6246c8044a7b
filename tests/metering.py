"""Collect Spark input and shuffle row counts for a block of test code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def metered(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield a metrics object whose ``rows_read`` and ``rows_shuffled`` are set when the block exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    # In long sessions Spark evicts skipped stages immediately. They process no rows, so they can be ignored.
    tracker = spark.sparkContext.statusTracker()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
