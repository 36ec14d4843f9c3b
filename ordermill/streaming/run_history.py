"""Run history tracking for tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_literal
from ordermill.sources.warehouse import Warehouse


@dataclass
class Run:
    """An in-progress task run. The task may override ``state``, for example with SKIPPED."""

    state: str = "SUCCEEDED"
    error_message: str | None = None


@contextmanager
def recorded_run(warehouse: Warehouse, task_name: str) -> Iterator[Run]:
    """Record the block as a run in ``warehouse.task_runs``. Exceptions are recorded with their message and re-raised."""
    run, scheduled_time = Run(), warehouse.clock()
    try:
        yield run
    except Exception as error:
        run.state, run.error_message = "FAILED", str(error)
        raise
    except BaseException:
        run.state = "CANCELLED"
        raise
    finally:
        row = {
            "task_name": F.lit(task_name),
            "state": F.lit(run.state),
            "scheduled_time": timestamp_literal(scheduled_time),
            "completed_time": timestamp_literal(warehouse.clock()),
            "error_message": F.lit(run.error_message),
        }
        warehouse.task_runs.append(
            warehouse.spark.range(1, numPartitions=1).withColumns(row)
        )
