"""Helpers that set up the trial environment for the predefined queries."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from ordermill.jobs import catalog
from ordermill.operators.frames import run_concurrently
from ordermill.session import work_folder
from ordermill.sources.dataset import Dataset, live_tables
from ordermill.sources.topics import FileTopic
from ordermill.sources.warehouse import Warehouse

# The export's snapshot time. Queries use it as the current time unless they are given an ``as_of``.
EXPORTED_AT = datetime(2025, 9, 1, 12)


def create_trial_warehouse(
    spark: SparkSession, as_of: datetime = EXPORTED_AT
) -> Warehouse:
    """Create an empty warehouse in the shared work directory, with its clock fixed at ``as_of``."""
    return Warehouse(spark, work_folder(spark, "warehouse"), clock=lambda: as_of)


def create_populated_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str, as_of: datetime = EXPORTED_AT
) -> Warehouse:
    """Create a trial warehouse and copy the given tables into it from the export."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_trial_warehouse(spark, as_of)
    run_concurrently(
        spark,
        [
            partial(live_tables(warehouse)[name].replace, dataset[name])
            for name in table_names
        ],
    )
    return warehouse


def register_trial_warehouse(warehouse: Warehouse) -> str:
    """Register a trial warehouse in the catalog under a unique prefix and return the prefix."""
    prefix = f"trial_{uuid4().hex}_"
    catalog.set_up_catalog(warehouse, prefix)
    return prefix


def exported_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Return a readable topic backed by the export's messages."""
    return FileTopic(Dataset(spark, data_dir).source("topic_messages"))
