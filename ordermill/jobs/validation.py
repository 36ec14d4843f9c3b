"""Run all ingestion checks and save the results as a single report."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import cache, partial
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import to_naive_utc
from ordermill.operators import checks
from ordermill.operators.frames import run_concurrently
from ordermill.sources.files import FileSystem

Reader = Callable[[], DataFrame]

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Columns of a flattened report, as (column name, JSON path, data type).
_FLAT_COLUMNS = [
    ("raw_count", "checks.raw_vs_prod_counts.raw_count", "bigint"),
    ("prod_count", "checks.raw_vs_prod_counts.prod_count", "bigint"),
    ("difference", "checks.raw_vs_prod_counts.difference", "bigint"),
    ("counts_status", "checks.raw_vs_prod_counts.status", "string"),
    ("raw_duplicates", "checks.duplicates.raw_duplicates", "bigint"),
    ("prod_duplicates", "checks.duplicates.prod_duplicates", "bigint"),
    ("duplicates_status", "checks.duplicates.status", "string"),
    ("total_issues", "checks.data_quality.total_issues", "bigint"),
    ("quality_status", "checks.data_quality.status", "string"),
    ("events_last_hour", "checks.recent_activity.events_last_hour", "bigint"),
    ("activity_status", "checks.recent_activity.status", "string"),
    ("task_state", "checks.task_status.state", "string"),
    ("task_status", "checks.task_status.status", "string"),
    ("unique_customers", "summary.unique_customers", "bigint"),
    ("unique_products", "summary.unique_products", "bigint"),
    ("total_revenue", "summary.total_revenue", "decimal(38,2)"),
    ("status", "status", "string"),
]


@dataclass(frozen=True)
class Report:
    """A saved report. Its content has a ``timestamp``, the ``checks`` by name, a ``summary`` and a ``status``."""

    path: str
    content: dict

    @property
    def passed(self) -> bool:
        return self.content["status"] == "PASS"


def validate(
    spark: SparkSession,
    read_events: Reader,
    read_orders: Reader,
    read_task_runs: Reader,
    as_of: datetime,
    output_dir: str,
) -> Report:
    """Run the five checks, build the summary and save the report in ``output_dir``.

    A check whose input cannot be read reports ERROR, and the others still run. The report fails if any check reports
    FAIL or ERROR; a WARN does not fail it.
    """
    read_events, read_orders = cache(read_events), cache(read_orders)
    section_builders = {
        "duplicates": lambda: checks.check_duplicates(read_events(), read_orders()),
        "data_quality": lambda: checks.check_quality(read_events()),
        "recent_activity": lambda: checks.check_activity(read_events(), as_of),
        "task_status": lambda: checks.check_task(read_task_runs()),
        "summary": lambda: checks.build_summary(read_events(), read_orders()),
    }
    results = dict(
        zip(
            section_builders,
            run_concurrently(
                spark,
                [
                    partial(_result_to_json, build)
                    for build in section_builders.values()
                ],
            ),
        )
    )
    summary_json = results.pop("summary")
    counts_json = _result_to_json(
        lambda: checks.check_counts(
            read_events(), read_orders(), _get_layer_counts(summary_json)
        )
    )
    results = {"raw_vs_prod_counts": counts_json, **results}
    has_failures = any(
        json.loads(result)["status"] in ("FAIL", "ERROR") for result in results.values()
    )

    report_json = _format_json_object(
        {
            "timestamp": json.dumps(f"{to_naive_utc(as_of).isoformat()}+00:00"),
            "checks": _format_json_object(results, indent="  "),
            "summary": summary_json,
            "status": json.dumps("FAIL" if has_failures else "PASS"),
        }
    )
    return Report(
        _save_report(spark, report_json, output_dir, as_of),
        json.loads(report_json, parse_float=Decimal),
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file or directory as one flat row per report. Metrics are null for checks with ERROR status."""
    reports = spark.read.text(path, wholetext=True).select(
        F.parse_json("value").alias("report")
    )
    return reports.select(
        *[
            F.variant_get("report", f"$.{json_path}", data_type).alias(name)
            for name, json_path, data_type in _FLAT_COLUMNS
        ]
    )


def _result_to_json(build: Reader) -> str:
    """Serialize a single-row result to JSON in Spark, because Python's encoder cannot preserve decimal precision."""
    try:
        return build().select(F.to_json(F.struct("*"), _JSON_OPTIONS)).first()[0]
    except (PySparkException, Py4JJavaError, OSError) as error:
        cause = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        return json.dumps({"status": "ERROR", "message": str(cause).partition("\n")[0]})


def _get_layer_counts(summary_json: str) -> tuple[int, int] | None:
    """Return the summary's raw and prod row counts, or None if it failed (possibly due to an unrelated column)."""
    metrics = json.loads(summary_json)
    return (
        None
        if metrics.get("status") == "ERROR"
        else (metrics["raw_events"], metrics["prod_orders"])
    )


def _format_json_object(members: dict[str, str], indent: str = "") -> str:
    """Format already serialized JSON values as a JSON object with one member per line."""
    lines = ",\n".join(
        f"{indent}  {json.dumps(name)}: {value_json}"
        for name, value_json in members.items()
    )
    return f"{{\n{lines}\n{indent}}}"


def _save_report(
    spark: SparkSession, report_json: str, output_dir: str, as_of: datetime
) -> str:
    """Save a report to a timestamped file. Reports for the same second get a numeric suffix to avoid overwrites."""
    fs = FileSystem(spark, output_dir)
    stem = f"{output_dir}/validate_report_{to_naive_utc(as_of):%Y%m%d_%H%M%S}"
    candidate_paths = (
        f"{stem}.json" if suffix == 1 else f"{stem}_{suffix}.json"
        for suffix in count(1)
    )
    path = next(path for path in candidate_paths if not fs.exists(path))
    fs.write_text(path, report_json)
    return path
