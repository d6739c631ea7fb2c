"""Job reporting: CSV reports, run reports and the metrics log."""

import json
import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, struct, to_json

from tallyloom.sources.filesystem import SharedPath
from tallyloom.sources.tables import from_rows, write_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# Use RFC 4180 quoting and preserve whitespace in values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
METRIC_SCHEMA = "run_id string, stage string, metric string, value double"


class Metric(NamedTuple):
    """A single record in the metrics log."""

    run_id: str
    stage: str
    metric: str
    value: float | None


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV, and return a DataFrame that reads it back.

    If ``df`` is sorted, reading the part files in name order preserves the sort order.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)


class RunReport:
    """Diagnostics for a job run, logged and written to ``_report/`` under the job's output.

    Readers of the output skip that directory. Overwriting the output deletes it, so write it last.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.folder = f"{output}/_report"

    def _store(self, name: str, content: object) -> None:
        text = json.dumps(content, indent=1, ensure_ascii=False)
        SharedPath(self._spark, f"{self.folder}/{name}.json").write_text(text + "\n")

    def facts(self, **stats: object) -> None:
        """Write counts and other summary values to ``facts.json``."""
        self._store("facts", stats)
        log.info("%s", stats)

    def preview(self, name: str, df: DataFrame) -> None:
        """Write the schema and a few sample rows of ``df`` to ``<name>.json``."""
        row_json = to_json(
            struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
        )
        rows = [json.loads(row[0]) for row in df.select(row_json).take(PREVIEW_ROWS)]
        self._store(name, {"schema": dict(df.dtypes), "rows": rows})
        log.info("%s%s", df.schema.treeString(), "\n".join(map(str, rows)))

    def problems(self, name: str, df: DataFrame, description: str) -> None:
        """Write ``df`` to the table ``<name>/``, and log a warning if it is not empty."""
        if n_rows := write_table(df, f"{self.folder}/{name}").count():
            log.warning("%d %s; see %s/%s", n_rows, description, self.folder, name)


def append_metrics(
    spark: SparkSession, metrics: Iterable[Metric], path: str
) -> DataFrame:
    """Append metrics with the current timestamp to the log at ``path``; return the new metrics."""
    metrics_df = from_rows(spark, list(metrics), METRIC_SCHEMA)
    timestamped_df = metrics_df.withColumn("timestamp", current_timestamp())
    timestamped_df.coalesce(1).write.mode("append").options(**CSV_OPTIONS).csv(path)
    return metrics_df


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a metrics log."""
    schema = f"{METRIC_SCHEMA}, timestamp timestamp"
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
