"""Tables in a data directory, each stored as a Parquet file or folder named ``<table>.parquet``.

Batch reads of hits cast the stored types to the hit schema. All other tables, and all streaming
reads, use explicit schemas.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchtrail.sources.folders import validate_output_contents
from touchtrail.sources.hits import HIT_COLUMNS, HIT_SCHEMA, read_hit_files, read_hits

HISTORY = "hits_history"
CURRENT = "hits_current"
DELIVERIES = "hit_deliveries"
COOKIE_MATCHES = "cookie_matches"
AD_COSTS = "ad_costs"
PROJECT_GOALS = "project_goals"
REPORT_REQUESTS = "report_requests"

SCHEMAS = {
    HISTORY: HIT_SCHEMA,
    CURRENT: HIT_SCHEMA,
    DELIVERIES: ", ".join(
        [
            "line_id bigint",
            "received_at timestamp",
            *(f"{name} string" for name in HIT_COLUMNS),
        ]
    ),
    COOKIE_MATCHES: (
        "projectid bigint, clientid string, other_clientid string, matched_at timestamp"
    ),
    AD_COSTS: (
        "cost_id bigint, projectid bigint, cost_date date, channel string, amount_cents bigint, "
        "reported_at timestamp"
    ),
    PROJECT_GOALS: (
        "projectid bigint, goal bigint, goal_name string, funnel_step int, value_cents bigint"
    ),
    REPORT_REQUESTS: (
        "request_id bigint, projectid bigint, date_start string, date_finish string, "
        "product_name string, target_numbers array<bigint>, source_platform array<string>, "
        "output_path string"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def hit_paths(data_dir: str) -> list[str]:
    """Return the paths of the historical and current hit exports."""
    return [table_path(data_dir, HISTORY), table_path(data_dir, CURRENT)]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if table in (HISTORY, CURRENT):
        return read_hit_files(spark, table_path(data_dir, table), required=()).select(
            *HIT_COLUMNS
        )
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source treats a literal path as a directory; a glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def read_all_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the historical and current exports. Hits present in both appear twice."""
    return read_hits(spark, hit_paths(data_dir))


def write_table(rows: DataFrame, folder: str, layout: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and return the written table."""
    validate_output_contents(rows.sparkSession, folder, layout)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        folder, partitionBy=list(layout)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
