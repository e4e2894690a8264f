"""Read Parquet hit exports, handling schema evolution across files."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchtrail.functions.text import parse_integer
from touchtrail.sources.folders import glob_paths

# The eleven hit columns and their types.
HIT_TYPES = {
    "projectid": "bigint",
    "clientid": "string",
    "hittimestamp": "bigint",
    "ga_sourcemedium": "string",
    "utm_source": "string",
    "utm_medium": "string",
    "adr_typenum": "string",
    "adr_profile": "string",
    "ga_location": "string",
    "goal": "bigint",
    "src": "string",
}
HIT_COLUMNS = tuple(HIT_TYPES)
HIT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in HIT_TYPES.items())
NUMBER_COLUMNS = tuple(name for name, dtype in HIT_TYPES.items() if dtype == "bigint")

# Columns present in only some exports, in the order they were introduced.
OPTIONAL_COLUMNS = ("adr_format", "utm_campaign", "landing_url")


def read_hit_files(
    spark: SparkSession,
    locations: str | Sequence[str],
    required: Sequence[str] = HIT_COLUMNS,
) -> DataFrame:
    """Read files, folders or glob patterns into one DataFrame with a merged schema.

    The eleven hit columns come first, matched case-insensitively and cast to their declared types;
    extra columns follow unchanged. Raises if a ``required`` column is missing from every file.
    """
    locations = [locations] if isinstance(locations, str) else list(locations)
    if not locations:
        raise ValueError("no input location was given")
    scans = _build_compatible_scans(spark, locations)
    present_cols = {name.lower() for scan in scans for name in scan.columns}
    missing_cols = [name for name in required if name not in present_cols]
    if missing_cols:
        raise ValueError(f"no input file has the hit columns {', '.join(missing_cols)}")
    merged = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(with_hit_types, scans),
    )
    known_cols = [
        *HIT_COLUMNS,
        *(name for name in OPTIONAL_COLUMNS if name in present_cols),
    ]
    extra_cols = sorted(
        f"`{name}`" for name in merged.columns if name.lower() not in known_cols
    )
    return merged.select(*known_cols, *extra_cols)


def read_hits(spark: SparkSession, locations: str | Sequence[str]) -> DataFrame:
    """Read the eleven typed hit columns from ``locations`` without deduplicating rows."""
    return read_hit_files(spark, locations).select(*HIT_COLUMNS)


def with_hit_types(rows: DataFrame) -> DataFrame:
    """Cast the hit columns and place them first. Missing or malformed values become null."""
    source_fields = {name.lower(): (name, dtype) for name, dtype in rows.dtypes}
    hit_cols = [
        _cast_column(name, source_fields.get(name), dtype)
        for name, dtype in HIT_TYPES.items()
    ]
    extra_cols = [
        f"`{name}`" for name in rows.columns if name.lower() not in HIT_COLUMNS
    ]
    return rows.select(*hit_cols, *extra_cols)


def _cast_column(
    name: str, source_field: tuple[str, str] | None, target_type: str
) -> Column | str:
    if source_field == (name, target_type):
        return name
    if source_field is None:
        return lit(None).cast(target_type).alias(name)
    source_name, source_type = source_field
    if source_type == "string" and name in NUMBER_COLUMNS:
        return parse_integer(source_name).alias(name)
    return col(source_name).try_cast(target_type).alias(name)


def _build_compatible_scans(
    spark: SparkSession, locations: list[str], **options: str
) -> list[DataFrame]:
    """Read all locations in one scan, bisecting them recursively if column types conflict."""
    try:
        return [spark.read.options(**options).parquet(*locations, mergeSchema=True)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        paths = [path for location in locations for path in glob_paths(spark, location)]
        if len(paths) == 1:
            # The conflict is within one folder. Set basePath to preserve its partition columns.
            options = {"basePath": paths[0]} | options
            files = spark.read.format("binaryFile").load(paths).inputFiles()
            paths = sorted(map(unquote, files))
        if len(paths) < 2:
            raise
    mid = len(paths) // 2
    return _build_compatible_scans(
        spark, paths[:mid], **options
    ) + _build_compatible_scans(spark, paths[mid:], **options)
