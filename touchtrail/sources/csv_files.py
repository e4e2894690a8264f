"""Read and write CSV files with a header so that strings round-trip unchanged.

Spark's defaults trim values, escape with backslashes and conflate empty strings with null. These
options follow RFC 4180 instead: quotes are doubled, and null is an unquoted empty field.

A report is always a single file, regardless of size. Rows are sorted and formatted in parallel,
and the resulting part files are then concatenated as raw bytes.
"""

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from touchtrail.sources.folders import merge_part_files, validate_output_contents
from touchtrail.workspace import staging_folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV in parallel, overwriting previous output in ``folder``."""
    validate_output_contents(rows.sparkSession, folder)
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def write_report(
    rows: DataFrame, folder: str, sort_cols: Sequence[Column | str]
) -> None:
    """Write ``rows`` as a single sorted CSV file, overwriting any previous report in ``folder``."""
    validate_output_contents(rows.sparkSession, folder)
    with staging_folder(rows.sparkSession) as staging_dir:
        rows.orderBy(*sort_cols).write.options(**_CSV_OPTIONS).csv(
            staging_dir, header=False
        )
        merge_part_files(
            rows.sparkSession, _encode_header(rows.columns), staging_dir, folder
        )


def write_reports(
    rows: DataFrame,
    partition_col: str,
    folders: Mapping[str, int],
    sort_cols: Sequence[Column | str],
) -> None:
    """Write multiple reports with one sort. ``folders`` maps paths to ``partition_col`` values.

    Reports are committed sequentially. A report with no rows contains only the header.
    """
    header = _encode_header(rows.drop(partition_col).columns)
    with staging_folder(rows.sparkSession) as staging_dir:
        rows.orderBy(partition_col, *sort_cols).write.partitionBy(
            partition_col
        ).options(**_CSV_OPTIONS).csv(staging_dir, header=False)
        for folder, value in folders.items():
            validate_output_contents(rows.sparkSession, folder)
            merge_part_files(
                rows.sparkSession,
                header,
                f"{staging_dir}/{partition_col}={value}",
                folder,
            )


def read_csv(
    spark: SparkSession, folders: str | list[str], schema: str, base: str | None = None
) -> DataFrame:
    """Read ``write_csv`` output, assuming its string columns contained no nulls.

    Partition columns are discovered from ``column=value`` folders under ``base``.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    if base:
        reader = reader.option("basePath", base)
    return reader.schema(schema).csv(folders).fillna("")


def _encode_header(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=_CSV_OPTIONS["lineSep"]).writerow(columns)
    return buffer.getvalue().encode()
