"""File and folder utilities for Hadoop-compatible file systems."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_SPARK_OUTPUT_PATTERNS = ("part-*", "_*", ".*")
_MAX_CONCURRENT_RENAMES = 32


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def list_committed_folders(spark: SparkSession, parent: str) -> set[str]:
    """Return the names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    markers = _glob_status(spark, parent, f"*/{_SUCCESS_MARKER}")
    return {marker.getPath().getParent().getName() for marker in markers}


def fingerprint_files(spark: SparkSession, locations: Sequence[str]) -> int:
    """Return a hash that changes when a file in ``locations`` is added, removed or modified."""
    files = spark.read.format("binaryFile").load(
        list(locations), recursiveFileLookup=True
    )
    return (
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
        or 0
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders matching a glob pattern or literal path."""
    path, file_system = locate(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def check_no_input_overwrite(
    spark: SparkSession, output: str, inputs: Sequence[str]
) -> None:
    """Raise if overwriting ``output`` would delete any of ``inputs``."""
    output_prefix = _qualify_path(spark, output)
    for location in inputs:
        if _qualify_path(spark, location).startswith(output_prefix):
            raise ValueError(f"the output folder {output} holds the input {location}")


def validate_output_contents(
    spark: SparkSession, output: str, partition_cols: Sequence[str] = ()
) -> None:
    """Raise if ``output`` contains anything but Spark output partitioned by ``partition_cols``."""
    if entry_count := len(_glob_status(spark, output, "*")):
        allowed = ",".join(
            [*_SPARK_OUTPUT_PATTERNS, *(f"{column}=*" for column in partition_cols)]
        )
        if len(_glob_status(spark, output, f"{{{allowed}}}")) < entry_count:
            raise ValueError(
                f"{output} holds other files than earlier output and is not replaced"
            )


def change_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the newly written part files in ``folder``, in parallel."""

    def rename_part(part: JavaObject) -> None:
        target, file_system = locate(
            spark, part.getPath().toString().removesuffix(old_ext) + new_ext
        )
        if not file_system.rename(part.getPath(), target):
            raise OSError(f"could not rename {part.getPath().toString()}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part, _glob_status(spark, folder, f"part-*{old_ext}")))


def merge_part_files(
    spark: SparkSession, header: bytes, parts_dir: str, folder: str
) -> None:
    """Concatenate ``header`` and the part files into a single file in ``folder`` and commit it.

    Any previous version of the file remains readable until the new one is complete.
    """

    def get_part_number(part: JavaObject) -> int:
        return int(part.getName().split("-")[1])

    existing = [
        status.getPath().getName() for status in _glob_status(spark, folder, "part-*")
    ]
    if len(existing) > 1:
        raise ValueError(
            f"{folder} holds other files than an earlier report and is not replaced"
        )
    temp_path, file_system = locate(spark, f"{folder}/_draft")
    target, _ = locate(
        spark, f"{folder}/{existing[0] if existing else 'part-00000.csv'}"
    )
    marker, _ = locate(spark, f"{folder}/{_SUCCESS_MARKER}")
    part_paths = [
        status.getPath() for status in _glob_status(spark, parts_dir, "part-*")
    ]
    _, source_file_system = locate(spark, parts_dir)
    with closing(file_system.create(temp_path)) as output_stream:
        output_stream.write(header)
        for part in sorted(part_paths, key=get_part_number):
            with closing(source_file_system.open(part)) as input_stream:
                input_stream.transferTo(output_stream)
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
        file_system, temp_path, target, _build_overwrite_options(spark)
    )
    file_system.createNewFile(marker)


def _build_overwrite_options(spark: SparkSession) -> JavaObject:
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    return options


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    path, file_system = locate(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(path) or []


def _qualify_path(spark: SparkSession, location: str) -> str:
    path, file_system = locate(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/") + "/"
