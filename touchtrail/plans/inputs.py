"""Shared readers that load and prepare job inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchtrail.operators.archive import ArchiveMerge
from touchtrail.operators.deliveries import (
    get_mergeable_lines,
    get_quarantined_lines,
    rejection_reason,
    cast_lines,
)
from touchtrail.operators.journeys import cut_journeys, journey_number
from touchtrail.operators.touches import get_study_touches, get_usable_hits
from touchtrail.sources.tables import (
    CURRENT,
    DELIVERIES,
    HISTORY,
    read_all_hits,
    read_table,
    write_table,
)
from touchtrail.study import Study
from touchtrail.workspace import checkpointed


def read_usable_hits(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read the hits in the study period that have a project, a client and a channel."""
    return get_usable_hits(read_all_hits(spark, data_dir), study)


def read_touches(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read the usable hits that have no goal or are conversions."""
    return get_study_touches(read_all_hits(spark, data_dir), study)


def read_steps(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read the touches and add each one's position in its journey."""
    return cut_journeys(read_touches(spark, data_dir, study))


def read_numbered_steps(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read the steps with ``journey_no``, which requires an extra pass over hot client keys."""
    return cut_journeys(
        read_touches(spark, data_dir, study), journey_no=journey_number()
    )


def read_mergeable_lines(
    spark: SparkSession, data_dir: str, quarantine_path: str
) -> DataFrame:
    """Read mergeable delivery lines and write the rest to ``quarantine_path`` with a reason."""
    typed = checkpointed(cast_lines(read_table(spark, data_dir, DELIVERIES)))
    write_table(
        get_quarantined_lines(typed, rejection_reason()).distinct(), quarantine_path
    )
    return get_mergeable_lines(typed)


def read_deduplicated_hits(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    """Read the hits in the study period, deduplicating the overlap between the two exports."""
    exports = (read_table(spark, data_dir, table) for table in (HISTORY, CURRENT))
    return ArchiveMerge(
        *(export.filter(study.in_period()) for export in exports)
    ).hits()
