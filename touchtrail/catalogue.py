"""Job discovery, and reference SQL for jobs with exact results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from touchtrail import plans
from touchtrail.plans import (
    attribution,
    clients,
    ingest,
    journeys,
    learning,
    month_end,
    path_reports,
    quality,
    report_queue,
    stages,
    upkeep,
)
from touchtrail.streaming import feeds
from touchtrail.streaming import journeys as streamed_journeys

Job = Callable[..., DataFrame]

JOB_MODULES = (
    path_reports,
    report_queue,
    upkeep,
    month_end,
    ingest,
    quality,
    journeys,
    clients,
    attribution,
    learning,
    feeds,
    streamed_journeys,
    stages,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir`` first, by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default arguments, or None if it has none.

    The query expects the data directory's tables to be registered as views. Queries are stored
    next to the jobs, in ``sql/<job>.sql``, and share no code with them.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    common_ctes = (resources.files(plans) / "sql" / "common_terms.sql").read_text()
    return f"WITH\n{common_ctes}SELECT * FROM (\n{sql_file.read_text()})"
