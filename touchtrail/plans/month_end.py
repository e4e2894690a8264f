"""End-to-end month-end jobs: return on ad spend by channel and the inactive client purge."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from touchtrail.functions.goals import has_no_goal
from touchtrail.functions.times import midnight_ms
from touchtrail.operators.attribution import compute_linear_credit
from touchtrail.operators.costs import compute_channel_returns, get_study_spend
from touchtrail.operators.deliveries import (
    as_merged_table,
    get_delivered_hit_hashes,
    mark_merge_candidates,
    merge_lines,
)
from touchtrail.operators.identity import (
    PERSON_KEYS,
    build_person_steps,
    exclude_client_matches,
)
from touchtrail.operators.journeys import CLIENT_KEYS, TOUCH_ORDER
from touchtrail.operators.quality import build_conversion_reports, find_outlier_clients
from touchtrail.operators.retention import RetentionPolicy, reconcile_purge_counts
from touchtrail.operators.touches import get_usable_hits
from touchtrail.plans.inputs import read_mergeable_lines, read_deduplicated_hits
from touchtrail.sources.csv_files import write_report
from touchtrail.sources.folders import check_no_input_overwrite
from touchtrail.sources.hits import read_hit_files
from touchtrail.sources.tables import (
    AD_COSTS,
    COOKIE_MATCHES,
    CURRENT,
    HISTORY,
    PROJECT_GOALS,
    read_all_hits,
    read_table,
    table_path,
    write_table,
)
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import (
    checkpointed,
    make_unique_path,
    tabled,
    materialize_partitioned,
)

# Hit columns required downstream of the merge.
_USABLE_HIT_COLUMNS = (*CLIENT_KEYS, *TOUCH_ORDER, "src", "is_plain")


def month_end_channel_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute each channel's cleaned conversions, revenue and return on ad spend from raw input.

    Deduplicates the exports and merges in the deliveries, writing rejects to ``quarantine``.
    Drops crawlers, placeholder IDs and duplicate conversions (repeats and echoes). Builds journeys
    per person and compares their linear attribution credit with ad spend in the single-file
    ``report``. No state is reused from previous runs.
    """
    if len(study.goals) != 1:
        raise ValueError(
            "revenue is the value of one goal, so the study must have exactly one"
        )
    output = output or make_unique_path(spark, "channel-returns")
    updates = read_mergeable_lines(spark, data_dir, f"{output}/quarantine").filter(
        study.in_period()
    )
    hits = _materialize_merged_hits(
        as_merged_table(read_deduplicated_hits(spark, data_dir, study)), updates, study
    )

    outliers = find_outlier_clients(hits)
    filtered_hits = outliers.join_for_reuse(hits, CLIENT_KEYS, "anti")
    deduplicated_reports = build_conversion_reports(filtered_hits).filter("NOT is_echo")
    conversions = tabled(deduplicated_reports.select(*CLIENT_KEYS, *TOUCH_ORDER))
    touches = (
        filtered_hits.filter("is_plain").select(*conversions.columns).union(conversions)
    )
    matches = exclude_client_matches(
        read_table(spark, data_dir, COOKIE_MATCHES), outliers
    )
    credit = compute_linear_credit(
        build_person_steps(touches, matches, conversions), PERSON_KEYS
    )

    goal = read_table(spark, data_dir, PROJECT_GOALS).filter(
        col("goal") == study.goals[0]
    )
    spend = get_study_spend(read_table(spark, data_dir, AD_COSTS), study)
    returns = checkpointed(
        compute_channel_returns(spend, credit, goal.select("projectid", "value_cents"))
    )
    write_report(returns, f"{output}/report", ["projectid", "month", "channel"])
    return returns


def inactive_client_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2019, 8, 1),
) -> DataFrame:
    """Copy both hit tables and the cookie matches, excluding persons inactive since ``cutoff``.

    Writes the three tables to ``output`` as a data directory, overwriting earlier copies. The input
    is not modified. Returns a row count reconciliation by table and project.
    """
    output = output or make_unique_path(spark, "purged")
    inputs = {
        table: table_path(data_dir, table)
        for table in (HISTORY, CURRENT, COOKIE_MATCHES)
    }
    for table in inputs:
        check_no_input_overwrite(
            spark, table_path(output, table), list(inputs.values())
        )
    matches = spark.read.parquet(inputs[COOKIE_MATCHES], mergeSchema=True)
    retention = RetentionPolicy(
        read_all_hits(spark, data_dir), matches, midnight_ms(cutoff)
    )

    retained, purged = {}, {}
    for table in (HISTORY, CURRENT):
        hits = read_hit_files(spark, inputs[table], required=())
        retained[table], purged[table] = retention.split_hits(hits)
    purged[CURRENT], purged[HISTORY] = retention.count_erased(purged[CURRENT])
    retained[COOKIE_MATCHES], purged_matches = retention.split_matches(matches)
    purged[COOKIE_MATCHES] = purged_matches.withColumn("count", lit(1))

    def write_and_reconcile(table: str) -> DataFrame:
        id_columns = (
            ["clientid", "other_clientid"] if table == COOKIE_MATCHES else ["clientid"]
        )
        written = write_table(retained[table], table_path(output, table))
        reconciliation = reconcile_purge_counts(written, purged[table], id_columns)
        return reconciliation.select(lit(table).alias("source_table"), "*")

    return reduce(DataFrame.union, map(write_and_reconcile, inputs))


def _materialize_merged_hits(
    archive: DataFrame, updates: DataFrame, study: Study
) -> DataFrame:
    """Merge in ``updates`` and materialize the usable hits, scanning ``archive`` only once.

    Only the few hits that an update may affect keep all their columns and go through the merge.
    Conversions and hits without a goal are stored separately to allow partition pruning.
    """

    def filter_and_flag_hits(hits: DataFrame) -> DataFrame:
        return get_usable_hits(hits, study).withColumn("is_plain", has_no_goal())

    hit_hashes = get_delivered_hit_hashes(updates)
    is_candidate = col("is_touched")
    flagged_hits = mark_merge_candidates(filter_and_flag_hits(archive), hit_hashes)
    merge_only_columns = {
        name: when(is_candidate, col(name))
        for name in archive.columns
        if name not in _USABLE_HIT_COLUMNS
    }
    staged = materialize_partitioned(
        flagged_hits.withColumns(merge_only_columns),
        "is_touched",
        "is_conversion",
        "is_plain",
    )
    merged = merge_lines(
        staged.filter(is_candidate).select(*archive.columns), updates, all_touched=True
    )
    return (
        staged.filter(~is_candidate)
        .select(*_USABLE_HIT_COLUMNS)
        .union(tabled(filter_and_flag_hits(merged).select(*_USABLE_HIT_COLUMNS)))
    )
