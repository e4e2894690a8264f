"""Data retention: purge the records of inactive persons and reconcile the row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from touchtrail.operators.identity import PERSON_KEYS, resolve_persons
from touchtrail.operators.journeys import CLIENT_KEYS
from touchtrail.operators.skew import Lookup, lookup_join
from touchtrail.workspace import checkpointed


class RetentionPolicy:
    """Retains the rows of persons with a hit at or after the cutoff on any of their cookies."""

    def __init__(self, hits: DataFrame, matches: DataFrame, cutoff_ms: int) -> None:
        self._is_recent = col("hittimestamp") >= cutoff_ms
        self._is_old = isnull("hittimestamp") | ~self._is_recent
        has_recent_hit = bool_or(~self._is_old).alias("is_seen")
        old_hit_count = count_if(self._is_old).alias("_old_hits")
        clients = checkpointed(
            hits.groupBy(*CLIENT_KEYS).agg(has_recent_hit, old_hit_count)
        )
        persons = checkpointed(resolve_persons(matches).drop("cookies"))
        active_persons = persons.join(
            clients.filter("is_seen"), list(CLIENT_KEYS), "semi"
        ).select(*PERSON_KEYS)
        linked_cookies = lookup_join(
            persons, active_persons.distinct(), PERSON_KEYS, "semi"
        )
        self._related = _build_cookie_lookup(linked_cookies)
        inactive_clients = clients.filter(_has_client_keys() & ~col("is_seen")).drop(
            "is_seen"
        )
        self._leaving = Lookup(
            inactive_clients.join(self._related.table, list(CLIENT_KEYS), "anti")
        )
        self._ownerless = clients.filter(~_has_client_keys()).drop("is_seen")

    def split_hits(self, hits: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split hits into retained and erased. Hits without a project or client are retained if recent.

        Recent hits are always retained, so they bypass the lookup when it would require a shuffle.
        """
        is_retained = isnull("_old_hits") & _has_client_keys()
        if self._leaving.is_broadcast:
            return _split_by_retention(hits, self._leaving, ~self._is_old | is_retained)
        retained, erased = _split_by_retention(
            hits.filter(self._is_old), self._leaving, is_retained
        )
        return hits.filter(self._is_recent).union(retained), erased

    def split_matches(self, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split matches into retained and erased. Incomplete matches are always erased."""
        is_retained = isnotnull("_listed") & isnotnull("other_clientid")
        return _split_by_retention(matches, self._related, is_retained)

    def count_erased(self, erased: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-cookie counts of the hits ``erased`` from one subset and from the remainder.

        Each cookie's total erased count is already known, so the remainder is not rescanned.
        """
        subset_counts = checkpointed(erased.groupBy(*CLIENT_KEYS).count())
        remaining_counts = (
            self._leaving.table.unionByName(self._ownerless)
            .unionByName(
                subset_counts.select(*CLIENT_KEYS, (-col("count")).alias("_old_hits"))
            )
            .groupBy(*CLIENT_KEYS)
            .agg(F.sum("_old_hits").alias("count"))
        )
        return subset_counts, remaining_counts.filter(col("count") > 0)


def _has_client_keys() -> Column:
    return isnotnull("projectid") & isnotnull("clientid")


def _build_cookie_lookup(cookies: DataFrame) -> Lookup:
    return Lookup(cookies.select(*CLIENT_KEYS, lit(True).alias("_listed")))


def _split_by_retention(
    df: DataFrame, cookies: Lookup, is_retained: Column
) -> tuple[DataFrame, DataFrame]:
    joined = cookies.join(df, CLIENT_KEYS, "left")
    columns = [f"`{c}`" for c in df.columns]
    return joined.filter(is_retained).select(*columns), joined.filter(
        ~is_retained
    ).select(*columns)


def reconcile_purge_counts(
    written: DataFrame, erased: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Count the original, ``written`` and ``erased`` rows and the distinct erased IDs per project.

    Each row of ``erased`` represents ``count`` rows with the same IDs.
    """
    retained = written.select("projectid", lit(True).alias("is_kept"))
    ids = posexplode(array(*id_columns)).alias("side", "id")
    erased_ids = erased.select("projectid", "count", ids)
    rows_kept = count("is_kept")
    rows_erased = coalesce(F.sum(when(col("side") == 0, col("count"))), lit(0))
    return (
        retained.unionByName(erased_ids, allowMissingColumns=True)
        .groupBy("projectid")
        .agg(
            (rows_kept + rows_erased).alias("rows_before"),
            rows_kept.alias("rows_kept"),
            rows_erased.alias("rows_erased"),
            count_distinct("id").alias("ids_erased"),
        )
    )
