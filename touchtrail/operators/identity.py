"""Identity resolution: map matched cookies to persons and build cross-device paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from touchtrail.operators.components import connected_components
from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    TOUCH_ORDER,
    cut_journeys,
    leads_to_conversion,
    aggregate_journeys,
)
from touchtrail.operators.skew import Lookup, with_totals
from touchtrail.workspace import checkpointed

PERSON_KEYS = ("person_id", "projectid")
MATCH_KEYS = ("projectid", "clientid", "other_clientid")


def resolve_persons(matches: DataFrame) -> DataFrame:
    """Map each matched cookie to its person's ID (the smallest cookie ID) and ``cookies`` count.

    Persons are the connected components of a project's matches, ignoring rows with null keys.
    """
    edges = matches.select(*MATCH_KEYS).dropna().toDF("projectid", "one", "other")
    persons = with_totals(
        connected_components(edges, ["projectid"]),
        ["projectid", "component"],
        person_id=F.min("node"),
        cookies=count("*"),
    )
    return persons.select(
        "projectid", col("node").alias("clientid"), "person_id", "cookies"
    )


def exclude_client_matches(matches: DataFrame, clients: Lookup) -> DataFrame:
    """Drop matches that reference any of ``clients`` on either side."""
    filtered = clients.join_for_reuse(matches.select(*MATCH_KEYS), CLIENT_KEYS, "anti")
    swapped = filtered.select("projectid", "other_clientid", "clientid").toDF(
        *MATCH_KEYS
    )
    return clients.join(swapped, CLIENT_KEYS, "anti")


def build_person_steps(
    touches: DataFrame, matches: DataFrame, conversions: DataFrame | None = None
) -> DataFrame:
    """Build journey steps per person, treating each unmatched cookie as a separate person.

    If open journeys are not needed, pass all conversion rows of ``touches`` as ``conversions``.
    Only touches that lead to a conversion are then kept and re-read for partitioning and sorting.
    """
    secondary_cookies = resolve_persons(matches).filter(
        col("clientid") != col("person_id")
    )
    person_lookup = Lookup(secondary_cookies.drop("cookies"))
    touches = touches.select(*CLIENT_KEYS, *TOUCH_ORDER)
    if conversions is None:
        person_touches = person_lookup.join_for_reuse(touches, CLIENT_KEYS, "left")
    else:
        converter_touches = _build_converting_cookie_lookup(
            conversions, person_lookup
        ).join(touches, CLIENT_KEYS)
        person_touches = checkpointed(
            converter_touches.filter(leads_to_conversion()).drop("last_conversion_ms")
        )
    return cut_journeys(
        _fill_person_id(person_touches), PERSON_KEYS, (*TOUCH_ORDER, "clientid")
    )


def count_person_paths(touches: DataFrame, matches: DataFrame) -> DataFrame:
    """Count person-level conversions by path, including how many span multiple cookies."""
    steps = build_person_steps(touches, matches).filter("converted")
    journeys = aggregate_journeys(
        steps, PERSON_KEYS, is_mixed=F.min("clientid") != F.max("clientid")
    )
    return journeys.groupBy("projectid", "user_path").agg(
        count("*").alias("conversions"), count_if("is_mixed").alias("cross_cookie")
    )


def _fill_person_id(df: DataFrame) -> DataFrame:
    return df.withColumn("person_id", coalesce("person_id", "clientid"))


def _build_converting_cookie_lookup(
    conversions: DataFrame, person_lookup: Lookup
) -> Lookup:
    """Map every cookie of a converting person to that person's ``last_conversion_ms``.

    ``person_id`` is null for the canonical cookie, which supplies the person's ID and is absent
    from ``person_lookup``.
    """
    resolved = _fill_person_id(person_lookup.join(conversions, CLIENT_KEYS, "left"))
    converters = Lookup(
        resolved.groupBy(*PERSON_KEYS).agg(
            F.max("hittimestamp").alias("last_conversion_ms")
        )
    )
    canonical_cookies = converters.table.withColumnRenamed("person_id", "clientid")
    secondary_cookies = converters.join(person_lookup.table, PERSON_KEYS)
    return Lookup(
        secondary_cookies.unionByName(canonical_cookies, allowMissingColumns=True)
    )
