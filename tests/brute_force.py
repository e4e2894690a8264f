"""Plain-Python reference implementation of hits and journeys, used to verify the Spark code."""

from collections import defaultdict
from functools import cache
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.made_up import JULY, NOVEMBER


class Touch(NamedTuple):
    time: int
    converts: bool
    channel: str


class Journey(NamedTuple):
    project: int
    client: str
    number: int
    touches: list[Touch]

    @property
    def converted(self):
        return self.touches[-1].converts

    @property
    def channels(self):
        return [touch.channel for touch in self.touches]


def get_channel(hit):
    channel = None
    if hit["src"] in ("ga", "bq"):
        channel = hit["ga_sourcemedium"]
    elif hit["src"] == "seizmik":
        channel = "seizmik_channel"
    elif hit["src"] == "adriver" and hit["adr_profile"] is not None:
        utm_tags = (
            "null" if hit[tag] is None else hit[tag]
            for tag in ("utm_source", "utm_medium")
        )
        event_type = "view" if hit["adr_typenum"] == "0" else "click"
        channel = f"{event_type}:{' / '.join(utm_tags)}:{hit['adr_profile']}"
    return (channel or "").strip("".join(map(chr, range(33)))) or None


@cache
def usable_hits(data_dir):
    """Return hits with a non-null project, client and ``channel`` that fall in the study period."""
    tables = (
        pq.read_table(f"{data_dir}/hits_{name}.parquet")
        for name in ("history", "current")
    )
    labelled_hits = (
        hit | {"channel": get_channel(hit)}
        for table in tables
        for hit in table.to_pylist()
    )
    return [
        hit
        for hit in labelled_hits
        if None
        not in (hit["projectid"], hit["clientid"], hit["channel"], hit["hittimestamp"])
        and JULY <= hit["hittimestamp"] < NOVEMBER
    ]


def split_journeys(project, client, touches):
    journey_number, current_touches = 1, []
    for touch in sorted(touches):
        current_touches.append(touch)
        if touch.converts:
            yield Journey(project, client, journey_number, current_touches)
            journey_number = journey_number + 1
            current_touches = []
    if current_touches:
        yield Journey(project, client, journey_number, current_touches)


@cache
def journeys(data_dir):
    touches_by_client = defaultdict(list)
    for hit in usable_hits(data_dir):
        if hit["goal"] in (None, -1, 5):
            touch = Touch(hit["hittimestamp"], hit["goal"] == 5, hit["channel"])
            touches_by_client[hit["projectid"], hit["clientid"]].append(touch)
    return [
        journey
        for key, touches in touches_by_client.items()
        for journey in split_journeys(*key, touches)
    ]


def load_journeys_by_project(data_dir):
    journeys_by_project = defaultdict(list)
    for journey in journeys(data_dir):
        journeys_by_project[journey.project].append(journey)
    return journeys_by_project
