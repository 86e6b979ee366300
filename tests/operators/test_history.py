"""Tests for SCD Type 2 history rebuilds, surrogate keys and point-in-time joins."""

from datetime import date, datetime, timedelta
from random import Random

from starloom.operators.history import (
    DimensionSpec,
    find_history_violations,
    rebuild_history,
)
from starloom.operators.keys import reuse_surrogate_keys, number_rows
from starloom.operators.point_in_time import point_in_time_join
from tests import brute_force
from tests.brute_force import Version, group_by_key
from tests.support import assert_same_rows, create_df, collect_rows

DIMENSION = DimensionSpec("key", "person", ("city", "state", "zip"))
OBSERVATION_SCHEMA = "person string, at timestamp, order_id string, city string, state string, zip string"


def day(number):
    return number and date(2019, 12, 31) + timedelta(days=number)


def build_history(spark, observations):
    df = create_df(spark, observations, OBSERVATION_SCHEMA).repartition(5)
    return rebuild_history(df, DIMENSION, ["city"], "at", ["order_id"])


def test_versions_track_city_and_include_other_address_attributes(spark):
    # Each observation is (day, hour, city, zip); order IDs are assigned in list order.
    observations_by_person = {
        "returns": [
            (1, 9, "A", "1"),
            (2, 9, "A", "1"),
            (3, 9, "B", "2"),
            (4, 9, "A", "1"),
        ],
        "new zip": [(1, 9, "A", "1"), (2, 9, "A", "2"), (3, 9, "A", "1")],
        "no city": [
            (1, 9, "A", "1"),
            (2, 9, None, "1"),
            (3, 9, None, "1"),
            (4, 9, "A", "1"),
        ],
        "one day": [(1, 15, "B", "2"), (1, 9, "A", "1")],
        "one instant": [(1, 9, "B", "2"), (1, 9, "A", "1")],
        "undated": [(None, 0, "A", "1"), (2, 9, "B", "2")],
    }
    observations = [
        (
            person,
            day_number and datetime(2020, 1, day_number, hour),
            f"o{n}",
            city,
            "S",
            zip_code,
        )
        for person, records in observations_by_person.items()
        for n, (day_number, hour, city, zip_code) in enumerate(records)
    ]
    columns = "person", "run", "first_seen", "city", "zip", "valid_from", "valid_to"
    versions = collect_rows(build_history(spark, observations), *columns)
    assert group_by_key(
        (person, (city, zip_code, start and start.day, end and end.day))
        for person, _, _, city, zip_code, start, end in versions
    ) == {
        "returns": [("A", "1", 1, 3), ("B", "2", 3, 4), ("A", "1", 4, None)],
        "new zip": [("A", "1", 1, 2), ("A", "2", 2, None)],
        "no city": [
            ("A", "1", 1, 2),
            (None, "1", 2, 3),
            (None, "1", 3, 4),
            ("A", "1", 4, None),
        ],
        "one day": [("A", "1", 1, 1), ("B", "2", 1, None)],
        "one instant": [("B", "2", 1, 1), ("A", "1", 1, None)],
        "undated": [("A", "1", None, 2), ("B", "2", 2, None)],
    }


def test_history_handles_hot_keys_ties_nulls_and_duplicates(either_plan):
    rng = Random(1)
    timestamps = [
        None,
        *(datetime(2020, 1, 1) + timedelta(hours=9 * n) for n in range(12)),
    ]
    column_choices = (
        ["hot"] * 9 + [None] * 6 + list("abcdefghijkl"),
        timestamps,
        [None, "o1", "o2"],
        [None, "A", "A", "A", "B"],
        [None, "S", "S"],
        ["1", "1", "2"],
    )
    observations = [tuple(map(rng.choice, column_choices)) for _ in range(400)]
    observations += [
        ("hot", timestamps[3], "o1", city, "S", "1") for city in ("A", None)
    ] * 60
    versions = collect_rows(build_history(either_plan, observations), *Version._fields)
    assert_same_rows(versions, brute_force.history(observations))


def test_point_in_time_join_matches_all_versions_valid_on_event_date(either_plan):
    rng = Random(2)
    people = ["hot"] * 4 + [None, "a", "b", "c"]
    days = [None, *range(1, 2000, 97)]
    events = [(n, rng.choice(people), day(rng.choice(days))) for n in range(200)]
    versions = [
        (n, rng.choice(people), *map(day, rng.sample(days, 2))) for n in range(60)
    ]

    def find_version_keys(person, event_date):
        return [
            key
            for key, natural_key, start, end in versions
            if None not in (person, event_date, start) and natural_key == person
            if start <= event_date < (end or date.max)
        ]

    joined_df = point_in_time_join(
        create_df(either_plan, events, "event int, person string, day date"),
        create_df(
            either_plan,
            versions,
            "key int, person string, valid_from date, valid_to date",
        ),
        "person",
        "day",
        "left",
    )
    expected = (
        (n, key)
        for n, person, event_date in events
        for key in find_version_keys(person, event_date) or [None]
    )
    assert_same_rows(collect_rows(joined_df, "event", "key"), expected)


def test_history_violations_count_overlaps_but_not_adjacent_versions(spark):
    ranges = {
        "sound": [(1, 2), (2, None)],
        "nested": [(1, 9), (2, 3), (5, 6), (9, None)],
        "twins": [(1, None), (1, None)],
        None: [(None, 3), (3, 3), (5, 4), (2, None)],
    }
    rows = [
        (p, day(start), day(end), end is None)
        for p in ranges
        for start, end in ranges[p]
    ]
    versions_df = create_df(
        spark, rows, "p string, valid_from date, valid_to date, is_current boolean"
    )
    assert collect_rows(find_history_violations(versions_df, "p")) == [
        (None, 4, 1, 1, 1, 1, 0),
        ("nested", 4, 1, 0, 0, 0, 3),
        ("twins", 2, 2, 0, 0, 0, 2),
    ]


def test_keys_are_dense_and_ordered_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keyed_df = number_rows(session.range(1000).repartition(7), "key", ["id"], after=40)
    assert collect_rows(keyed_df) == [(n, n + 41) for n in range(1000)]


def test_surrogate_keys_are_preserved_in_order_and_never_recycled(either_plan):
    old_rows = [(1, "gone", 0), (2, None, 0), *((3 + n, "hot", n) for n in range(30))]
    new_rows = [("added", 0), (None, 5), *(("hot", 100 + n) for n in range(32))]
    keyed_df = reuse_surrogate_keys(
        create_df(either_plan, old_rows, "key long, who string, turn int"),
        create_df(either_plan, new_rows, "who string, turn int"),
        "key",
        identity=["who"],
        tiebreak=["turn"],
        after=50,
    )
    matched_rows = [(2, None, 5), *((3 + n, "hot", 100 + n) for n in range(30))]
    inserted_rows = [(51, "added", 0), (52, "hot", 130), (53, "hot", 131)]
    assert collect_rows(keyed_df, "key", "who", "turn") == matched_rows + inserted_rows
