"""Tests for merging changes into an SCD Type 2 dimension."""

from datetime import date
from random import Random

import pytest

from starloom.operators.change_log import apply_change_log
from starloom.operators.history import DimensionSpec
from starloom.operators.merge import classify_changes, merge_batch
from tests import brute_force
from tests.brute_force import Version
from tests.support import assert_same_rows, create_df, collect_rows

DIMENSION = DimensionSpec("key", "person", ("city", "state", "zip"))
ADDRESS_SCHEMA = "person string, zip string, city string, state string"
CHANGE_SCHEMA = f"{ADDRESS_SCHEMA}, change_date date"
VERSION_SCHEMA = (
    f"key long, {ADDRESS_SCHEMA}, valid_from date, valid_to date, is_current boolean"
)
EARLIER, START, LATER = (date(2020, 1, n) for n in (1, 2, 3))

EXPECTED_ACTIONS = {
    (None, "1", "A", "S", LATER): "null_key",
    ("moves", "1", "A", "S", None): "null_date",
    ("moves", "1", "C", "S", START): "superseded",
    ("moves", "2", "A", "S", LATER): "changed",
    ("moves at once", "1", "B", "S", START): "changed",
    ("moved before", "1", "B", "S", EARLIER): "back_dated",
    ("confirms", "1", "A", "S", EARLIER): "unchanged",
    ("omits", "1", None, "S", LATER): "null_only",
    ("joins", "1", None, "S", EARLIER): "new",
}


def make_dimension_df(spark, versions):
    return create_df(
        spark,
        [(key, *version) for key, version in enumerate(versions, 1)],
        VERSION_SCHEMA,
    )


@pytest.fixture
def residents(spark):
    business_keys = ["moves", "moves at once", "moved before", "confirms", "omits"]
    return make_dimension_df(
        spark, [Version(key, "1", "A", "S", START) for key in business_keys]
    )


def test_classify_changes_assigns_expected_actions(spark, residents):
    classified_df = classify_changes(
        residents,
        create_df(spark, [*EXPECTED_ACTIONS, *EXPECTED_ACTIONS], CHANGE_SCHEMA),
        DIMENSION,
    )
    assert_same_rows(
        collect_rows(classified_df),
        ((*change, 2, action) for change, action in EXPECTED_ACTIONS.items()),
    )


def test_merge_applies_valid_changes_rejects_invalid_and_is_idempotent(
    spark, residents
):
    changes_df = create_df(spark, EXPECTED_ACTIONS, CHANGE_SCHEMA)
    revision = merge_batch(residents, changes_df, DIMENSION)
    merged = collect_rows(revision.keyed(after=5))
    assert merged == [
        (1, "moves", "1", "A", "S", START, LATER, False),
        (2, "moves at once", "1", "A", "S", START, START, False),
        *collect_rows(residents)[2:],
        (6, "joins", "1", None, "S", EARLIER, None, True),
        (7, "moves", "2", "A", "S", LATER, None, True),
        (8, "moves at once", "1", "B", "S", START, None, True),
    ]
    assert collect_rows(revision.refused, "reason") == [
        ("back_dated",),
        ("null_date",),
        ("null_key",),
    ]
    replay = merge_batch(
        create_df(spark, merged, VERSION_SCHEMA), changes_df, DIMENSION
    )
    assert collect_rows(replay.keyed(after=8)) == merged


@pytest.mark.parametrize(
    "apply, by_hand",
    [
        (merge_batch, brute_force.merged),
        (apply_change_log, brute_force.merged_day_by_day),
    ],
)
def test_merge_handles_multiple_current_versions_and_null_attributes(
    spark, apply, by_hand
):
    rng = Random(3)
    days = [None, *(date(2020, 1, n) for n in range(1, 13))]

    def generate_record(num_keys):
        address = (rng.choice([None, None, "x", "x", "y"]) for _ in range(3))
        return (
            rng.choice([None, *map(str, range(num_keys))]),
            *address,
            rng.choice(days),
        )

    validity_states = [(None, True), (None, True), (days[-1], False)]
    versions = [
        Version(*generate_record(150), *rng.choice(validity_states)) for _ in range(400)
    ]
    changes = [generate_record(200) for _ in range(1500)]
    revision = apply(
        make_dimension_df(spark, versions),
        create_df(spark, changes, CHANGE_SCHEMA),
        DIMENSION,
    )
    merged = collect_rows(revision.keyed(after=len(versions)))
    assert_same_rows((row[1:] for row in merged), by_hand(versions, changes))
    assert [row[0] for row in merged] == list(range(1, len(merged) + 1))
