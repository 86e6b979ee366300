"""Naive row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date
from itertools import permutations
from typing import NamedTuple

from starloom.sources.csv_files import NULL_TOKENS
from tests.support import nulls_first, fetch_sql_rows


class Version(NamedTuple):
    person: str | None
    zip: str | None
    city: str | None
    state: str | None
    valid_from: date | None
    valid_to: date | None = None
    is_current: bool = True


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def parse_csv_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def read_landed_files(folder: str) -> dict[str, list[list[str]]]:
    """Return the CSV records, header first, of each file archived in an export folder."""
    lines = fetch_sql_rows(
        folder, "SELECT file_name, line_text FROM landing_lines ORDER BY line_no"
    )
    return {
        name: parse_csv_records("\n".join(file_lines) + "\n")
        for name, file_lines in group_by_key(lines).items()
    }


def get_source_name(file_name: str) -> str:
    return file_name.rpartition("_")[0]


def build_bronze_table(files: dict[str, list[list[str]]], source: str) -> list[dict]:
    """Return a source's records as dicts, omitting null values and records with extra fields."""
    return [
        {name: value for name, value in zip(header, record) if value not in NULL_TOKENS}
        | {"_source_file": file_name}
        for file_name, (header, *records) in files.items()
        if get_source_name(file_name) == source
        for record in records
        if len(record) <= len(header)
    ]


def history(observations: Iterable[tuple]) -> list[Version]:
    """Build SCD Type 2 versions from (person, purchase time, order, city, state, zip) rows."""
    versions = []
    for person, purchases in group_by_key(
        (row[0], row[1:]) for row in observations
    ).items():
        island_id, previous_city, times_by_address = 0, None, defaultdict(list)
        for time, _, city, state, zip_code in sorted(purchases, key=nulls_first):
            if previous_city is None or city not in (None, previous_city):
                island_id += 1
            previous_city = city
            times_by_address[island_id, city, state, zip_code] += [time] if time else []
        starts = [
            (island_id, min(times, default=None), *address)
            for (island_id, *address), times in times_by_address.items()
        ]
        valid_to = None
        for _, time, city, state, zip_code in sorted(
            starts, key=nulls_first, reverse=True
        ):
            valid_from = time and time.date()
            versions.append(
                Version(
                    person,
                    zip_code,
                    city,
                    state,
                    valid_from,
                    valid_to,
                    valid_to is None,
                )
            )
            valid_to = valid_from
    return versions


def merged(versions: list[Version], changes: list[tuple]) -> list[Version]:
    """Return `versions` after merging each person's latest (person, zip, city, state, date) change."""
    versions = list(versions)
    valid_changes = [
        Version(*change) for change in changes if None not in (change[0], change[4])
    ]
    for person, person_changes in group_by_key(
        (change.person, change) for change in valid_changes
    ).items():
        latest = max(
            person_changes,
            key=lambda c: nulls_first((c.valid_from, c.city, c.state, c.zip)),
        )
        current_indices = [
            i
            for i, version in enumerate(versions)
            if version.person == person and version.is_current
        ]
        indices_to_close = [
            i for i in current_indices if _has_changed_attributes(versions[i], latest)
        ]
        if any(
            (versions[i].valid_from or date.min) > latest.valid_from
            for i in indices_to_close
        ):
            continue
        for i in indices_to_close:
            versions[i] = versions[i]._replace(
                valid_to=latest.valid_from, is_current=False
            )
        if indices_to_close or not current_indices:
            versions.append(latest)
    return versions


def merged_day_by_day(versions: list[Version], changes: list[tuple]) -> list[Version]:
    for _, batch in sorted(group_by_key((c[4], c) for c in changes if c[4]).items()):
        versions = merged(versions, batch)
    return versions


def _has_changed_attributes(old: Version, new: Version) -> bool:
    return any(
        None not in pair and pair[0] != pair[1] for pair in zip(old[1:4], new[1:4])
    )


def count_cooccurrences(basket_items: Iterable[tuple]) -> Counter:
    """Count the baskets that contain each ordered pair of distinct items."""
    baskets = group_by_key(set(basket_items)).values()
    return Counter(pair for items in baskets for pair in permutations(items, 2))


def page_rank(basket_items: list[tuple], iterations: int) -> dict:
    items = {item for _, item in basket_items}
    weights = count_cooccurrences(basket_items)
    out_weights = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(items, 1 / len(items))
    for _ in range(iterations):
        dangling_mass = sum(scores[item] for item in items if not out_weights[item])
        next_scores = dict.fromkeys(items, (0.15 + 0.85 * dangling_mass) / len(items))
        for (src, dst), weight in weights.items():
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    return scores
