"""Generate a random, deliberately corrupted archive for tests.

Covers edge cases that are rare or absent in the sample tables: nested and inverted intervals, month-end
periods, tied snapshots, unusual ids, series that retract historical values, and every pull failure mode.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta
from random import Random

from tests.builders import (
    OPEN_END,
    day,
    instant,
    item,
    make_landed_pull,
    page,
    make_snapshot,
    merge_tables,
)

_LAST_DAY = date(2026, 9, 15)
_BAD_DATES = [
    None,
    "",
    "2019",
    "2022-1-5",
    "2021-02-30",
    "2021-06-01 ",
    "2021-06-1 ",
    "2021-06-01\n",
    "0000-01-01",
]
_BAD_VALUES = [
    "",
    " 7.25",
    "1,204.5",
    "12.5d",
    "NaN",
    "1_000",
    "1.",
    ".5",
    "1e100",
    "7\n",
    "٣",
]

# Series id, frequency, measure, day of month for its periods, and fault rate.
_SERIES = [
    ("007", "M", "percent_change", 1, 0.05),
    ("7", "M", "change", 31, 0.15),
    ("a/b=c", "Q", "percent_change", 30, 0.1),
    ("Ünï 😀", "W", "change", 1, 0.3),
    ("ROLLING", "M", "value", 1, 0.02),
    ("REBASED", "M", "percent_change", 28, 0.0),
    ("SHADOWED", "M", "value", 1, 0.1),
    ("TIED", "Q", "change", 1, 0.2),
    ("ODD", "m", "change", 29, 0.1),
    ("UNMEASURED", "M", None, 1, 0.1),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from the seed."""
    rng = Random(seed)
    histories = {spec[0]: _generate_history(rng, *spec) for spec in _SERIES}
    parts = [
        _generate_archive(rng, series_id, frequency, histories[series_id])
        for series_id, frequency, *_ in _SERIES
    ]
    for copy_id, source_id in (
        ("TWIN", "007"),
        ("TWIN2", "007"),
        ("COUSIN", "REBASED"),
    ):
        histories[copy_id] = (
            histories[source_id] if copy_id != "COUSIN" else histories[source_id][3:]
        )
        parts.append(_generate_archive(rng, copy_id, "M", histories[copy_id]))
    parts += [
        {
            "raw_observations": make_snapshot(
                "BROKEN", "2026-09-02", [item("2019", None, OPEN_END, "1")]
            )
        },
        {
            "raw_observations": make_snapshot(
                "BROKEN",
                "2025-01-02",
                [item("2024-01-01", "2025-01-02", OPEN_END, "1")],
            )
        },
        {
            "raw_series": make_snapshot(
                "STARTED", "2026-09-02", [{"frequency_short": None}]
            )
        },
        _generate_series_lists(rng, list(histories)),
        _generate_pulls(rng, histories),
        {
            "release_feed": _generate_feed(rng, histories),
            "asof_lookups": _generate_lookups(rng, histories),
        },
        _generate_indicators(histories),
    ]
    tables = merge_tables(*parts)
    for rows in (tables["raw_observations"], tables["raw_vintage_dates"]):
        # Drop one snapshot row and duplicate another after the digests have been computed.
        rng.shuffle(rows)
        rows[0] = rows[1]
    return tables


def _generate_periods(frequency: str, day_of_month: int) -> list[date]:
    if frequency == "W":
        return [date(2023, 1, 7) + timedelta(weeks=week) for week in range(90)]
    months = range(2018 * 12, 2026 * 12 + 6, 3 if frequency == "Q" else 1)
    month_starts = [date(month // 12, month % 12 + 1, 1) for month in months]
    return [
        start.replace(day=min(day_of_month, monthrange(start.year, start.month)[1]))
        for start in month_starts
    ]


def _generate_history(
    rng: Random,
    series_id: str,
    frequency: str,
    _: str | None,
    day_of_month: int,
    fault_rate: float,
) -> list[dict]:
    def should_inject_fault() -> bool:
        return rng.random() < fault_rate

    items = []
    for period in _generate_periods(frequency, day_of_month):
        if should_inject_fault() and should_inject_fault():
            continue
        lags = [
            -3 if should_inject_fault() and should_inject_fault() else 40,
            *sorted(rng.sample(range(45, 1500, 15), rng.randint(0, 5))),
        ]
        starts = {period + timedelta(lag) for lag in lags}
        if series_id == "REBASED" and period < date(2023, 1, 1):
            starts |= {date(2023, 7, 1), date(2025, 7, 1)}
        starts = sorted(start for start in starts if start <= _LAST_DAY)
        level = rng.uniform(90, 110)
        for start, next_start in zip(starts, [*starts[1:], None]):
            rebase_factor = (
                1.5 ** ((start >= date(2023, 7, 1)) + (start >= date(2025, 7, 1)))
                if series_id == "REBASED"
                else 1
            )
            value = f"{(level + rng.uniform(-4, 4)) * rebase_factor:.2f}"
            if should_inject_fault():
                value = rng.choice([".", None, "0", "-0.0", "+1.5e2", "150.0", "-20"])
            if series_id == "ROLLING" and not next_start and len(starts) > 1:
                value = "."
            end = str(next_start - timedelta(1)) if next_start else OPEN_END
            if should_inject_fault():
                end = rng.choice(
                    [
                        OPEN_END,
                        str(start),
                        str(start + timedelta(rng.randint(-30, 900))),
                    ]
                )
            items.append(item(str(period), str(start), end, value))
            if should_inject_fault():
                duplicate_end = rng.choice([end, OPEN_END])
                duplicate_value = rng.choice([value, "5", "."])
                items.append(
                    item(str(period), str(start), duplicate_end, duplicate_value)
                )
            if should_inject_fault() and should_inject_fault():
                field = rng.choice(["date", "realtime_start", "realtime_end", "value"])
                items[-1] = {
                    **items[-1],
                    field: rng.choice(_BAD_VALUES if field == "value" else _BAD_DATES),
                }
    return items


def _release_days(items: list[dict]) -> list[str]:
    return sorted({row["realtime_start"] for row in items} - set(_BAD_DATES))


def _items_as_of(items: list[dict], as_of: str, open_end: str) -> list[dict]:
    visible = [row for row in items if (row["realtime_start"] or "") <= as_of]
    return [
        (
            {**row, "realtime_end": open_end}
            if (row["realtime_end"] or "") >= as_of
            else row
        )
        for row in visible
    ]


def _generate_archive(
    rng: Random, series_id: str, frequency: str, items: list[dict]
) -> dict:
    """Generate several pulls of one series history, corrupting the older ones."""
    pulls = [(items, "2026-09-16", OPEN_END)]
    for cutoff_date, ingested_on, as_of in (
        ("2025-03-01", "2026-03-02", None),
        ("2026-05-01", "2026-05-02", OPEN_END),
        ("2024-06-28", "2026-09-17", "2024-06-28"),
    ):
        visible = [
            row
            for row in _items_as_of(items, cutoff_date, as_of or OPEN_END)
            if rng.random() > 0.03
        ]
        for _ in range(6):
            mutation = rng.choice(
                [
                    {"value": "1"},
                    {"value": "."},
                    {"realtime_end": OPEN_END},
                    {"date": "2001-01-01"},
                ]
            )
            index = rng.randrange(len(visible))
            visible[index] = {**visible[index], **mutation}
        pulls.append((visible, ingested_on, as_of))
    if series_id == "REBASED":
        pulls.append(
            (
                _items_as_of(items, "2025-01-31", "2025-01-31"),
                "2026-09-17",
                "2025-01-31",
            )
        )
    if series_id == "SHADOWED":
        pulls.append(
            (
                _items_as_of(items, "2026-09-16", "2026-09-16"),
                "2026-09-18",
                "2026-09-16",
            )
        )
    if series_id == "TIED":
        conflicting_items = [
            {**row, "value": "120"} if rng.random() < 0.2 else row for row in items
        ]
        pulls.append((conflicting_items, "2026-09-16", OPEN_END))
        pulls.append((items[:9], "2026-04-01", "some day"))

    parts = []
    for pull_index, (pull_items, ingested_on, as_of) in enumerate(pulls):
        release_dates = _release_days(pull_items)
        vintage_dates = [
            *rng.sample(release_dates, len(release_dates) - 1),
            release_dates[0],
            "2020-02-02",
            rng.choice(_BAD_DATES),
        ]
        metadata = {
            "title": rng.choice(["Title", "title", None]),
            "frequency_short": frequency,
            "units": rng.choice(["Index", "Index "]),
            "observation_start": rng.choice(["2018-01-01", "2018", None]),
            "observation_end": "2026-06-01",
            "popularity": str(pull_index),
        }
        rows_by_table = {
            "raw_observations": pull_items,
            "raw_vintage_dates": [
                {"vintage_date": vintage_date} for vintage_date in vintage_dates
            ],
            "raw_series": [metadata],
        }
        parts.append(
            {
                table: make_snapshot(
                    series_id, release_dates[-1], rows, ingested_on, as_of
                )
                for table, rows in rows_by_table.items()
            }
        )
    return merge_tables(*parts)


def _generate_series_lists(rng: Random, series_ids: list[str]) -> dict:
    measures = [
        (series_id, measure) for series_id, _, measure, *_ in _SERIES if measure
    ]
    measures += [
        (series_id, "percent_change")
        for series_id in ("TWIN", "TWIN2", "COUSIN", "NOWHERE", None)
    ]
    measures += [("7", "value"), ("7", None), ("STARTED", "Value ")]
    memberships = [
        (series_id, "all") for series_id in series_ids if series_id != "TWIN2"
    ]
    memberships += [("TWIN", "pair"), ("TWIN2", "pair"), ("TWIN2", "pair")]
    memberships += [("007", "also"), ("TWIN", "also"), ("NEW", "also")]
    labels = ["", None, 'a "b",\n\\c ']
    build_times = [instant("2026-07-01"), instant("2026-08-01")]
    data_versions = [None, "none", "2025-12-31", "2026-06-30", "2031-01-01"]
    return {
        "series_measures": [
            {
                "series_id": series_id,
                "measure": measure,
                "label": rng.choice(labels),
                "revision_units": measure,
            }
            for series_id, measure in measures
        ],
        "series_lists": [
            {"series_id": series_id, "list_name": list_name}
            for series_id, list_name in memberships
        ],
        "build_marks": [
            {
                "series_id": series_id,
                "built_at": rng.choice(build_times),
                "data_version": rng.choice(data_versions),
            }
            for series_id in series_ids[1:] * 2
        ],
    }


def _generate_pulls(rng: Random, histories: dict[str, list[dict]]) -> dict:
    parts = [{"api_pages": [page(99, 1, "observations", {"count": 0})]}]
    for pull_id in range(1, 61):
        series_id = rng.choice([*histories, "NEW"])
        items = [
            row
            for row in histories.get(series_id, histories["7"])
            if row["realtime_start"] not in _BAD_DATES[1:]
        ]
        if rng.random() < 0.7:
            items = [
                *items,
                item(
                    "2026-08-01",
                    rng.choice(["2026-09-20", "2026-09-21"]),
                    OPEN_END,
                    'q"\\é\t',
                ),
            ]
        as_of = rng.choice([None, None, None, "2025-01-31"])
        items = _items_as_of(items, as_of, as_of) if as_of else items
        release_dates = _release_days(items)
        notes = rng.choice(
            [
                None,
                None,
                "Line\nbreak “quoted” \\ 😀",
                "Plain",
                "Plain",
                "© COPYRIGHT someone",
            ]
        )
        pull = make_landed_pull(
            pull_id,
            series_id,
            [] if pull_id % 23 == 0 else items,
            release_dates[:-1] if pull_id % 11 == 0 else release_dates,
            {"notes": notes, "popularity": 12, "Unheard.of": "x"},
            as_of,
            forced=rng.random() < 0.3,
            page_size=rng.choice([60, 1000]),
        )
        _inject_page_faults(rng, pull["api_pages"])
        parts.append(pull)
    return merge_tables(*parts)


def _inject_page_faults(rng: Random, pages: list[dict]) -> None:
    """Simulate a retried page and a duplicate page, and permanently corrupt a page in about a third of pulls."""

    def corrupt_page(valid_page: dict) -> dict:
        body = valid_page["body"]
        bad_bodies = [
            None,
            "<html>",
            body[:-2],
            f"{body} x",
            f"[{body}]",
            "{}",
            body.replace('"count": ', '"count": 1'),
        ]
        mutations = [{"body": bad_body} for bad_body in bad_bodies]
        mutations += [{"http_status": 500}, {"http_status": None}, {"page_offset": 7}]
        return {**valid_page, **rng.choice(mutations)}

    retried = rng.choice(pages)
    duplicated = rng.choice(pages)
    if rng.random() < 0.35:
        index = rng.randrange(len(pages))
        pages[index] = corrupt_page(pages[index])
    pages.append(
        {**retried, "page_id": retried["page_id"] - 1, "body": retried["body"][:-1]}
    )
    pages.append({**duplicated, "page_id": duplicated["page_id"] + 1})


def _generate_feed(rng: Random, histories: dict[str, list[dict]]) -> list[dict]:
    messages = []
    for message_id in range(600):
        series_id = rng.choice([*histories, "NEW"])
        observation = rng.choice(histories.get(series_id, histories["7"])[-12:])
        release_date = rng.choice(
            [
                observation["realtime_start"],
                "2026-09-01",
                "2026-10-01",
                "2026-10-02",
                "2026-10-04",
            ]
        )
        message = {
            "message_id": message_id,
            "series_id": series_id,
            "date": (
                observation["date"] if rng.random() > 0.03 else rng.choice(_BAD_DATES)
            ),
            "realtime_start": release_date,
            "value": rng.choice(
                [
                    observation["value"],
                    observation["value"],
                    "1.5",
                    "1.50",
                    ".",
                    None,
                    "x",
                ]
            ),
            "received_at": instant("2026-10-01") + timedelta(minutes=15 * message_id),
        }
        messages += [message] * rng.choice([1, 1, 1, 2])
    rng.shuffle(messages)
    return messages


def _generate_lookups(rng: Random, histories: dict[str, list[dict]]) -> list[dict]:
    lookups = []
    for lookup_id in range(2000):
        series_id = rng.choice(list(histories))
        observation = rng.choice(histories[series_id])
        period = observation["date"]
        boundary = observation[rng.choice(["realtime_start", "realtime_end"])]
        known_on = None if boundary in _BAD_DATES else day(boundary)
        if known_on and boundary != OPEN_END:
            known_on += timedelta(rng.choice([-4000, -1, 0, 1, 200]))
        lookups.append(
            {
                "lookup_id": lookup_id,
                "backtest_id": lookup_id % 7,
                "series_id": rng.choice(
                    [series_id] * 30 + [None, series_id.lower() + " "]
                ),
                "observation_date": None if period in _BAD_DATES else day(period),
                "known_on": known_on,
            }
        )
    return lookups


def _generate_indicators(histories: dict[str, list[dict]]) -> dict:
    indicators, versions = [], []
    for indicator_id, (series_id, frequency, *_) in enumerate(_SERIES):
        indicators.append(
            {
                "indicator_id": indicator_id,
                "list_id": 1,
                "frequency": frequency,
                "measure": "value",
            }
        )
        for index, row in enumerate(histories[series_id]):
            raw_dates = [
                row[field] for field in ("date", "realtime_start", "realtime_end")
            ]
            if not set(raw_dates) & set(_BAD_DATES):
                date_fields = dict(
                    zip(
                        ("observation_date", "valid_from", "valid_to"),
                        map(day, raw_dates),
                    )
                )
                versions.append(
                    {
                        "indicator_id": indicator_id,
                        **date_fields,
                        "value": index % 7 or None,
                    }
                )
    return {"indicators": indicators, "indicator_versions": versions}
