"""Small edge-case input tables with ties, nulls, duplicates and boundary values for the jobs.

All data is synthetic, including the deliberately malformed JSON and messages.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from random import Random

from tests.support import at

SOURCES = ["bz_hot", "bz_a", "BZ_A", "bz_a ", "bz_é", "bz_～", "bz_\U0001f600", "7", ""]
SOURCES += [f"bz_{n}" for n in range(8)]
HEALTHY_SOURCES = [f"bz_ok{n}" for n in range(6)]
TARGETS = [
    "sv_ops_overview",
    "SV_OPS_OVERVIEW",
    "sv_partner's_view",
    "sv_～",
    "sv_\U0001f600",
]
TARGETS += [f"sv_{n}" for n in range(45)]

_STATUSES = ["Completed"] * 10 + ["Failed"] * 4 + ["Running"] * 3
_STATUSES += ["Cancelled", "completed", "Completed ", "", None]
_MESSAGES = [
    None,
    None,
    "",
    "  ",
    "Silver Table dependencies are not completed",
    "\nsecond line",
]
_MESSAGES += [
    "Timeout after 12 ms",
    " TIMEOUT  after 9 ms \n\tat step 3",
    "Zeile 4 ist UNGÜLTIG",
]
_MALFORMED_LISTS = [
    None,
    "",
    "  ",
    "[]",
    "null",
    "bz_a, bz_1 ,,",
    '["bz_a"',
    '{"a": ["bz_a"]}',
]
_MALFORMED_LISTS += [
    '"bz_a"',
    '["bz_a"] x',
    "['bz_a']",
    "[null]",
    '[7, ["bz_a"], " ", true]',
]
_TIMESTAMP_STRINGS = ["2025-04-03 10:00:00"] * 12 + [
    "2024-02-29 23:59:59",
    "1500-01-01 00:00:00",
    None,
]
_TIMESTAMP_STRINGS += [
    "",
    "n/a",
    "2025-02-29 10:00:00",
    "2025-04-03 24:00:00",
    "2025-4-3 10:00:00",
]
_TIMESTAMP_STRINGS += [
    "2025-04-03T10:00:00",
    "2025-04-03 10:00:00\n",
    "2025-03-09 02:30:00",
]
_AMOUNTS = [
    None,
    "",
    "1",
    " 2.5 ",
    "-0.125",
    "1.2345",
    "1,5",
    "1e3",
    "+1",
    "1.",
    ".5",
    "\t1",
]
_AMOUNTS += ["999999999.999", "1234567890", "٣", "4\n"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for each input table, to pass to :func:`tests.support.write_inputs`."""
    rng = Random(seed)
    successful_loads = [
        (name, "Completed", at(days=day), at(days=day, hours=rng.choice([1, 2])))
        for name in HEALTHY_SOURCES
        for day in (0, 1, 2, 29)
    ]
    tables = {
        "bronze_load_status": _generate_status_log(rng, SOURCES + ["sv_3"], 1200)
        + successful_loads,
        "silver_load_status": _generate_status_log(
            rng, TARGETS[:30] + ["sv_dropped"], 500
        ),
        "silver_dependencies": _generate_dependencies(rng),
        "silver_config": _generate_config(rng),
        "status_feed": _generate_status_feed(rng),
        "bronze_readings": _readings(rng),
        "bronze_meters": _generate_meter_changes(rng),
    }
    for records in tables.values():
        records += rng.choices(records, k=len(records) // 8)
        rng.shuffle(records)
    return tables


def _generate_status_log(
    rng: Random, table_names: list[str], num_rows: int
) -> list[tuple]:
    records = []
    for _ in range(num_rows):
        name = table_names[0] if rng.random() < 1 / 3 else rng.choice(table_names)
        start = at(
            days=rng.choice([-23, -1, 0, 1, 2, 13, 14, 24, 25, 29, 30]),
            minutes=rng.choice([0, 30, 60, 150, 1380, 1410]),
            microseconds=rng.choice([0, 0, 0, 1, 250_000]),
        )
        seconds = rng.choice(
            [-5, 0, 60, 60, 60, 180, 1000, 1000.000001, 1800, 86_400, 86_401]
        )
        end = start + timedelta(seconds=seconds)
        logged_at = end + timedelta(seconds=rng.choice([0, 3600, 3601, 500_000]))
        start, end, logged_at = (
            None if rng.random() < 0.1 else t for t in (start, end, logged_at)
        )
        status = rng.choice(_STATUSES)
        message = rng.choice(_MESSAGES)
        records.append((name, status, start, end, message, logged_at))
    return records


def _generate_dependencies(rng: Random) -> list[tuple]:
    source_groups = [
        HEALTHY_SOURCES[:2],
        HEALTHY_SOURCES[:5],
        SOURCES[:4],
        SOURCES[5:16],
        ["bz_hot"],
        SOURCES[9:10],
    ]
    dependencies = []
    for target in TARGETS[:44] + rng.sample(TARGETS[:44], 6):
        sources = rng.choice(source_groups) + rng.choices(
            [*SOURCES, "bz_unreported", None], k=rng.choice([0, 0, 1, 2])
        )
        rng.shuffle(sources)
        dependencies.append(
            (target, json.dumps(sources, ensure_ascii=rng.random() < 0.5))
        )
    dependencies.append(
        (TARGETS[44], json.dumps([HEALTHY_SOURCES[0], "bz_unreported"]))
    )
    dependencies += [(rng.choice(TARGETS[40:48]), text) for text in _MALFORMED_LISTS]
    dates = [None, date(2025, 4, 1), date(2025, 4, 2), date(2025, 4, 30)]
    return [
        (target, text, None, None, rng.choice(dates)) for target, text in dependencies
    ]


def _generate_config(rng: Random) -> list[tuple]:
    timestamps = [
        None,
        at(days=-90),
        at(days=-80),
        at(days=-70),
        at(days=-60),
        at(days=-30_000),
    ]
    transformations = [
        "/jobs/load_a",
        "SELECT a FROM bronze.bz_a JOIN BRONZE.`bz_é` JOIN bronze.bz_a -- bronze.bz_old",
        "SELECT 'bronze.' FROM my_bronze.bz_1, ébronze.bz_2, (bronze.bronze.bz_3)",
    ]
    records = []
    for index in [0] * 40 + rng.choices(range(2, len(TARGETS)), k=80):
        upstream = TARGETS[max(0, index - 4) : index]
        dependencies = rng.sample(upstream, min(len(upstream), 1)) + rng.sample(
            SOURCES, 2
        )
        records.append(
            (
                TARGETS[index],
                None,
                rng.choice(["SQL", "SQL", "Notebook", "Python", "sql"]),
                rng.choice(transformations),
                rng.choice([None, "hourly", " Daily ", "weekly", "MONTHLY", "often"]),
                rng.choice([None, at(), at(days=29), at(days=29, hours=23)]),
                rng.choice(
                    [",".join(dependencies), " , ".join(dependencies) + ",", None]
                ),
                rng.choice([None, "", " ", "ops", " Ops", "risk"]),
                rng.choice(timestamps),
                rng.choice(timestamps),
            )
        )
    circular = {
        "sv_x": "sv_y",
        "sv_y": "sv_x,sv_m",
        "sv_m": "sv_z",
        "sv_z": "sv_z",
        "sv_w": "sv_x",
    }
    return records + [
        (a, None, "SQL", "SELECT 1", None, None, b) for a, b in circular.items()
    ]


def _generate_status_feed(rng: Random) -> list[tuple]:
    payloads = [
        None,
        "",
        "restarting",
        "null",
        "{}",
        '[{"table_name": "bz_a"}]',
        '{"table_name": "b',
    ]
    payloads += ['{"table_name": "bz_a"} and more', '{"Table_Name": "bz_a"}']
    for _ in range(150):
        event = {
            "table_name": rng.choice([*SOURCES, " ", None, 'say "hi"']),
            "load_status": rng.choice(_STATUSES),
            "start_time": rng.choice(_TIMESTAMP_STRINGS),
            "end_time": rng.choice(_TIMESTAMP_STRINGS),
            "error_message": rng.choice(_MESSAGES),
            "loader": {"version": [1, 2]},
        }
        payloads.append(
            json.dumps({k: v for k, v in event.items() if rng.random() < 0.9})
        )
    return [
        (index, at(seconds=index), payload) for index, payload in enumerate(payloads)
    ]


def _readings(rng: Random) -> list[tuple]:
    return [
        (
            rng.choice([None, *range(90)]),
            rng.choice([None, 1, 1, 2, 3, 99]),
            rng.choice(_TIMESTAMP_STRINGS),
            rng.choice(_AMOUNTS),
            at(hours=rng.randrange(2)),
        )
        for _ in range(200)
    ]


def _generate_meter_changes(rng: Random) -> list[tuple]:
    return [
        (
            change_id,
            rng.choice([None, *range(20)]),
            rng.choice(["insert", "update", "delete", "Delete"]),
            rng.choice([None, "north", " North"]),
            rng.choice([None, "flat"]),
            rng.choice([None, at(days=-1), at(), at(days=1)]),
        )
        for change_id in range(80)
    ]
