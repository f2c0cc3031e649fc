"""Generate export tables from small value pools, so that keys collide and edge cases combine.

All names, addresses and corrupt API responses are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.support.builders import (
    HOURS_HEADERS,
    make_queue_group,
    make_payroll_sheet,
    make_poll,
    sheet_to_raw_rows,
)
from yardbook.sources import feeds

BRANCHES = ["north", "south", "South"]
WEEKS = [date(2024, 3, 31), *(date(2024, 5, 26) + timedelta(weeks=n) for n in range(5))]
MONTHS = [date(2024, month, 1) for month in (2, 4, 5, 6)]
VERSION_SUFFIXES = [".xlsx", "_v2.xlsx", "_v10.xlsx", " (1).xlsx"]

EVENTS = [
    *(
        "Lawn Feed",
        "LAWN FEED ",
        " Aeration",
        "Aeration",
        "aeration  ",
        "Tree and Pest",
    ),
    *(
        "Recall Lawn",
        "recall: pest",
        " recall tree",
        "Flowerbed",
        "Árbol",
        "Arbol",
        "Moles",
    ),
    *("Palms", "Soil test", "Tree Spray", "", None),
]
MAPPING = [
    *(
        ("Aeration", "Lawn"),
        ("AERATION ", "LAWN "),
        ("ÁRBOL", "Tree"),
        ("Moles", "Pest"),
    ),
    *(
        ("Moles", "Lawn"),
        ("Palms", None),
        ("Soil%", "Lawn"),
        (None, "Pest"),
        (None, "Tree"),
    ),
    *(("Unused", "Tree"), ("Unused", None)),
]
AMOUNTS = [
    0.0,
    1.005,
    2.675,
    -2.675,
    0.125,
    80.0,
    99.99,
    1234.5678905,
    math.nan,
    math.inf,
    None,
]
MEASURE_TEXTS = [
    "12.5",
    " 7 ",
    "1.005",
    "-3e1",
    ".5",
    "+4.",
    "",
    "n/a",
    " NULL",
    "-INF",
    None,
]
HOURS = ["8", " 7.125 ", "0", "-1", "1e0", "0.005", "", "N/A", None, None]
PAYROLL_NAMES = [
    *('"Reed, Ann"', "KIM.BO", "Li, Lin", "Li,Ann", "Ann", "Reed, Ann A.", "Öst, Éla "),
    *("Read, Anne", "Kimm, Lin", "NULL", None),
]

_ACCOUNTS = [*range(8), None]
_NUMBERS = [*range(1, 90), None]
_VALUES_BY_COLUMN = {
    **dict.fromkeys(("accountid", "accountnum"), _ACCOUNTS),
    **dict.fromkeys(("woheaderid", "invoiceid", "wocount"), _NUMBERS),
    **dict.fromkeys(("description", "name"), ["", "gate code\nand a dog", None]),
    "wonumber": [*range(20, 110), None],
    "routename": ["R1", "r1 ", "R2", "0", None],
    "eventname": EVENTS,
    "employeenumber": [0, 1, 1, 2, 2, 3, None],
    "empfirstname": [
        "Ann",
        "Ann",
        "ANN ",
        "#3 Ann",
        "*Bo",
        "Lin",
        "123 ",
        "",
        "Éla",
        None,
    ],
    "emplastname": ["Reed", "Reed", "REED", "Reed ", "Kim", "Li", "Öst", "", None],
    "emailaddress": [
        "a@x.example",
        " A@X.example; b@x.example",
        "none",
        ";",
        *[None] * 150,
    ],
    "employee": [
        "1 Ann Reed",
        "2 Bo",
        "002 Bo",
        "3",
        " 3 Cy",
        "x1 Y",
        "9" * 19 + " Z",
        None,
    ],
    "itemdescription": [
        *(
            "Fertilizer (46-0-0)",
            "FERTILIZER (46-0-0) ",
            "Bifenthrin",
            "Tengard/T&S",
            "Carbaryl",
        ),
        *("Bayleton", "Spray Rate", "Iron Concentrate", None),
    ],
    "useunit": ["GAL", "gal ", "GAL", "LB", None],
    "programcategory": ["Lawn", "LAWN ", "Pest", "Tree", "0", "0 ", None],
}


def generate_edge_case_exports(seed):
    """Return generated rows for every export table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "work_orders": _generate_weekly_rows(rng, feeds.WORK_ORDERS),
        "material_lines": _generate_weekly_rows(rng, feeds.MATERIALS),
        "payroll_sheet_rows": _generate_payroll_rows(rng),
        **{
            feed.source: _generate_monthly_rows(rng, feed)
            for feed in feeds.MONTHLY_FEEDS
        },
        "event_service_mapping": MAPPING,
        "call_payloads": _generate_polls(rng),
        "export_files": _generate_file_listing(rng),
    }


def _sample_branch_periods(rng, periods):
    """Return (branch, period) pairs, randomly dropping some to simulate missing files."""
    return [
        (branch, period)
        for branch in BRANCHES
        for period in periods
        if rng.random() < 0.85
    ]


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_row(rng, feed, period):
    dates = [period + timedelta(days=n) for n in (-366, -61, -8, 0, 1, 1, 2, 6, 7)] + [
        None
    ]
    values_by_type = {"double": AMOUNTS, "string": MEASURE_TEXTS, "date": dates}
    return {
        name: rng.choice(_VALUES_BY_COLUMN.get(name) or values_by_type[data_type])
        for name, data_type in feed.columns.items()
    }


def _generate_weekly_rows(rng, feed):
    rows = [
        {**_generate_row(rng, feed, week), "branch": branch, "file_date": week}
        for branch, week in _sample_branch_periods(rng, WEEKS)
        for _ in range(rng.choice([3, 36, 36, 36, 36]))
    ]
    return _add_duplicates(rng, rows)


def _generate_monthly_rows(rng, feed):
    rows = []
    for branch, period in _sample_branch_periods(
        rng, MONTHS + (WEEKS[-3:] if feed is feeds.ROUTE_WORK else [])
    ):
        base_rows = [_generate_row(rng, feed, period) for _ in range(12)]
        for suffix in rng.sample(VERSION_SUFFIXES, rng.randint(1, 3)):
            version_rows = rng.sample(base_rows, 10) + [
                _generate_row(rng, feed, period)
            ]
            if feed.columns[feed.measures[0]] == "string" and rng.random() < 0.2:
                version_rows[-1][feed.measures[0]] = rng.choice(
                    ["1,200", "$85", "5d", "1e999", "0x10"]
                )
            file_metadata = {
                "branch": branch,
                "file_date": period,
                "file_name": f"{feed.name}_{period}{suffix}",
            }
            rows += [{**row, **file_metadata} for row in version_rows]
    return _add_duplicates(rng, rows)


def _generate_payroll_rows(rng):
    rows = []
    for branch, week in _sample_branch_periods(rng, WEEKS):
        headers = rng.sample([*HOURS_HEADERS, "NOTE"], 12 if rng.random() < 0.9 else 10)
        employees = [
            (
                rng.choice(["P1", "p1 ", "P2", "P3", "P4", None]),
                rng.choice(PAYROLL_NAMES),
                {
                    **{h: rng.choice(HOURS) for h in ("SUN", "MON", *headers)},
                    "NOTE": "late",
                },
            )
            for _ in range(rng.randint(0, 8))
        ]
        if employees and rng.random() < 0.15:
            employees[0][2]["REG"] = rng.choice(["8:30", "inf", " ", "n/a"])
        sheet = make_payroll_sheet(employees + employees[:1], headers)
        rows += sheet_to_raw_rows(sheet, branch=branch, file_date=week)
    rng.shuffle(rows)
    return rows


def _generate_polls(rng):
    rows = []
    for site in ("east", "west"):
        captured_at = datetime(2024, 3, 9, 22, 40)
        for _ in range(120):
            captured_at += timedelta(
                seconds=rng.choice([0, 300, 300, 450, 450.5, 720, 900, 901, 9000])
            )
            rows.append(
                {
                    **make_poll(
                        len(rows), captured_at, *_generate_queue_groups(rng), site=site
                    ),
                    **_generate_fault(rng),
                }
            )
    return _add_duplicates(rng, rows)


def _generate_queue_groups(rng):
    def random_count():
        return rng.choice([None, 0, 1, 2, 3, 5, 8])

    agents = [
        {
            "agt_id": rng.choice(["201", "201", "202", None]),
            "agt_presence_agt": rng.choice(["Ready", "Ready", "Ready", "ready", None]),
            **{
                f"agt_calls_{call_type}": random_count()
                for call_type in ("answered", "inbound", "outgoing")
            },
        }
        for _ in range(rng.randint(0, 4))
    ]
    counters = ("grp_calls_abandoned", "grp_queue_calls", "grp_queue_calls_total")
    stats = [
        {name: random_count() for name in counters}
        for _ in range(rng.choice([0, 2, *[1] * 10]))
    ]
    name = rng.choice(["incoming ", None, *["incoming", "INCOMING"] * 8])
    queue = make_queue_group(
        name, rng.choice([None, *[agents] * 12]), grp_stats=stats, unknown={"a": 1}
    )
    return [
        make_queue_group("Sales"),
        queue,
        *([make_queue_group()] if rng.random() < 0.1 else []),
    ]


def _generate_fault(rng):
    invalid_bodies = [
        None,
        "",
        "<html>busy</html>",
        '{"content": [',
        "{}",
        "[]",
        '{"content": []} x',
    ]
    faults = [
        {"http_status": 503},
        {"http_status": None},
        *({"body": body} for body in invalid_bodies),
    ]
    return rng.choice(faults) if rng.random() < 0.15 else {}


def _generate_file_listing(rng):
    monthly_feed = feeds.PAID_INVOICES.name
    weekly_feed = feeds.PAYROLL.name
    date_strings = ["2024-05-01", "2024-05-05", "2024-13-01", "2024-02-30", "2024-5-1"]
    suffixes = [".xlsx", ".XLSX", "_v2.xlsx", "_v10.xlsx", ".bak", "/inner.xlsx"]
    stems = [
        f"{monthly_feed}/{monthly_feed}",
        f"archive/{monthly_feed}/{monthly_feed}",
        f"weekly/{weekly_feed}",
        "weekly/~$x",
    ]
    paths = [
        f"north/{stem}_{day}{suffix}"
        for stem in stems
        for day in date_strings
        for suffix in suffixes
    ]
    return [
        (
            path,
            datetime(2024, rng.randint(5, 8), rng.randint(1, 28)),
            b"x" * rng.randint(0, 3),
        )
        for path in paths
    ]
