"""Generate a small catalogue with a high rate of edge cases.

All data is synthetic, including the corrupted text and malformed CSV records. Unlike the sample
tables, it has orphaned dimension keys, stats at the 32-bit integer limit, gaps between the bands,
and negative raw ids.
"""

import random
from datetime import datetime
from decimal import Decimal

from starmart.model import (
    BANDS,
    CREATURES,
    CSV_RECORDS,
    CORRUPT_RECORDS,
    FACTS,
    FLAGS,
    INCOMING_TABLES,
    CREATURE_ABILITY_BRIDGE,
    SIZES,
    STAGED_COLUMNS,
    STAGING,
    STATS,
)
from tests.support import (
    LOOKUPS,
    make_creature,
    csv_body,
    fact,
    make_link,
    make_incoming_rows,
    make_staged_row,
)

MAX_INT = 2**31 - 1
BLANKS = [None, "", "  "]
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 6, 30, 23, 59, 59, 999999),
]
NAMES = [
    "ana",
    "Ana",
    " ana ",
    "bru",
    "Émil",
    "émil",
    "E\u0301mil",
    "\U0001f409",
    "\uffee",
    "z",
]

_INTEGERS = [
    *(
        "0",
        "-0",
        "-3",
        "+5",
        "007",
        " 12",
        "12\n",
        "\t12\r\n",
        "\x0b12",
        "1 2",
        "\t",
        "+",
    ),
    *("12.5", "45.0", "1e2", "n/a", "\uff14\uff15", "1,200"),
    *("2147483647", "2147483648", "-2147483648", "9" * 30),
]
_DECIMALS = [
    *(
        "0",
        "-0.0",
        "-0.004",
        "-0.005",
        "1.005",
        "2.675",
        ".5",
        "2.",
        "1.2e1",
        "12E-1",
        "\t1.5\n",
    ),
    *(
        "9999.994",
        "9999.995",
        "999999.995",
        "-1e7",
        "NaN",
        "Infinity",
        "1,5",
        "1.5d",
        ".",
        "1e",
    ),
]
_FLAGS = ["True", "FALSE", " yes ", "\tN\n", "1", "0", "t", "maybe", "on", "\t", "01"]
_TEXTS = [
    "\t",
    "\xa0",
    " padded ",
    'a "b", c',
    "two\nlines",
    "a\r\nb",
    "back\\",
    '"',
    "\ufeffx",
]
_LONG_TEXTS = [
    text * n for n in (30, 50, 80, 120, 200) for text in ("\U0001f409", "xy")
]
_LONG_TEXTS += [" " + "x" * n + " " for n in (31, 50, 51, 81, 120, 121, 201)]
_DIRTY_VALUES_BY_COLUMN = {
    **dict.fromkeys(STAGED_COLUMNS, _TEXTS + _LONG_TEXTS),
    **dict.fromkeys(("catalog_number", *STATS, "base_stat_total"), _INTEGERS),
    **dict.fromkeys(SIZES, _DECIMALS),
    **dict.fromkeys(FLAGS, _FLAGS),
    "generation": ["gen i", "1", " Gen II ", "Gen X", "Gen I\t", "x" * 31],
    "abilities": [
        ";",
        "a; ;a;;",
        " grow ; new one ",
        "grow\t",
        *(f"a; {x};b" for x in _LONG_TEXTS),
    ],
}


def catalogue(seed=1):
    """Generate rows for the warehouse tables and their source feeds, keyed by table."""
    rng = random.Random(seed)
    staging_rows = [
        _generate_staged_row(rng, raw_id)
        for raw_id in rng.sample(range(-50, 5000), 700)
    ]
    bridge_keys = {(rng.randint(1, 135), rng.randint(1, 9)) for _ in range(330)}
    return {
        **LOOKUPS,
        BANDS: [(4, "Bajo", 0, 330), (2, "Medio", 331, 450), (3, "Alto", 500, MAX_INT)],
        STAGING: [*staging_rows, {"raw_id": 2**40}, {"raw_id": 2**40 + 1}],
        CSV_RECORDS: _generate_csv_records(rng, staging_rows[:300]),
        CREATURES: [
            _generate_creature(rng, creature_id) for creature_id in range(1, 131)
        ],
        FACTS: [_generate_fact(rng, creature_id) for creature_id in range(8, 141)],
        CREATURE_ABILITY_BRIDGE: [
            make_link(*key, rng.random() < 0.3) for key in sorted(bridge_keys)
        ],
        **_generate_incoming_tables(rng),
        # Longer files with the same names, so that only their trailing records are new.
        CORRUPT_RECORDS: _generate_csv_records(rng, staging_rows[200:]),
    }


def _generate_staged_row(rng, raw_id):
    row = make_staged_row(
        raw_id,
        catalog_number=rng.choice(["7", "7", "+7", str(rng.randint(1, 400))]),
        name=rng.choice([*NAMES, *[f"name-{rng.randint(1, 200)}"] * 5]),
        type_1=rng.choice(["Moss", " Ember", "Dragon", "dragon", "Éter", "Rust"]),
        type_2=rng.choice([*BLANKS, "Moss", "Dragon", "Nebula"]),
        attack=str(rng.randint(0, 255)),
        base_stat_total=rng.choice(["300", "330", "331", "450", "451", "500", "720"]),
        height_m=rng.choice([*BLANKS, "1.2"]),
        abilities=rng.choice([None, "grow", "grow;blaze", "flow;flow;Blaze"]),
        hidden_ability=rng.choice([*BLANKS, "grow", " sun ", "a;b"]),
        habitat=rng.choice([*BLANKS, "cave"]),
        loaded_at=rng.choice([None, *TIMESTAMPS]),
    )
    for column in rng.sample(STAGED_COLUMNS, rng.randint(0, 4)):
        row[column] = rng.choice(BLANKS + _DIRTY_VALUES_BY_COLUMN[column])
    return row


def _generate_csv_records(rng, staging_rows):
    header = ",".join(STAGED_COLUMNS)
    valid = csv_body(make_staged_row(1))
    malformed = [
        "",
        "# note",
        valid + ",",
        valid[: valid.rindex(",")],
        '"open' + valid,
        'a"b' + valid,
    ]
    malformed += ['"a"' + valid, ' "a"' + valid[1:], "a\nb" + valid, valid + "\r"]
    edge_cases = [
        header,
        "\ufeff" + header,
        "#" + valid,
        "," * 30,
        '""' + "," * 30,
        "\uffff" + valid,
    ]
    bodies = [*map(csv_body, staging_rows), *malformed, *edge_cases]
    rng.shuffle(bodies)

    files = {
        name: [header]
        for name in ("b.csv", "B.csv", "año 1/a=b.csv", "", "only-header.csv")
    }
    for body in bodies:
        files[rng.choice(list(files)[:-1])].append(body)
    records = [
        (name, record_number, body, TIMESTAMPS[len(name) % len(TIMESTAMPS)])
        for name, lines in files.items()
        for record_number, body in enumerate(lines)
    ]
    return rng.sample(records, 120) + records


def _generate_creature(rng, creature_id):
    return make_creature(
        creature_id,
        source_raw_id=10_000 + creature_id,
        catalog_number=rng.choice([7, rng.randint(1, 40)]),
        name=rng.choice([*NAMES, "", " "]),
        **{flag: rng.random() < 0.25 for flag in FLAGS},
        shape=rng.choice([None, "orb", "strider"]),
        habitat=rng.choice([*BLANKS, "Desconocido", "cave", " cave", "Cave", "sea"]),
    )


def _generate_fact(rng, creature_id):
    def generate_stat():
        return MAX_INT if rng.random() < 0.03 else rng.randint(40, 60)

    def generate_size(max_value):
        typical_value = Decimal(rng.randint(1, 999)) / 100
        return rng.choice([None, Decimal(0), max_value, *[typical_value] * 6])

    return fact(
        creature_id,
        stat_id=creature_id + 1000,
        type_1_id=rng.randint(1, 6),
        type_2_id=rng.choice([None, None, 1, 3, 4, 6]),
        generation_id=rng.randint(1, 4),
        band_id=rng.randint(1, 4),
        **{name: generate_stat() for name in STATS},
        stat_total=rng.choice(
            [300, 300, 330, 331, 470, 500, generate_stat() + rng.randint(-39, 0)]
        ),
        height_m=generate_size(Decimal("9999.99")),
        weight_kg=generate_size(Decimal("999999.99")),
        loaded_at=rng.choice(TIMESTAMPS),
    )


def _generate_incoming_tables(rng):
    def inject_faults(row, faults):
        if rng.random() < 0.2:
            row[rng.choice(list(row))] = None
        if rng.random() < 0.2:
            row.update([rng.choice(faults)])
        return row

    def generate_id():
        return rng.choice([150, *[rng.randint(120, 260)] * 5])

    creature_faults = [
        ("catalog_number", 0),
        ("name", "x" * 120 + " "),
        ("source_raw_id", 10_005),
    ]
    creature_faults += [
        ("color", "\U0001f409" * 50),
        ("genus", "x" * 121),
        ("source_raw_id", 900),
    ]
    stat_faults = [
        ("hp", 0),
        ("attack", 0),
        ("speed", -1),
        ("stat_total", 0),
        ("stat_id", 1010),
    ]
    stat_faults += [("height_m", Decimal("-0.01")), ("stat_id", 1)]
    link_faults = [("ability_id", 99)]
    rows_by_table = {
        CREATURES: [
            inject_faults(_generate_creature(rng, generate_id()), creature_faults)
            for _ in range(110)
        ],
        FACTS: [
            inject_faults(_generate_fact(rng, generate_id()), stat_faults)
            for _ in range(160)
        ],
        CREATURE_ABILITY_BRIDGE: [
            inject_faults(make_link(generate_id(), rng.randint(1, 9)), link_faults)
            for _ in range(160)
        ],
    }
    return {
        INCOMING_TABLES[table]: make_incoming_rows(rows)
        for table, rows in rows_by_table.items()
    }
