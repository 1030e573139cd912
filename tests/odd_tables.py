"""Small test tables covering known edge cases. All values, valid or malformed, are synthetic."""

import random
import shutil
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = (
    ",SeriousDlqin2yrs,card_use,age,late_short,debt_share,income,FINANCED_lines,late_long,"
    "home_loans,months_at_job,household"
)
TYPICAL_FEATURES = [0.3, 45.0, 0.0, 0.25, 4200.0, 6.0, 0.0, 1.0, 60.0, 2.0]


def record(ref, label="0", income="4200"):
    return f"{ref},{label},0.3,45,0,0.25,{income},6,0,1,60,2"


def features_with_value(position, value):
    return [*TYPICAL_FEATURES[:position], value, *TYPICAL_FEATURES[position + 1 :]]


def credit_lines():
    valid = [
        "NA",
        " NA\t",
        ".5",
        "+41.0",
        "4.2e+03",
        "7.",
        "-0",
        "1E-400",
        "\x01 12 \x1f",
    ]
    invalid = [
        "",
        "na",
        "NaN",
        "Infinity",
        "1e999",
        "12f",
        "0x10",
        "４２",
        "\xa012",
        "1 2",
        ".",
    ]
    invalid += [
        "NANA",
        "-NA",
        "1e",
        '"5"',
        '"5,000"',
        "12\N{LINE SEPARATOR}",
        "9" * 400,
    ]
    files = {
        1: [
            HEADER,
            *(record(n, income=text) for n, text in enumerate(valid)),
            HEADER,
            "",
            " \t",
        ],
        2: [
            HEADER,
            *(record(n, "1", text) for n, text in enumerate(invalid)),
            record(0, "1"),
        ],
        3: [HEADER],
        4: [
            HEADER,
            "see note",
            "," * 11,
            record(1) + ",",
            "1," * 30_000,
            record('"7"', '"1"'),
        ],
        5: [
            HEADER,
            record(" NA ", "NA"),
            record("", "2"),
            record(3, "1"),
            record(3, "0"),
        ],
        7: [
            HEADER,
            record(4, "1"),
            record(4, "1"),
            record("ü", " 1 "),
            record(5, "1e999"),
        ],
    }
    return [
        (file_id, n, line)
        for file_id, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def credit_files():
    export_times = {
        1: datetime(2024, 3, 1),
        2: datetime(2024, 1, 1),
        5: datetime(2024, 3, 1),
    }
    return [
        (
            file_id,
            "credit.csv",
            file_id % 2,
            export_times.get(file_id),
            datetime(2024, 2 * file_id, 1),
        )
        for file_id in range(1, 7)
    ]


def broker_lines():
    header = "ref,SeriousDlqin2yrs,age,income,debt_share,town,remark"
    long_remark = '"' + 'so, ""very"" long ' * 3000 + '"'
    files = {
        1: [
            header,
            'B1,1,30,NA,.5,"Ash, Upper","say ""hi"""',
            header,
            " ",
            "B2,0",
            ",,,,,,,,,",
        ],
        2: [
            'income, age ,"income",,Age,debt_share,SeriousDlqin2yrs',
            '1,"  2\t",3,4,5,6,1.0',
        ],
        3: ["", "B3,1,2,3,4"],
        4: [header],
        5: [
            header,
            f"B4,0,1e1,2,3,DNA,{long_remark}",
            'B5,NA,1,"",3,ヌ,""""',
            "B6,2,1,2,3",
        ],
    }
    return [
        (file_id, n, line)
        for file_id, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def generate_feature_lists(rng):
    invalid = [
        None,
        [],
        TYPICAL_FEATURES[:3],
        TYPICAL_FEATURES * 20,
        features_with_value(1, -inf),
        features_with_value(1, inf),
    ]
    invalid += [
        features_with_value(position, value)
        for position in (1, 4)
        for value in (None, nan)
    ]
    extreme = [
        features_with_value(4, -1.0),
        features_with_value(4, -7.0),
        [1e300] * 10,
        [-0.0] * 10,
    ]
    perturbed = [
        [round(x * rng.lognormvariate(0, 1.5), 2) for x in TYPICAL_FEATURES]
        for _ in range(40)
    ]
    return invalid + extreme + perturbed + [TYPICAL_FEATURES] * 25


def applications():
    rng = random.Random(1)
    timestamps = [
        None,
        datetime(2024, 1, 31, 23, 59, 59),
        datetime(2024, 2, 1),
        datetime(1969, 12, 31),
    ]
    return [
        (
            3 * i - 20,
            rng.choice([None, 1, 1, 1, 2, 3, 99]),
            rng.choice(timestamps),
            rng.choice([0.0, 0.0, -0.0, 1.0, 1.0, None, 2.0, nan]),
            features,
            rng.choice([None, nan, inf, 0.0, -0.0, 0.5, 0.5, 1e-300, rng.random()]),
            rng.choice([None, nan, -3.0, inf, 0.0, 2500.0]),
        )
        for i, features in enumerate(generate_feature_lists(rng) * 2)
    ]


def application_feed():
    rng = random.Random(2)
    start = datetime(2025, 1, 5, 23, 59, 59)
    messages = [
        (
            i,
            rng.randrange(-20, 20),
            rng.choice([None, 1, 2]),
            start + timedelta(seconds=rng.choice([0, 1, 86_400])),
            start + timedelta(days=rng.choice([0, 0, 1, 8, 22])),
            rng.choice([0.0, 1.0, None]),
            features,
        )
        for i, features in enumerate([*generate_feature_lists(rng), [-1e301] * 10])
    ]
    return messages + messages[::3] + messages[-1:] * 30


def lenders():
    return [
        (1, "A", "bank", "own_01"),
        (2, "A", "Bank", "OWN_02"),
        (3, "B", None, None),
    ]


def postings():
    rng = random.Random(3)
    rows = [(1, -5, None, None, None), (2, 1, None, 3, 0.0), (2, 2, None, -4, inf)]
    rows += [
        (3, 2**62, None, 2**40, -inf),
        (3, -(2**62), None, -1, -2.0),
        (4, 0, None, 0, nan),
    ]
    rows += [(5, n, datetime(2024, 1, n), 6 - n, 1.5) for n in range(1, 6)]
    for seq_no in rng.sample(range(-3000, 3000), 1200):
        posted_at = rng.choice(
            [None, *[datetime(2024, 1, 1) + timedelta(hours=seq_no // 3)] * 30]
        )
        rows.append((6, seq_no, posted_at, rng.choice([None, *range(-9, 9)]), 1.001))
    return rows + rows[::4]


def pool_nodes():
    mixed = [
        (1, None, 9),
        (2, 1, None),
        (3, 1, 2),
        (4, 2, 1),
        (5, 2, 7),
        (10, 5, 10),
        (11, 5, -1),
    ]
    mixed += [(12, 5, None), (20, None, None), (21, 999, 1), (22, 21, 1)]
    mixed += [(30, 30, 1), (31, 32, 2**61), (32, 31, 1), (33, 32, 2**61)]
    chain = [(200 - n, 201 - n if n else None, -n) for n in range(70)]
    pools = {1: mixed, 2: chain, 3: [(40, 1, 5)]}
    return [
        (node, pool, *rest) for pool, nodes in pools.items() for node, *rest in nodes
    ]


def spend_profiles():
    rng = random.Random(4)
    profiles = [
        [rng.choice([0.0, rng.gauss(50, 40)]) for _ in range(104)] for _ in range(20)
    ]
    profiles += [
        None,
        [],
        [0.0] * 104,
        [0.0] * 104,
        [1.0] * 105,
        [None] * 104,
        [nan] * 104,
    ]
    return list(enumerate(profiles))


def orders():
    priorities = ["1-URGENT", "5-LOW", "3", None, "", "LOW", "٣-LOW"]
    rows = [
        (n, 1, "F", 10.0 * n, datetime(1994, 12, 25 + n, 23), priority)
        for n, priority in enumerate(priorities)
    ]
    return [
        *rows,
        (7, 1, "F", nan, datetime(1995, 1, 2), "2"),
        (8, 1, "F", 1.0, None, "2"),
    ]


TABLE_BUILDERS = (
    credit_lines,
    credit_files,
    broker_lines,
    applications,
    application_feed,
    lenders,
    postings,
    pool_nodes,
    spend_profiles,
    orders,
)


def write(output_dir: Path, sample_dir: str, empty: bool = False) -> None:
    """Write the edge-case tables as Parquet using the sample schemas, and copy the sample forests."""
    for builder in TABLE_BUILDERS:
        name = f"{builder.__name__}.parquet"
        schema = pq.read_schema(Path(sample_dir, name))
        rows = (
            []
            if empty
            else [dict(zip(schema.names, row, strict=True)) for row in builder()]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / name)
    for name in ("forests.parquet", "forest_nodes.parquet"):
        shutil.copyfile(Path(sample_dir, name), output_dir / name)
