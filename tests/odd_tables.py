"""Generate a small test dataset with many edge cases. All data is synthetic, including the malformed CSV lines.

Values are sampled from short lists, so duplicates, ties, key conflicts and chained conflicts are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.sources.dataset import SCHEMAS
from tests import by_hand

EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        " Eva ",
        "Anna  Marie",
        "Eva\N{NO-BREAK SPACE}Anna",
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
    ),
    *("Šárka", "ŽOFIE", "Jürgen", "Zoe\N{COMBINING DIAERESIS}", "Ольга", "小雨", "🌻"),
    *("v\x0bt", "O'Neil-Ray", 'say "hi"', "back\\slash", "a,b"),
    *("x" * 50, "x" * 51, "ř" * 24, "Ida" + " " * 60, "Ida" + " " * 47),
]
EDGE_CASE_EMAILS = [
    *(None, "", " ", "M1@x.test", " m1@x.test", "m1@x.test "),
    *(
        "e" * 100,
        "e" * 101,
        "e" * 100 + "  ",
        "m2@x.test" + " " * 120,
        "m2@x.test" + " " * 91,
    ),
]
FILE_NAMES = [
    "a.csv",
    "a",
    "b c+d%20.csv",
    "_hidden.csv",
    "č[1]{*}:.CSV",
    "twice.csv.csv",
]
TIMES = [
    *(
        datetime(2023, 1, 30, 12),
        datetime(2023, 1, 31, 8),
        datetime(2020, 2, 29),
        datetime(2023, 3, 12, 2, 30),
    ),
    *(
        datetime(2024, 1, 15),
        datetime(2024, 1, 28, 23, 59, 59, 999999),
        datetime(2024, 1, 29),
    ),
    *(
        datetime(2024, 1, 30),
        datetime(2024, 1, 30, 12),
        datetime(2024, 1, 30, 23, 0, 0, 1),
    ),
]
RETENTION_PERIODS = [
    None,
    "1 year",
    "1 Year",
    " 3 years ",
    "1 month",
    "0 days",
    "999 DAYS",
    "1000 days",
    "1  year",
    "1 year\n",
]
TASKS = [
    "check_data_availability",
    "run_spark_etl_process",
    "validate_imported_data",
    "archive_processed_data",
]
HEADERS = [
    "first_name,last_name,email,phone,address",
    "\N{BOM}Email,Last_Name,First_Name",
    "email,email,first_name,last_name,,note",
    'first_name, last_name,"email"',
    "first_name,last_name,email,n",
    "",
]
CELLS = [
    "",
    '""',
    " ",
    "Jan",
    "Žák",
    '"a,b"',
    '"say ""hi"""',
    "a\\",
    '""""',
    "\N{BOM}x",
    "+420601",
    "007",
]
MALFORMED_CELLS = ['a"b', '"open', '"a"b', ' "a"']
TYPED_COLUMNS = [
    ["1", "-2147483648", "+07", ""],
    ["1", "2147483648", '"-9223372036854775808"'],
    ["1", "9223372036854775808"],
    ["1.5", "-2"],
    ["1.", "2"],
    ["2024-02-29", "1999-12-31"],
    ["2023-02-29", "1999-12-31"],
    ["TRUE", "false"],
    [" 1", "2"],
    [""],
]


def generate_tables(seed):
    """Return the generated rows of each table as tuples, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_pick(edge_cases, default, probability=0.15):
        return pick(edge_cases) if rng.random() < probability else default

    def sample_ids(count):
        return sorted(
            rng.sample(range(-5, 3 * count), count - 2)
            + [2**40 + pick(range(9)), 2**61 + pick(range(9))]
        )

    def make_contact():
        first = pick(["Jan", "Jana", "Jiří", "Eva"])
        last = pick(["Nový", "Černý", "Mal"]) + str(pick(range(25)))
        if rng.random() < 0.3:
            first, last = "No", "Name"
        email = maybe_pick(["shared@x.test"], f"m{pick(range(300))}@x.test")
        return (
            maybe_pick(EDGE_CASE_NAMES, first),
            maybe_pick(EDGE_CASE_NAMES, last),
            maybe_pick(EDGE_CASE_EMAILS, email),
        )

    def sample_timestamp(null_probability=0.1):
        return maybe_pick([None], pick(TIMES), null_probability)

    def make_accounts(count):
        by_username = {}
        while len(by_username) < count:
            first, last, email = make_contact()
            username = maybe_pick(
                ["", "a", "ab", "aab", "ba", "🌻", "admin_user"],
                by_hand.username(first, last),
            )
            names = maybe_pick([make_contact()[:2]], (first, last))
            by_username[username] = (
                username,
                email or "",
                *names,
                sample_timestamp(),
                sample_timestamp(),
            )
        return [
            (user_id, *row)
            for user_id, row in zip(sample_ids(count), by_username.values())
        ]

    def sample_date():
        return date(2024, 1, pick([1, 2, 2, 3, 7, 30]))

    def sample_run_ts():
        return maybe_pick(
            [None], datetime(2024, 1, rng.randint(14, 28), pick([0, 0, 0, 12])), 0.03
        )

    labels = [None, "data_team", "Data_Team", "", "low"]
    users = [
        (*row, pick(labels), pick(labels), pick(RETENTION_PERIODS))
        for row in make_accounts(60)
    ]

    people = []
    for row_id in sample_ids(500):
        arrival_ts = pick([*TIMES, datetime(2024, 1, 2, 23, 59)])
        optional_fields = pick([None, "", "+420 1", "n/a"]), pick(
            [None, "Dlouhá 1, Brno"]
        )
        fields = maybe_pick(
            [row[4:] for row in people] or [(None,) * 5],
            (*make_contact(), *optional_fields),
        )
        people.append((row_id, pick(FILE_NAMES), sample_date(), arrival_ts, *fields))
    for file_number in range(1, 25):
        for line in range(2):
            chained_fields = (
                f"F{file_number + line}",
                "Chain",
                f"c{file_number}.{line}@x.test",
                None,
                None,
            )
            people.append(
                (
                    2**62 + 2 * file_number + line,
                    f"small{file_number}.csv",
                    sample_date(),
                    pick(TIMES),
                    *chained_fields,
                )
            )
    people += [
        (row[0] + 1000, "again.csv", *row[2:])
        for row in people
        if row[1] == "small1.csv"
    ]

    updates = []
    for change_id in sample_ids(400):
        column = pick(
            ["email"] * 4
            + ["first_name", "last_name", "owner", "retention_period", "Email", "phone"]
        )
        emails = [
            *EDGE_CASE_EMAILS,
            *(user[2] for user in users),
            *(f"free{n}@x.test" for n in range(30)),
        ]
        value = pick(
            emails
            if column == "email"
            else [*labels, "Ida" + " " * 60, "y" * 21, "y" * 51]
        )
        user_id = maybe_pick(
            [None, -99], maybe_pick([users[0][0]], pick(users)[0], 0.3), 0.05
        )
        updates += [
            (
                change_id,
                user_id,
                sample_timestamp(0),
                sample_timestamp(0),
                column,
                value,
            )
        ] * pick([1, 1, 1, 3])

    lines = [
        ("only_header.csv", 7, HEADERS[0]),
        ("typed.csv", 0, ",".join("abcdefghij")),
    ]
    lines += [
        ("typed.csv", line_number, ",".join(map(pick, TYPED_COLUMNS)))
        for line_number in range(1, 30)
    ]
    for name, header in zip(FILE_NAMES, HEADERS):
        line_numbers = sample_ids(60)
        lines.append((name, line_numbers[0], header))
        for number in line_numbers[1:]:
            n_fields = header.count(",") + pick([1, 1, 1, 1, 0, 2])
            text = ",".join(
                maybe_pick(MALFORMED_CELLS, pick(CELLS), 0.03) for _ in range(n_fields)
            )
            lines.append(
                (
                    name,
                    number,
                    maybe_pick(["", "  ", header, "\N{BOM}" + header, "\t"], text),
                )
            )

    metrics = []
    for number in sample_ids(900):
        run_ts = sample_run_ts()
        metrics.append(
            (
                number,
                pick(
                    [
                        "big",
                        "big",
                        "big",
                        "Big",
                        "small",
                        None,
                        f"rare{pick(range(20))}",
                    ]
                ),
                maybe_pick([None, "other"], pick([*TASKS, TASKS[1]]), 0.05),
                run_ts,
                maybe_pick([None, 0, 10**12], pick([100, 200, 201, 400, 900])),
                maybe_pick([None, Decimal(0)], Decimal(rng.randint(1, 40)) / 8),
                pick(
                    [
                        "success",
                        "success",
                        "success",
                        "failed",
                        "running",
                        "FAILED",
                        None,
                    ]
                ),
                pick(
                    [
                        None,
                        "",
                        "Row 12 of 345",
                        "Row 7 of 9\nat line 3",
                        "\nonly later",
                        "٣ apples\r\n",
                    ]
                ),
                maybe_pick(
                    [None],
                    (run_ts or TIMES[0])
                    + timedelta(minutes=pick([-5, 59, 60, 61, 3000])),
                ),
            )
        )

    def make_quality_result(result_id):
        counts = pick([None, 0, 10, 40]), pick([None, 0, 3, 7])
        return (
            result_id,
            pick(["t", "t", "T"]),
            pick(["c", "c", "d"]),
            rng.random() < 0.3,
            *counts,
            sample_run_ts(),
            None,
        )

    transformed = []
    for _ in range(250):
        first, last, email = make_contact()
        name = maybe_pick(
            [None, "padded" + " " * 44, "padded" + " " * 60],
            by_hand.username(first, last),
        )
        transformed += [
            (first, last, email, name, sample_timestamp(), sample_timestamp())
        ] * pick([1, 1, 2])

    row_ids = [row[0] for row in people] + [-77]
    return {
        "input_files": [
            (name, sample_date(), pick(TIMES))
            for name in [*FILE_NAMES[1:], "no_rows_either.csv"]
        ],
        "people_raw": people,
        "csv_lines": lines,
        "users": users,
        "users_narrow": make_accounts(80),
        "users_transformed": transformed,
        "user_updates": updates,
        "reviewed_pairs": [
            (
                n,
                pick(row_ids),
                pick(row_ids),
                pick([True, False, None]),
                sample_timestamp(),
            )
            for n in sample_ids(80)
        ],
        "etl_metrics": metrics,
        "data_quality_results": [
            make_quality_result(result_id) for result_id in sample_ids(300)
        ],
    }


def write(output_dir, tables):
    """Write each table to Parquet with its rows shuffled. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            dict(zip(struct.names, row, strict=True)) for row in tables.get(name, [])
        ]
        random.Random(0).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(struct)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
