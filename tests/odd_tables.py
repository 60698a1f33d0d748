"""Generate small input tables with edge-case values, few distinct dates and skewed keys.

All data is synthetic, including the deliberately corrupted files and notifications.
"""

import csv
import json
import math
from datetime import date, datetime, time, timedelta
from random import Random

from orderline.schemas import FACT_COLUMNS, LINE_COLUMNS, MASTER_COLUMNS
from tests.builders import HEADER, build_csv_text, element, build_object_key

DAYS = [
    date(2014, 12, 30),
    date(2015, 1, 3),
    date(2015, 1, 4),
    date(2015, 3, 1),
    date(2016, 1, 4),
    date(2016, 2, 29),
]
TEXTS = [
    *[
        None,
        "",
        " ",
        "a",
        "A",
        " a",
        "a ",
        "é",
        "😀",
        "\uffee",
        "#",
        ",",
        ";",
        "null",
        "01234",
    ],
    *[
        '"',
        '""',
        'say "hi"',
        "back\\slash",
        "end\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "\t",
    ],
]
BAD_DATES = [
    *[
        None,
        "",
        "13/1/2015",
        "2/30/2016",
        "2/29/2015",
        "1/4/15",
        "pending",
        " 1/4/2015",
    ],
    *[
        "1/4/2015 ",
        "1/4/2015\n",
        "1/4/2015 00:00",
        "2015-1-4",
        "001/4/2015",
        "١/٤/٢٠١٥",
    ],
]
AMOUNT_TEXTS = [
    *["12.5", " 12.5 ", "+12.5", "-3.", ".5", "1.25e+01", "1.005", "-0.005", "0", "7"],
    *[
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "$5.0",
        "1,234.5",
        "1d",
        "0x10",
        "1_0",
        "\t1",
    ],
]
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.005,
    1.005,
    -2.675,
    123456.78,
]
BAD_DATE_KEYS = [
    None,
    0,
    -20150104,
    150104,
    151304,
    20160231,
    20151301,
    201501040,
    2**31 - 1,
]
POSTAL_CODES = [
    None,
    "",
    " ",
    "01234",
    "1234",
    "1234.0",
    " 7 ",
    "12345-6789",
    "123456",
    "1.5",
]
FILE_NAMES = ["a.parquet"] * 4 + ["b.parquet", "c.parquet.tmp", "d.PARQUET", "_SUCCESS"]
FOLDERS = [*map(str, DAYS), "9999-99-99", "2015-02-30"]


def _maybe_edge_case(rng: Random, default: object, edge_cases: list) -> object:
    return default if rng.random() < 0.75 else rng.choice(edge_cases)


def _random_skewed_name(rng: Random, prefix: str, n_names: int) -> str | None:
    """Return a random name, skewed so that one hot key makes up about a third of the values."""
    suffix = 0 if rng.random() < 0.45 else rng.randrange(n_names)
    return _maybe_edge_case(rng, f"{prefix}-{suffix}", TEXTS)


def _random_timestamp(rng: Random, day: date) -> datetime:
    seconds = rng.choice(
        [-90_000, 0, 1, 1799, 1800, 1800.5, 1801, 3600, 86_399, 300_000]
    )
    return datetime.combine(day, time()) + timedelta(days=1, seconds=seconds)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _generate_text_fields(rng: Random) -> dict:
    return {
        "order_id": _random_skewed_name(rng, "O", 60),
        "customer_id": _random_skewed_name(rng, "C", 25),
        "product_id": _random_skewed_name(rng, "P", 4),
        "ship_mode": _random_skewed_name(rng, "M", 2),
        "city": _random_skewed_name(rng, "Town", 4),
        "state": _random_skewed_name(rng, "S", 14),
        "postal_code": rng.choice(POSTAL_CODES),
    }


def _generate_fact_row(rng: Random, day: date) -> dict:
    ship_date = day + timedelta(days=rng.choice([-1, 0, 1, 2, 5, 70]))
    return {
        **_generate_text_fields(rng),
        "order_date_key": _maybe_edge_case(rng, int(f"{day:%Y%m%d}"), BAD_DATE_KEYS),
        "ship_date_key": _maybe_edge_case(
            rng, int(f"{ship_date:%Y%m%d}"), BAD_DATE_KEYS
        ),
        "sales": _maybe_edge_case(
            rng, rng.choice([-5.0, 1.1, 2.2, 10.0, 99.99]), AMOUNTS
        ),
        "dt": day,
    }


def _generate_raw_line(rng: Random) -> dict:
    def random_date_text(day: date) -> str | None:
        variants = [f"{day.month}/{day.day}/{day.year}"] * 2 + [
            f"{day:%m/%d/%Y}",
            str(day),
        ]
        return _maybe_edge_case(rng, rng.choice(variants), BAD_DATES)

    return {
        **{name: rng.choice(TEXTS) for name in MASTER_COLUMNS},
        **_generate_text_fields(rng),
        "order_date": random_date_text(rng.choice(DAYS)),
        "ship_date": random_date_text(rng.choice(DAYS)),
        "sales": rng.choice(AMOUNT_TEXTS),
    }


def _generate_csv_body(rng: Random, lines: list[dict]) -> bytes:
    columns = rng.sample(
        list(zip(HEADER, LINE_COLUMNS)), _maybe_edge_case(rng, 10, [7, 9])
    )
    columns += _maybe_edge_case(
        rng, [], [[("Sales", "city")], [("Note|é", "city")], [("", "state")]]
    )
    format_header = _maybe_edge_case(
        rng, str, [str.upper, " {} ".format, lambda name: name.replace(" ", "_")]
    )
    records = [[format_header(name) for name, _ in columns]]
    for line in rng.choices(lines, k=rng.choice([0, 1, 3, 3, 8])):
        fields = [line[name] for _, name in columns]
        records.append(
            _maybe_edge_case(rng, fields, [fields[:3], fields + [""], [], [""], [" "]])
        )
    text = build_csv_text(
        records,
        delimiter=rng.choice(",,,,,,;"),
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=_maybe_edge_case(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL]),
    )
    edge_case_bodies = [
        *[
            text.encode(encoding, "replace")
            for encoding in ("utf-8-sig", "latin-1", "utf-16")
        ],
        *[
            ("\ufeff" + text).encode("utf-16-be"),
            ("\n\r\n" + text).encode(),
            b"",
            b"\n",
        ],
        *[b"\xef\xbb\xbf", b"\xff\xfea", b"\xff\xfe\x00\xd8", b"\xed\xa0\x80"],
    ]
    return _maybe_edge_case(rng, text.encode(), edge_case_bodies)


def _generate_drops(rng: Random) -> list[dict]:
    lines = [_generate_raw_line(rng) for _ in range(12)]
    drops = []
    for drop_id in rng.sample(range(1000), 140):
        folder = rng.choice(FOLDERS)
        key = rng.choice(
            [
                build_object_key(),
                build_object_key(rng.choice(["a", "b é", "c=d"]), folder),
            ]
        )
        malformed_keys = [
            key.upper(),
            key + "\n",
            "/" + key,
            "x/" + key,
            key[:-8] + "0000.csv",
        ]
        drops.append(
            {
                "drop_id": drop_id,
                "bucket": rng.choice(["landing"] * 14 + ["Landing"]),
                "object_key": _maybe_edge_case(rng, key, malformed_keys),
                "dropped_at": _random_timestamp(
                    rng, DAYS[FOLDERS.index(folder) % len(DAYS)]
                ),
                "body": _generate_csv_body(rng, lines),
            }
        )
    return drops


def _generate_notices(rng: Random, drops: list[dict]) -> list[dict]:
    invalid_records = [
        None,
        1,
        "x",
        [],
        {},
        {"s3": 1},
        element(1),
        element("k", None),
        element(build_object_key("z")),
    ]
    notices = []
    for notice_id, upload in enumerate(rng.choices(drops, k=90)):
        key = _maybe_edge_case(
            rng, upload["object_key"], [upload["object_key"].replace("=", "%3D")]
        )
        size = _maybe_edge_case(rng, 12, [None, "12", 1.5, -1, 2**63 - 1, 2**63, True])
        records = [
            *rng.sample(invalid_records, rng.choice([0, 0, 2])),
            element(key, size=size),
        ]
        payload = json.dumps({"Records": records})
        malformed = [
            payload[:-2],
            payload + "x",
            f"[{payload}]",
            payload.lower(),
            "",
            '{"Records":{}}',
            "1",
        ]
        delay = timedelta(seconds=rng.choice([-1, 0, 5, 1800, 1801, 200_000]))
        fields = {
            "sent_at": upload["dropped_at"] + delay,
            "payload": _maybe_edge_case(rng, payload, malformed),
        }
        notices.append({"notice_id": notice_id, **fields})
    return _add_duplicates(rng, notices)


def _generate_stage_file(rng: Random, file_id: int) -> dict:
    day = rng.choice(DAYS)
    columns = rng.sample(FACT_COLUMNS, _maybe_edge_case(rng, 11, [0, 5]))
    valid_fields = {
        "order_date_key": "+0020150104",
        "ship_date_key": None,
        "sales": "-1.5e2",
        "dt": "x",
    }
    rows = [
        {**_generate_text_fields(rng), **valid_fields} for _ in range(rng.randrange(4))
    ]
    extra_columns = _maybe_edge_case(rng, [], [[None], [" sales"], ["CITY"]])
    records = [
        [row[name] for name in columns] + ["extra"] * len(extra_columns) for row in rows
    ]
    if day in DAYS[:3]:
        bad_record = [
            rng.choice([*AMOUNT_TEXTS, str(2**31), "-2147483648"])
            for _ in columns + extra_columns
        ]
        records += rng.choice([[], [None], [bad_record[1:]], [bad_record]])
    header = [
        _maybe_edge_case(rng, name, [name.upper()]) for name in columns
    ] + extra_columns
    has_table = rng.random() < 0.9
    return {
        "file_id": file_id,
        "dt": day,
        "file_name": rng.choice(FILE_NAMES),
        "size_bytes": rng.choice([0, 100, 2**40]),
        "modified_at": _random_timestamp(rng, day),
        "column_names": header if has_table else None,
        "records": records if has_table else None,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = Random(seed)
    fact_rows = [
        _generate_fact_row(rng, rng.choice(DAYS[:-1] + DAYS[2:3])) for _ in range(400)
    ]
    fact_rows = (
        _add_duplicates(rng, fact_rows)
        + [{**row, "dt": None} for row in fact_rows[:20]] * 2
    )
    fact_rows += [row for row in fact_rows if row["dt"] == DAYS[1]] * 2
    staged_rows = [
        {
            **_generate_fact_row(rng, day),
            "file_name": rng.choice(FILE_NAMES),
            "staged_at": _random_timestamp(rng, day),
        }
        for day in rng.choices(DAYS[2:], k=300)
    ]
    restaged_metadata = {"file_name": "a.parquet", "staged_at": datetime(2015, 1, 1)}
    staged_rows += [
        {**row, **restaged_metadata} for row in fact_rows if row["dt"] == DAYS[0]
    ]
    raw_rows = [
        {
            **_generate_raw_line(rng),
            "folder_dt": _maybe_edge_case(
                rng, str(day), [*FOLDERS, "", "latest", "../x", f"{day} "]
            ),
            "arrived_at": _random_timestamp(rng, day),
        }
        for day in rng.choices(DAYS, k=250)
    ]
    load_calls = [
        {
            "call_id": call_id,
            "run_ds": _maybe_edge_case(
                rng, str(day), [None, "", "../x", "20150104", "2015-02-30"]
            ),
            "called_at": _random_timestamp(rng, day)
            - timedelta(days=rng.choice([0, 0, 3])),
        }
        for call_id, day in enumerate(rng.choices(DAYS, k=40))
    ]
    drops = _generate_drops(rng)
    return {
        "master_lines": _add_duplicates(
            rng, [_generate_raw_line(rng) for _ in range(250)]
        ),
        "raw_drops": drops,
        "drop_notices": _generate_notices(rng, drops),
        "raw_day_lines": _add_duplicates(rng, raw_rows),
        "staged_lines": staged_rows,
        "stage_files": [_generate_stage_file(rng, file_id) for file_id in range(70)],
        "load_calls": load_calls,
        "fact_order_line": fact_rows,
    }
