"""Builders for small test tables. All addresses, names and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logstrata.schemas import CLEANSED, INPUT_TABLES

SITE = "shop.example.com"
NOON = datetime(2024, 3, 5, 12)
LINE = (
    '192.0.2.7 - - [05/Mar/2024:03:15:09 +0330] "GET /item/7 HTTP/1.1" 200 2048 '
    '"https://example.com/a" "Bot/2.1 (test)"'
)

_HOT_HOST = "198.51.100.1"
_HOSTS = [
    "192.0.2.1",
    "192.0.2.001",
    "192.0.3.4",
    "192.0.2.256",
    "2001:db8::1",
    "Host.example",
    "host.example",
    "é",
]
_METHODS = ["GET"] * 8 + ["POST", "POST", "HEAD", "get", "PUT"]
_PAGES = [
    "/",
    "/a",
    "/b",
    "/é",
    "/\U0001f600",
    "/～",
    "/checkout",
    *[f"/product/{n}/x" for n in (1, 2, 9, 10, "09")],
]
_TARGETS = [
    *_PAGES,
    *[
        "/a-b/%D8%B3?=x",
        "/x?%=",
        "%-",
        "/img/a.b.png?w=1&w=2&&=3&flag&v==",
        "*",
        "/a?x.y",
        "/?",
        "//x",
        "/a,b\\",
    ],
    *[
        f"/search?{query}"
        for query in (
            "q=+Red++Kettle+",
            "faq=1&q=red%20kettle&q=2",
            "q=%C3%89t%C3%A9",
            "q=%",
            "q=",
        )
    ],
    *[
        f"/search?{query}"
        for query in (
            "q=%C3",
            "q=%EF%BF%BD",
            "q=%2541",
            "q=%+1",
            "x=1",
            "q=a?q=b",
            "q=%ED%A0%80",
        )
    ],
]
_AGENTS = [
    "Kit/1.0 (a, b)",
    "Kit/2 (MOBILE)",
    "SPIDERman/3 (mobile)",
    'Say/1 ("hi" \\ there)',
    "noslash",
    "/lead",
]
_REFERERS = [
    *[
        f'"https://{SITE}{page}"'
        for page in (*_PAGES, "/-a?x=1", "/%b#top", "/orphan", "")
    ],
    *['"https://SHOP.example.com:443/"', f'"https://{SITE}.test/"'],
    *['"https://WWW.É.example/x"', "https://bare.example"],
]

# Start times near a month boundary, the DST gap, the DST overlap and the Unix epoch (a clock reset).
_START_TIMES = [
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 7, 23),
    datetime(2024, 3, 10, 1),
    datetime(2024, 3, 13, 23),
]
_START_TIMES += [datetime(2023, 11, 5, 1), datetime(1969, 12, 31, 23, 30)]
# Gaps between events, at and around the time thresholds used by the jobs.
_GAP_SECONDS = (
    [0] * 14
    + [1] * 8
    + [2, 59, 60, 299, 300, 301, 600, 601, 900, 901, 1800, 1801, 3600, 3601]
)


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: list[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_arrow_table(schema: StructType, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def request(row_id: int, offset_seconds: int = 0, **overrides) -> dict:
    """Build a cleansed page-view row ``offset_seconds`` after ``NOON``, with optional field overrides."""
    defaults = (
        row_id,
        "192.0.2.7",
        NOON + timedelta(seconds=offset_seconds),
        "GET",
        "/",
        200,
        1.0,
        "N/A",
        "Kit/1 (x)",
        "N",
    )
    return dict(zip(CLEANSED.names, defaults)) | overrides


def make_raw_row(
    line_id: int, timestamp: str | None = "05/Mar/2024:12:00:00", **overrides
) -> dict:
    """Build a valid raw request row, with optional field overrides."""
    defaults = {
        "host": "192.0.2.7",
        "method": "GET",
        "request": "/",
        "status_code": "200",
        "size": "1024",
    }
    return {"id": line_id, "timestamp": timestamp} | defaults | overrides


def make_message(
    offset: int,
    event_time: datetime,
    received: datetime | None = None,
    partition: int = 0,
) -> dict:
    """Build a feed message for a line logged at ``event_time`` (UTC)."""
    value = LINE.replace(
        "05/Mar/2024:03:15:09 +0330", f"{event_time:%d/%b/%Y:%H:%M:%S} +0000"
    ).encode()
    return {
        "feed_partition": partition,
        "feed_offset": offset,
        "broker_time": received or event_time,
        "value": value,
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with mostly edge-case values, skewed so one host has about a third of the rows."""
    rng = random.Random(seed)
    raw_rows = _shuffle_and_assign_ids(
        rng,
        "id",
        [
            _random_raw_fields(rng, timestamp)
            for timestamp in _random_timestamps(rng, 150)
        ],
    )
    initial_rows = raw_rows[:600]
    incremental_rows = raw_rows[600:] + [
        row | {"host": "replayed"} for row in raw_rows[:20]
    ]
    incremental_rows.append(make_raw_row(-7, "01/Apr/2024:00:00:00"))
    file_names = [
        "web0/a.log",
        "web0/a.log.1",
        "web 1/ü+%41=*[x].log",
        "_hidden",
        "12",
        "",
    ]
    lines = [
        {
            "source_file": rng.choice(file_names),
            "value": _random_log_line(rng, timestamp),
        }
        for timestamp in _random_timestamps(rng, 100)
    ]
    lines += [line | {"source_file": "again.log"} for line in lines[:30]]
    return {
        "access_log": _shuffle_and_assign_ids(rng, "line_id", lines),
        "base_log": _shuffle_and_assign_ids(
            rng,
            "line_id",
            [
                {"value": _random_log_line(rng, timestamp)}
                for timestamp in _random_timestamps(rng, 4)
            ],
        ),
        "log_feed": _random_feed(rng),
        "raw_requests": initial_rows,
        "raw_arrivals": [
            row | {"batch_no": rng.choice([1, 2, 5])} for row in incremental_rows
        ],
        "raw_csv": _random_csv_lines(rng, initial_rows),
        "cleansed_requests": _shuffle_and_assign_ids(
            rng, "row_id", _random_requests(rng)
        ),
        "host_labels": [
            {
                "host": host,
                "is_bot": rng.choice([True, False, None]),
                "holdout": rng.random() < 0.3,
            }
            for host in (*_HOSTS, "absent.example")
        ],
    }


def _shuffle_and_assign_ids(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    """Shuffle the rows and assign unique IDs that have both small and large gaps and are not ordered by time."""
    ids = [n + (n % 3 << 33) for n in rng.sample(range(9 * len(rows)), len(rows))]
    return [
        row | {id_column: row_id}
        for row_id, row in zip(ids, rng.sample(rows, len(rows)))
    ]


def _random_timestamps(rng: random.Random, count_per_start: int) -> list[datetime]:
    timestamps = []
    for timestamp in _START_TIMES:
        for _ in range(count_per_start):
            timestamp += timedelta(seconds=rng.choice(_GAP_SECONDS))
            timestamps.append(timestamp)
    return timestamps


def _random_host(rng: random.Random) -> str:
    return _HOT_HOST if rng.random() < 1 / 3 else rng.choice(_HOSTS)


def _random_timestamp_text(rng: random.Random, timestamp: datetime) -> str:
    text = f"{timestamp:%d/%b/%Y:%H:%M:%S}"
    malformed = [
        text.upper(),
        text.lower(),
        "31/Feb" + text[6:],
        text[:-2] + "60",
        text[:12] + "24:00:00",
        text[1:],
    ]
    return rng.choice(malformed) if rng.random() < 0.1 else text


def _random_log_line(rng: random.Random, timestamp: datetime) -> str:
    user = rng.choice(["-"] * 150 + ["ann", "bo", "cy", _HOT_HOST])
    utc_offset = rng.choice(
        [" +0000"] * 4 + [" -0500", " +0330", " -0030", " +1459", " +1500", ""]
    )
    request_line = (
        f"{rng.choice(_METHODS)} {rng.choice(_TARGETS)}{rng.choice([' HTTP/1.1', ''])}"
    )
    status_and_size = f"{rng.choice(['200', '200', '404', '099', '600'])} {rng.choice(['128', '-', '0', '9' * 20])}"
    referer = rng.choice([*_REFERERS, '"-"'])
    referer_and_agent = f'{referer} "{rng.choice(_AGENTS)} View/9"'
    line = f'{_random_host(rng)} - {user} [{_random_timestamp_text(rng, timestamp)}{utc_offset}] "{request_line}" {status_and_size} {referer_and_agent}'
    split_index = rng.randrange(len(line))
    return rng.choice(
        [line] * 30
        + [
            "",
            "  ",
            "\t",
            "junk   \x00",
            line[:split_index],
            line[split_index:],
            line + line,
        ]
    )


def _random_raw_fields(rng: random.Random, timestamp: datetime) -> dict:
    fields = {
        "host": _random_host(rng),
        "timestamp": _random_timestamp_text(rng, timestamp),
        "method": rng.choice(_METHODS),
        "request": rng.choice(_TARGETS),
        "status_code": rng.choice(
            ["200", "200", "503", "000", "20", "+20", "2000", "٢٠٠", "200\n"]
        ),
        "size": rng.choice(["128", "37759", "0", "9" * 20, "-1", "1e3", " 5", "NaN"]),
        "referer": rng.choice(_REFERERS),
        "user_agent": rng.choice([*_AGENTS, " padded\r\nand broken "]),
    }
    return {
        name: rng.choice([value] * 25 + [None, "", "N/A", f"{value} "])
        for name, value in fields.items()
    }


def _random_feed(rng: random.Random) -> list[dict]:
    offsets = {0: 16_380, 1: -5, 7: 2**30 - 20}
    messages = []
    for timestamp in sorted(_random_timestamps(rng, 70)):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 12 + [2, 40, 20_000])
        event_time = timestamp - timedelta(
            seconds=rng.choice([0] * 10 + [3600, 3601, 86_400, -9000])
        )
        value = _random_log_line(rng, event_time).encode()
        message = make_message(
            offsets[partition],
            timestamp,
            timestamp + timedelta(milliseconds=250),
            partition,
        )
        message["value"] = rng.choice([value] * 20 + [None, value + b"\xff"])
        messages += [
            message | {"server_name": rng.choice(["web0", "web1", None])}
        ] * rng.choice([1] * 8 + [2, 3])
    return messages


def _random_csv_lines(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", "").replace("\r", "")
        quoted = '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return quoted if set(text) & set(',"') or rng.random() < 0.2 else text

    columns = INPUT_TABLES["raw_requests"].names
    header, lines = ",".join(columns), []
    for file_name, rows in {
        "a.csv": raw_rows[:150],
        "b c/ü.csv": raw_rows[150:200],
        "only-header.csv": [],
    }.items():
        values = ["", "  ", header]
        for row in rows:
            line = ",".join(format_field(row[column]) for column in columns)
            without_id = line[line.index(",") :]
            malformed = [
                "",
                " ",
                "\t",
                header,
                f"{line},more",
                f"{line},",
                "7,short",
                without_id,
                f"x{line}",
                f" {line}",
            ]
            malformed += [
                f"{2**63}{without_id}",
                f"-5{without_id}",
                f"1.0{without_id}",
                f"#{line}",
                ",,,,,,,,",
            ]
            values += [
                rng.choice(malformed) if rng.random() < 0.3 else line
            ] * rng.choice([1] * 9 + [2])
        lines += [{"file_name": file_name, "value": value} for value in values]
    return [line | {"line_id": 2500 * i} for i, line in enumerate(lines)]


def _random_requests(rng: random.Random) -> list[dict]:
    def make_row(timestamp: datetime | None, **overrides) -> dict:
        referer = rng.choice([*_REFERERS, "N/A", "N/A"])
        random_fields = {
            "host": rng.choice(
                [_random_host(rng)] * 20 + ["N/A", "", " 192.0.2.1", "192.0.2.1\n"]
            ),
            "timestamp": timestamp,
            "method": rng.choice([*_METHODS, "N/A"]),
            "request": rng.choice([*_PAGES * 6, *_TARGETS, "N/A", "N/A?x", ""]),
            "status_code": rng.choice(
                [200] * 14 + [None, 0, 299, 399, 404, 410, 499, 500, 599, 600]
            ),
            "size": rng.choice(
                [None, 0.0, 0.13, 1e7, 1000.01, 1000.02, round(rng.uniform(0, 99), 2)]
            ),
            "referer": referer,
            "user_agent": rng.choice([*_AGENTS, "N/A", "", " padded\r\nand broken "]),
            "referer_present_y_n": "N" if referer == "N/A" else "Y",
        }
        return random_fields | overrides

    rows = [
        make_row(timestamp)
        for timestamp in (*_random_timestamps(rng, 200), *[None] * 30)
    ]
    endpoints = [
        ("POST", "/cart/add"),
        ("GET", "/checkout?x"),
        ("POST", "/order"),
        ("POST", "/orders"),
    ]
    endpoints += [("POST", "/login")] * 8
    for timestamp in _random_timestamps(rng, 100):
        method, target = rng.choice(endpoints)
        status = rng.choice([200, 302, 401, 403, 401, 503])
        host = rng.choice([_HOT_HOST] * 4 + _HOSTS[:1])
        rows.append(
            make_row(
                timestamp, host=host, method=method, request=target, status_code=status
            )
        )
    for i in range(90):
        timestamp = datetime(2024, 3, 9, 23, 59, 20) + timedelta(
            seconds=rng.randrange(100)
        )
        rows.append(
            make_row(
                timestamp,
                host="scanner.example",
                request=f"/probe/{i % 25}",
                status_code=404,
            )
        )
    login_attempts = [(second, 401) for second in (0, 0, 1, 299, 300, 300)] + [
        (second, 302) for second in (300, 301, 600, 601)
    ]
    for second, status in login_attempts:
        timestamp = datetime(2024, 3, 10, 1, 55) + timedelta(seconds=second)
        rows.append(
            make_row(
                timestamp,
                host="guesser.example",
                method="POST",
                request="/login?next=/",
                status_code=status,
            )
        )
    return rows
