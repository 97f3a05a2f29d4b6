"""Small synthetic datasets covering ties, boundaries, extreme values and malformed text.

Values are sampled from short lists so that duplicate keys and exact boundary gaps occur often.
"""

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from random import Random

from tests.rows import (
    EPOCH,
    LONG_MAX,
    LONG_MIN,
    epoch_ns,
    line,
    make_message,
    make_point,
    record,
    encode_varint,
    write_datasets,
)

BOM = "\N{BYTE ORDER MARK}"
RAW_TOPICS = ["user"] * 4 + ["post"] * 3 + ["mail", "User", "a b/c=é", ""]
IPS = ["10.0.0.1"] * 6 + [
    "10.0.0.2",
    "9.0.0.1",
    "010.000.000.002",
    "999.1.1.1",
    "١.٢.٣.٤",
]
STORED_IPS = [
    *IPS,
    "",
    "::1",
    "10.0.0.1\n",
    f"{BOM}1.1.1.1",
    "0.0.0.0",
    "255.255.255.255",
]
METHODS = ["GET"] * 5 + ["POST", "get", "GÉT"]
STATUSES = ["200"] * 4 + [
    "500",
    "503",
    "404",
    "403",
    "401",
    "302",
    "5000",
    "50",
    "٥٠٠",
    "600",
]
PATHS = ["/"] * 4 + [
    "/a",
    "/a/12/b/007",
    "/a/٣",
    "/12/34/",
    "/a?x=1&x=2&&y&=z&x=1=2",
    "/?q=#frag?not=this",
    "/b#f?x=1",
    '/"q\\/😀/\N{REPLACEMENT CHARACTER}?é=😀&é=\N{REPLACEMENT CHARACTER}',
    "/t\tb/]/$1",
    "/" + "x" * 9000,
]
EDGE_CASE_URLS = [
    "",
    "?",
    "http://h",
    "https://h?x=/1",
    "HTTP://h/1",
    "12",
    "/1\n",
    "/a\r?\n=\x7f\x00\b",
]
SIZES = [0, 1, 100, 100, 5000, -1, 2**53 + 1, LONG_MAX - 1, LONG_MAX, LONG_MAX]

# Midnight boundaries, including the epoch, and the DST gap in the test session's time zone.
BASE_TIMESTAMPS = [EPOCH] + [
    datetime(2025, 3, day, hour, tzinfo=timezone.utc)
    for day, hour in [
        (8, 17),
        (9, 2),
        (10, 0),
        (16, 0),
        (21, 0),
        (21, 0),
        (22, 0),
        (23, 0),
    ]
]
JITTER_STEPS = [
    0,
    0,
    0,
    1,
    -1,
    59,
    60,
    -60,
    450,
    -450,
    600,
    -600,
    900,
    1800,
    -1800,
    3600,
]


def _random_timestamp(rng: Random, base_time: datetime | None = None) -> datetime:
    jitter = timedelta(
        seconds=rng.choice(JITTER_STEPS), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return (base_time or rng.choice(BASE_TIMESTAMPS)) + jitter


def _random_request(rng: Random, sent_at: datetime) -> dict:
    zone = timezone(timedelta(minutes=rng.choice([0, 540, -210])))
    iso_time = _random_timestamp(rng, sent_at).astimezone(zone).isoformat()
    edge_case_times = [
        "2262-04-11T23:47:16.854775807Z",
        "1677-09-21T00:12:43.145224192Z",
        "1 May",
        iso_time[:19],
    ]
    return {
        "time": rng.choice(
            [iso_time] * 30 + edge_case_times + [iso_time[:19] + ",0000000019Z"]
        ),
        "ip": rng.choice(IPS),
        "method": rng.choice(METHODS),
        "url": "https://site.example" + rng.choice(PATHS),
        "status": rng.choice(STATUSES),
        "byte": str(rng.choice(SIZES * 2 + [LONG_MAX + 1, "007", "١", "+5"])),
    }


def _random_raw_value(rng: Random, sent_at: datetime) -> bytes | None:
    value = line(**_random_request(rng, sent_at))
    relative_url_line = value.replace(b"https://site.example", b"").decode()
    edge_case_values = [
        None,
        b"",
        value[: rng.randrange(110)],
        value[:-1] + b"\r\n",
        value.replace(b" ", "\N{NO-BREAK SPACE}\x1c".encode(), 2),
        value.replace(b"site", b"\xff"),
        f"{BOM} {relative_url_line}\t".encode(),
        json.dumps({"log": value.decode()}).encode(),
        b' {"log": 1, "log": %s}\n' % json.dumps(relative_url_line).encode(),
        b'{"log": %s, "log": null}' % json.dumps(relative_url_line).encode(),
    ]
    return rng.choice([value] * 30 + edge_case_values)


def _random_encoded_value(rng: Random, request: dict) -> bytes | None:
    value = record(**request)
    edge_case_values = [
        None,
        value[: rng.randrange(60)],
        value + b"\x00\xff",
        record(padding=rng.randrange(1, 9), **request),
        value.replace(b"si", b"\xc3("),
        encode_varint(rng.choice([1, 2**40, 2**63 + 1, 2**65]), rng.randrange(2))
        + value,
        bytes(7),
    ]
    return rng.choice([value] * 25 + edge_case_values)


def _generate_offsets(rng: Random):
    """Yield increasing offsets that exceed 32 bits, with small and large gaps."""
    offset = 2**32 - 20
    while True:
        offset += rng.choice([1] * 20 + [2, 70_000])
        yield offset


def _generate_raw_messages(rng: Random) -> list[dict]:
    rows, offsets = [], _generate_offsets(rng)
    for _ in range(1500):
        sent_at = _random_timestamp(rng)
        message_args = (
            _random_raw_value(rng, sent_at),
            rng.choice(RAW_TOPICS),
            rng.randrange(2),
            sent_at,
        )
        rows += [
            make_message(next(offsets), *message_args)
            for _ in range(rng.choice([1] * 30 + [2, 9]))
        ]
    return rows + [make_message(0, line(), "mail", 7)]


def _random_stored_point(rng: Random, offset: int, **overrides) -> dict:
    stored_at = _random_timestamp(rng)
    event_ns = epoch_ns(_random_timestamp(rng, stored_at)) + rng.choice(
        [0, 0, 0, 1, -1]
    )
    defaults = {
        "topic": rng.choice(RAW_TOPICS) + "_avro",
        "msg_partition": rng.randrange(2),
        "measurement": rng.choice(["access-log-data"] * 9 + ["a b,c\\"]),
        "ip": rng.choice(STORED_IPS),
        "timestamp_ns": rng.choice([event_ns] * 60 + [LONG_MIN, LONG_MAX]),
        "method": rng.choice([*METHODS, "*", ""]),
        "url": rng.choice(
            ["http://site.example" + path for path in PATHS] + EDGE_CASE_URLS
        ),
        "status": rng.choice([*STATUSES, "500\n", ""]),
        "byte_count": rng.choice(SIZES),
    }
    return make_point(offset, stored_at, **defaults | overrides)


def _generate_attacks(rng: Random) -> list[dict]:
    """Generate brute-force logins, a path scan and a chain of IPs linked by shared probe URLs."""
    offsets = count()
    start_ns = epoch_ns(BASE_TIMESTAMPS[3])
    rows = []

    def add_point(elapsed_seconds: int, **overrides) -> None:
        event_ns = start_ns + elapsed_seconds * 10**9
        rows.append(
            _random_stored_point(rng, next(offsets), timestamp_ns=event_ns, **overrides)
        )

    for _ in range(300):
        status = rng.choice(["401"] * 7 + ["403", "200", "500"])
        add_point(
            rng.randrange(40) * 120,
            ip="10.6.6.6",
            topic="user_avro",
            url="/in",
            status=status,
        )
    for step in range(40):
        add_point(
            step * 2 - 30,
            ip="10.7.7.7",
            url=f"/walk-{step}" if step else "/",
            status="404",
        )
    for probe_id in range(60):
        for host_id in range(
            probe_id, probe_id + rng.choice([1, 2, 2, 2, 2, 2, 3, 5, 6])
        ):
            status = rng.choice(["403", "404"] * 15 + ["200"])
            add_point(
                probe_id,
                ip=f"10.8.0.{host_id}",
                url=f"/probe-{probe_id}",
                status=status,
            )
    return rows


def _generate_messages_and_points(rng: Random) -> tuple[list[dict], list[dict]]:
    offsets = _generate_offsets(rng)
    points = _generate_attacks(rng) + [
        _random_stored_point(rng, next(offsets)) for _ in range(1500)
    ]
    messages = []
    for index in range(1000):
        sent_at = _random_timestamp(rng)
        topic = rng.choice(RAW_TOPICS) + "_avro"
        partition = rng.randrange(3)
        may_be_stored = index < 300 and partition < 2
        request = {"time": sent_at} if may_be_stored else _random_request(rng, sent_at)
        message_args = (_random_encoded_value(rng, request), topic, partition, sent_at)
        for _ in range(rng.choice([1] * 20 + [3])):
            offset = next(offsets)
            messages += [make_message(offset, *message_args)] * rng.choice(
                [1] * 9 + [0, 2, 5]
            )
            if may_be_stored and rng.random() < 0.8:
                status = rng.choice(["200"] * 5 + ["20"])
                topic_partition = {"topic": topic, "msg_partition": partition}
                points.append(
                    make_point(offset, sent_at, status=status, **topic_partition)
                )
    for row in rng.sample(points, 200):
        later_row = row | {
            "point_time": row["point_time"] + timedelta(hours=rng.choice([1, 24]))
        }
        points += rng.choice(
            [[row], [later_row], [later_row | {"ip": "10.0.0.9", "status": "500"}] * 2]
        )
    return messages, points


def _generate_scrapes(rng: Random) -> list[dict]:
    rows = []
    for topic, partition in [("user", 0), ("user", 1), ("post", 0)]:
        scraped_at, end_offset, committed_offsets = (
            EPOCH - timedelta(hours=5),
            100,
            {"": 0, "writer": 0, "slow": 0},
        )
        for _ in range(400):
            scraped_at += timedelta(
                seconds=rng.choice([10] * 30 + [20, 30, 60] * 6 + [3590, 3600])
            )
            end_offset = rng.choice([end_offset] * 9 + [end_offset + 5] * 30 + [3])
            for group, offset in committed_offsets.items():
                unchanged_offsets = [offset] * (150 if group == "slow" else 12)
                committed_offsets[group] = rng.choice(
                    [*unchanged_offsets, end_offset, end_offset - 10, end_offset + 2]
                )
            samples = [
                ("end_offset", "", end_offset),
                ("end_offset", "writer", 1),
                ("other", "", 1),
            ]
            samples += [
                ("committed_offset", group, offset)
                for group, offset in committed_offsets.items()
            ]
            for metric, group, value in samples:
                row = {
                    "scraped_at": scraped_at
                    + timedelta(microseconds=partition * 250_000),
                    "metric": metric,
                    "topic": topic,
                    "msg_partition": partition,
                    "consumer_group": group,
                    "metric_value": rng.choice([value] * 30 + [None, -1]),
                }
                rows += [row] * rng.choice([1] * 20 + [0, 3])
    return rows


def _requests(rng: Random) -> list[dict]:
    rows = []
    for request_id in range(-5, 400):
        row = {
            "service": rng.choice(RAW_TOPICS),
            "requested_at": _random_timestamp(rng),
            "ip": rng.choice(STORED_IPS),
            "method": rng.choice([*METHODS, "%s", "\\u00E9"]),
            "url": rng.choice(PATHS + EDGE_CASE_URLS),
            "status": rng.choice([200, 500, -1]),
            "byte_count": rng.choice([*SIZES, LONG_MIN]),
        }
        non_null_fields = {
            name: value for name, value in row.items() if rng.random() < 0.98
        }
        rows.append({"request_id": request_id} | non_null_fields)
    return rows


def _generate_network_blocks(rng: Random) -> list[dict]:
    ranges = [(-5, 3), (2**32 - 2, 2**40), (10 << 24, 2**31), (9 << 24, 5)]
    for _ in range(60):
        first = (10 << 24) + rng.choice([0, 8 << 16]) + rng.randrange(-8, 70)
        ranges.append((first, first + rng.choice([0, 1, 1, 15, 16, 300, 70_000, -3])))
    return [
        {
            "block_id": block_id,
            "first_address": first,
            "last_address": last,
            "network_name": rng.choice(["north", "south", None]),
            "country_code": rng.choice(["KR", None]),
        }
        for block_id, (first, last) in zip(
            rng.sample(range(-9, 999), len(ranges)), ranges
        )
    ]


def _generate_labels(rng: Random, points: list[dict]) -> list[dict]:
    review_dates = [
        datetime(2025, 3, day, tzinfo=timezone.utc) for day in (20, 23, 23, 24)
    ]
    labels = [True, False, None]
    return [
        {
            "ip": ip,
            "reviewed_at": rng.choice(review_dates),
            "is_bot": rng.choice(labels),
        }
        for ip in sorted({row["ip"] for row in points}) + ["192.0.2.1"]
        for _ in range(rng.randrange(4))
    ]


def write_edge_case_datasets(output_dir: Path, seed: int) -> None:
    rng = Random(seed)
    messages, points = _generate_messages_and_points(rng)
    datasets = {
        "raw_messages": _generate_raw_messages(rng),
        "encoded_messages": messages,
        "access_points": points,
        "offset_scrapes": _generate_scrapes(rng),
        "request_records": _requests(rng),
        "network_blocks": _generate_network_blocks(rng),
        "address_labels": _generate_labels(rng, points),
    }
    for rows in datasets.values():
        rng.shuffle(rows)
    values = [row["msg_value"] or b"" for row in datasets["raw_messages"]]
    contents = (b"".join(values[count**2 :][:count]) for count in range(12))
    files = [
        {
            "file_path": f"node-{index}/made-up.log",
            "modified_at": EPOCH,
            "file_bytes": content,
        }
        for index, content in enumerate(contents)
    ]
    write_datasets(output_dir, log_files=files, **datasets)
