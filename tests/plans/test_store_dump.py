"""Test dump import on synthetic dumps, many of whose entries are deliberately malformed."""

from collections import Counter
from functools import partial
from itertools import product

import pytest

from logweir.plans.ingest import store_dump
from logweir.plans.ingest.store_dump import DumpImport, parse_entries, read_entries
from logweir.sources.log_files import read_numbered_lines
from tests.compare import tuples
from tests.rows import write_files


def entries(timestamp_ns: int, url: str) -> str:
    strings = {
        "ip": "10.0.0.1",
        "method": "GET",
        "url": url,
        "http_version": "1.1",
        "status": "",
    }
    fields = {key: f'"{text}"' for key, text in strings.items()} | {
        "timestamp": "-1i",
        "byte": "5i",
    }
    return "".join(f"m {key}={value} {timestamp_ns}\n" for key, value in fields.items())


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_only_irregular_entries_fall_back_to_full_parser(
    spark, tmp_path, work_dir, monkeypatch, whole_file_bytes
):
    parsed_line_numbers = []

    def parse_entries_spy(df):
        parsed_line_numbers.extend(tuples(df.select("line_number")))
        return parse_entries(df)

    read_lines = partial(read_numbered_lines, whole_file_bytes=whole_file_bytes)
    monkeypatch.setattr(store_dump, "read_numbered_lines", read_lines)
    monkeypatch.setattr(store_dump, "parse_entries", parse_entries_spy)
    urls = [f"/é?page={n} a" for n in range(100)] + [
        "a\nm byte=5i 0\nm byte=6i 1000\nb"
    ]
    text = "".join(entries(n * 1000, url) for n, url in enumerate(urls)) + "no entry\n"

    job = DumpImport(spark, work_dir)
    points_df = job.load(write_files(tmp_path / "dump", {"part": text.encode()}))
    assert tuples(points_df.orderBy("point_time").select("url")) == [
        (url,) for url in urls
    ]
    assert tuples(job.bad_entries.read()) == [("part", 711, b"no entry", "unreadable")]
    assert sorted(parsed_line_numbers) == [(703,), (711,)]


def test_fast_path_matches_full_parser_on_every_line(spark, tmp_path):
    numbers = [b"0", b"-1", b"-1000", b"1999", b"8" + b"9" * 18, b"-8" + b"9" * 18]
    edge_numbers = [
        b"",
        b"-0",
        b"+1",
        b"07",
        b"1\r",
        b" 1",
        b"%d" % -(2**63),
        b"%d" % 2**63,
    ]
    strings = [b'""', b'"a b=1i, 2"', '"é\r\0"'.encode(), b'"a\\"b\\\\"']
    edge_strings = [b"", b'a"', b'"a"b"', b'"a\\b"', b'"\xff"', b"1"]
    names = [b"m", 'é"'.encode()]
    edge_names = [b"", b"a b", b"a\\ b", b"a,b", b"a=b", b"\xc3"]
    values = (
        [number + b"i" for number in numbers + edge_numbers] + strings + edge_strings
    )
    cases = product(
        names + edge_names, [b"byte", b"url", b"other"], values, numbers + edge_numbers
    )
    dump_dir = write_files(
        tmp_path, {"part": b"".join(b"%s %s=%s %s\n" % parts for parts in cases)}
    )

    columns = ["measurement", "unix_micros(point_time)", "field", "value"]
    fast_path_df, fallback_df = read_entries(spark, dump_dir)
    fast_path_rows = [(*row, None) for row in tuples(fast_path_df.selectExpr(*columns))]
    assert len(fast_path_rows) == len(names) * len(numbers + strings) * len(numbers)
    fallback_rows = tuples(parse_entries(fallback_df).selectExpr(*columns, "reason"))
    lines_df = read_numbered_lines(spark, dump_dir).withColumnRenamed(
        "line_bytes", "entry"
    )
    expected = tuples(parse_entries(lines_df).selectExpr(*columns, "reason"))
    assert Counter(fast_path_rows + fallback_rows) == Counter(expected)
