"""Test log file reading on synthetic files, most of which are deliberately malformed."""

import pytest

from logweir.session import temporary_settings
from logweir.sources.log_files import read_numbered_lines
from tests.compare import tuples
from tests.rows import write_files

FILES = {
    "empty.log": b"",
    "blank lines.log": b"\n\na\n\n",
    "a=1/cut+off%20é.log": b"first\nsecond",
    "a=1/b/line ends.log": b"a\r\nb\rc\n\xff\xfe\x00\n",
    "wide.log": "é\r\n\0\u2028\x85\n\U0001f600\ufffd".encode(),
    "marked.log": b"\xef\xbb\xbffirst\nsecond",
    "long.log": b"".join(b"%d %s\n" % (n, b"x" * (n * 7 % 90)) for n in range(400)),
}


def numbered_lines(files: dict[str, bytes]) -> list[tuple]:
    return sorted(
        (path, line_number, line)
        for path, content in files.items()
        if content
        for line_number, line in enumerate(
            content.removesuffix(b"\n").split(b"\n"), start=1
        )
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 100, 0])
def test_line_numbers_match_for_whole_file_and_block_reads(
    spark, tmp_path, whole_file_bytes
):
    root = write_files(tmp_path, FILES | {"other.txt": b"not wanted\n"})
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines = tuples(read_numbered_lines(spark, root, "*.log", whole_file_bytes))
    assert sorted(lines) == numbered_lines(FILES)
