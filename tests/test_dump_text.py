"""Byte offsets of text files, against a plain reading of the same bytes. All texts are made up."""

import os
import re

from surfrank.sources.dump_text import read_dump_text


def lines_of(data: bytes) -> list[tuple[int, str]]:
    found = [(m.start(), m.group(1).decode()) for m in re.finditer(rb"([^\r\n]*)(?:\r\n|\r|\n|\Z)", data)]
    return found[:-1] if found[-1] == (len(data), "") else found


FILES = {
    "plain.txt": b"one\ntwo\n\nfour\n",
    "returns.txt": b"a\rb\r\nc\n\rd\r\r\n\n\r",
    "open end.txt": "ß€𝄞\r\nlast".encode(),
    "a+b%20c.txt": b"x\r",
    "marked.txt": b"\xef\xbb\xbffirst\nsecond\r\nthird",
    "marked_end.txt": b"\xef\xbb\xbf\n\n",
    "separators.txt": "a\x0bb\x0cc\x85d e\n\x00\n".encode(),
    "empty.txt": b"",
}


def write_files(root: str) -> list[tuple[str, int, str]]:
    os.makedirs(root)
    for name, data in FILES.items():
        with open(f"{root}/{name}", "wb") as file:
            file.write(data)
    return sorted((name, at, line) for name, data in FILES.items() for at, line in lines_of(data))


def test_every_line_end_and_file_name(spark, scratch_dir):
    want = write_files(f"{scratch_dir}/dump")
    found = read_dump_text(spark, f"{scratch_dir}/dump")
    assert found.columns == ["shard", "byte_offset", "line"]
    assert sorted(map(tuple, found.collect())) == want


def test_offsets_do_not_depend_on_how_files_are_split(spark, scratch_dir):
    ends = [b"\n", b"\r\n", b"\r", b"\n\n"]
    data = b"".join("é€".encode() * (i % 23) + str(i).encode() + ends[i * i % 4] for i in range(3000))
    os.makedirs(f"{scratch_dir}/dump/shard=part one")
    with open(f"{scratch_dir}/dump/shard=part one/x", "wb") as file:
        file.write(data)
    want = [("part one", at, line) for at, line in lines_of(data)]
    sizes = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("997", "20011"):
            for name in sizes:
                spark.conf.set(name, size)
            found = read_dump_text(spark, f"{scratch_dir}/dump")
            assert sorted(map(tuple, found.collect())) == want
    finally:
        for name, size in sizes.items():
            spark.conf.set(name, size)
