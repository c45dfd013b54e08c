"""Finding the stored members of a ZIP package, to be read in place.

Only the directory at the package's end is read, never the members. Packages
beyond 4 GB or 65,535 members keep their true numbers in the ZIP64 records,
which are followed wherever the plain fields are full.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

END, LONG_LOCATOR, LONG_END = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06"
END_SIZE, LOCATOR_SIZE, LONG_END_SIZE, ENTRY_SIZE, LOCAL_SIZE = 22, 20, 56, 46, 30
LONGEST_COMMENT = 65_535
FULL = 0xFFFFFFFF  # a field with this value has its true one in a ZIP64 record
LONG_NUMBERS = 1  # id of the extra field that holds an entry's ZIP64 numbers


class Member(NamedTuple):
    """Where a stored member's bytes lie in its package."""

    offset: int
    size: int


def read_range(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the file ends before byte {offset + size}")
    return data


def _directory(file: BinaryIO, file_size: int) -> tuple[int, int]:
    """Offset and size of the central directory."""
    tail_size = min(file_size, END_SIZE + LONGEST_COMMENT)
    tail = read_range(file, file_size - tail_size, tail_size)
    at = tail.rfind(END)
    # The comment may hold the signature too; only the true record's comment ends with the file.
    while at >= 0 and (len(tail) - at < END_SIZE
                       or struct.unpack_from("<H", tail, at + 20)[0] != len(tail) - at - END_SIZE):
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP package: it has no end record")
    entries, size, offset = struct.unpack_from("<HII", tail, at + 10)
    if entries == 0xFFFF or FULL in (size, offset):
        locator = read_range(file, file_size - tail_size + at - LOCATOR_SIZE, LOCATOR_SIZE)
        if locator[:4] != LONG_LOCATOR:
            return offset, size
        record = read_range(file, struct.unpack_from("<Q", locator, 8)[0], LONG_END_SIZE)
        if record[:4] != LONG_END:
            raise ValueError("damaged ZIP package: its ZIP64 end record is missing")
        size, offset = struct.unpack_from("<QQ", record, 40)
    return offset, size


def _long_numbers(extra: bytes, numbers: list[int]) -> list[int]:
    """``numbers`` with each full field replaced by its value in the entry's ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == LONG_NUMBERS:
            true = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(true) if n == FULL else n for n in numbers]
        at += 4 + size
    return numbers


def stored_members(file: BinaryIO, file_size: int) -> dict[str, Member]:
    """The members of a package that are stored without compression, by name."""
    offset, size = _directory(file, file_size)
    directory = read_range(file, offset, size)
    members, at = {}, 0
    while at < size:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name_end = at + ENTRY_SIZE + name_size
        plain, packed, header = _long_numbers(directory[name_end:name_end + extra_size],
                                              [plain, packed, header])
        if method == 0:
            # The local header's extra field may have another length than the directory's.
            local = read_range(file, header, LOCAL_SIZE)
            start = header + LOCAL_SIZE + sum(struct.unpack_from("<HH", local, 26))
            members[directory[at + ENTRY_SIZE:name_end].decode()] = Member(start, plain)
        at = name_end + extra_size + comment_size
    return members
