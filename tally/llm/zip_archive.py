"""ZIP archives of stored members, read by ranges.

A reader first takes the directory at the end of the file, then only those ranges of
members that it needs. Members are stored without compression, so a range of a member
is a range of the file. Archives and members may exceed four gigabytes (ZIP64).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import pyarrow as pa

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
#: A field with all bits set is given in the ZIP64 extra field instead.
_ELSEWHERE = 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    name: str
    size: int
    header: int


class ZipArchive:
    """The stored members of an archive and their bytes."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        tail = source.read_at(min(size, 22 + 0xFFFF), max(0, size - 22 - 0xFFFF))
        at = tail.rfind(_END)
        if at < 0:
            raise ValueError("not a ZIP archive")
        count, length, begin = struct.unpack("<HII", tail[at + 10 : at + 20])
        if count == 0xFFFF or _ELSEWHERE in (length, begin):
            locator = source.read_at(20, size - len(tail) + at - 20)
            if locator[:4] != _LOCATOR64:
                raise ValueError("the ZIP64 directory can't be found")
            end = source.read_at(56, struct.unpack("<Q", locator[8:16])[0])
            if end[:4] != _END64:
                raise ValueError("the ZIP64 directory can't be found")
            length, begin = struct.unpack("<QQ", end[40:56])
        self.members = {m.name: m for m in self._entries(source.read_at(length, begin))}

    @staticmethod
    def _entries(directory: bytes):
        at = 0
        while directory[at : at + 4] == _ENTRY:
            method, packed, size, name, extra, comment, header = struct.unpack(
                "<10xH8xIIHHH8xI", directory[at : at + 46]
            )
            fields = directory[at + 46 + name : at + 46 + name + extra]
            while len(fields) >= 4:
                kind, length = struct.unpack("<HH", fields[:4])
                if kind == 1:
                    # Only the values that didn't fit are present, in this order.
                    values = iter(struct.unpack(f"<{length // 8}Q", fields[4 : 4 + length // 8 * 8]))
                    size, packed, header = (next(values) if v == _ELSEWHERE else v for v in (size, packed, header))
                fields = fields[4 + length :]
            if method == 0:
                yield Member(directory[at + 46 : at + 46 + name].decode(), size, header)
            at += 46 + name + extra + comment

    def begin(self, name: str) -> int:
        """Where a member's bytes begin in the file."""
        header = self.members[name].header
        local = self.source.read_at(30, header)
        if local[:4] != _LOCAL:
            raise ValueError(f"{name} has no header")
        return header + 30 + sum(struct.unpack("<HH", local[26:30]))

    def read(self, name: str) -> bytes:
        return self.source.read_at(self.members[name].size, self.begin(name))
