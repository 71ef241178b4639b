"""A plain, slow protobuf wire reader used only to check the Spark decoder."""

from __future__ import annotations

import struct


class Malformed(Exception):
    pass


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = value = 0
    while True:
        if i >= len(buf):
            raise Malformed("varint past end")
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        if not b & 0x80:
            return value, i
        shift += 7
        if shift >= 70:
            raise Malformed("varint too long")


def read_fields(buf: bytes) -> dict[int, object]:
    """Field number -> last value (varint as int, fixed32 as raw bytes, length-delimited as bytes)."""
    out: dict[int, object] = {}
    i = 0
    while i < len(buf):
        key, i = _varint(buf, i)
        number, wire = key >> 3, key & 7
        if number == 0:
            raise Malformed("field 0")
        if wire == 0:
            value, i = _varint(buf, i)
        elif wire == 1:
            if i + 8 > len(buf):
                raise Malformed("fixed64 past end")
            value, i = buf[i:i + 8], i + 8
        elif wire == 2:
            n, i = _varint(buf, i)
            if i + n > len(buf):
                raise Malformed("length past end")
            value, i = buf[i:i + n], i + n
        elif wire == 5:
            if i + 4 > len(buf):
                raise Malformed("fixed32 past end")
            value, i = buf[i:i + 4], i + 4
        else:
            raise Malformed(f"wire type {wire}")
        out[number] = (number, wire, value)
    return out


def as_int64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def as_float32(raw: bytes) -> float:
    return struct.unpack("<f", raw)[0]
