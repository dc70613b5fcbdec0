"""Compact binary encoding for rows that contain large integer arrays."""

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<QB"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, so small values take only a few bits."""
    values = np.ascontiguousarray(values, "<u8").ravel()
    byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T[:byte_width])
    frames = (pa.compress(plane, "zstd", asbytes=True) for plane in planes)
    return b"".join([struct.pack(_HEADER_FORMAT, len(values), byte_width), *frames])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into a flat array of unsigned 64-bit integers."""
    length, byte_width = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], length * byte_width, "zstd"
    )
    value_bytes = np.zeros((length, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(byte_width, length)
    ):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()


def pack_ascending(values: np.ndarray) -> bytes:
    """Delta-encode and pack unsigned integers. Most effective for mostly ascending values."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_ascending`."""
    return np.cumsum(unpack(packed))
