"""Gzip decompression that can be checkpointed and resumed in another process.

Python's ``zlib`` module cannot stop at block boundaries, so the C library is called directly.
"""

import ctypes
import struct
import zlib
from collections.abc import Iterator
from ctypes import c_char_p, c_int, c_uint, c_ulong, c_void_p
from ctypes.util import find_library
from functools import cache
from typing import NamedTuple

import pyarrow as pa

_CHUNK = 1 << 20
_WINDOW = 1 << zlib.MAX_WBITS
_TRAILER = struct.Struct("<II")
_WITH_HEADER = 16 + zlib.MAX_WBITS
_BLOCKS_ONLY = -zlib.MAX_WBITS
_OK, _STREAM_END, _NO_PROGRESS = 0, 1, -5
_UNUSED_BITS = 63
_LAST_BLOCK = 64
_BLOCK_ENDED = 128


class BlockCheckpoint(NamedTuple):
    """Decompressor state at a DEFLATE block boundary; defaults to the start of the file.

    Attributes:
        bit: Bit offset of the next block in the file.
        window: Sliding window of recent output, which later blocks may back-reference.
        checksum: Running CRC-32 of the current gzip member's decompressed data.
        length: Number of bytes decompressed from the current member so far.
    """

    bit: int = 0
    window: bytes = b""
    checksum: int = 0
    length: int = 0


class _ZStream(ctypes.Structure):
    """The ``z_stream`` struct from ``zlib.h``."""

    _fields_ = (
        *[("next_in", c_char_p), ("avail_in", c_uint), ("total_in", c_ulong)],
        *[("next_out", c_void_p), ("avail_out", c_uint), ("total_out", c_ulong)],
        *[(name, c_void_p) for name in ("msg", "state", "zalloc", "zfree", "opaque")],
        *[("data_type", c_int), ("adler", c_ulong), ("reserved", c_ulong)],
    )


@cache
def system_zlib() -> ctypes.CDLL:
    """Load the zlib C library, raising ``OSError`` if it is not installed."""
    return ctypes.CDLL(find_library("z") or "libz.so.1")


def inflate(
    file: pa.NativeFile, start: BlockCheckpoint
) -> Iterator[tuple[bytes, BlockCheckpoint | None]]:
    """Yield decompressed chunks from ``start``, with a checkpoint when one ends between blocks.

    A corrupt or truncated file raises ``OSError`` no later than the end of the affected member.
    """
    libz = system_zlib()
    stream = _ZStream()
    output_buffer = ctypes.create_string_buffer(_CHUNK)
    stream_ptr = ctypes.byref(stream)
    bit_offset, window, checksum, length = start
    wbits = _BLOCKS_ONLY if bit_offset else _WITH_HEADER
    version = zlib.ZLIB_VERSION.encode()
    _check_zlib_status(
        libz.inflateInit2_(stream_ptr, wbits, version, ctypes.sizeof(stream))
    )
    try:
        file.seek(bit_offset // 8)
        if used_bits := bit_offset % 8:
            _check_zlib_status(
                libz.inflatePrime(
                    stream_ptr, 8 - used_bits, file.read(1)[0] >> used_bits
                )
            )
        if window:
            _check_zlib_status(
                libz.inflateSetDictionary(stream_ptr, window, len(window))
            )
        chunk = b""
        while True:
            if not stream.avail_in:
                if not (compressed := file.read(_CHUNK)):
                    raise OSError("Damaged gzip file: it ends too early")
                stream.next_in, stream.avail_in = compressed, len(compressed)
            stream.next_out, stream.avail_out = ctypes.addressof(output_buffer), len(
                output_buffer
            )
            status = _check_zlib_status(libz.inflate(stream_ptr, zlib.Z_BLOCK))
            decompressed = ctypes.string_at(
                output_buffer, len(output_buffer) - stream.avail_out
            )
            chunk, window = chunk + decompressed, (window + decompressed)[-_WINDOW:]
            checksum, length = zlib.crc32(decompressed, checksum), length + len(
                decompressed
            )
            checkpoint = None
            if status == _STREAM_END:
                remaining = compressed[len(compressed) - stream.avail_in :]
                if len(remaining) <= _TRAILER.size:
                    remaining += file.read(_TRAILER.size + 1)
                if not remaining.startswith(_TRAILER.pack(checksum, length % 2**32)):
                    raise OSError("Damaged gzip file: wrong checksum or length")
                if not (compressed := remaining[_TRAILER.size :]):
                    yield chunk, None
                    return
                stream.next_in, stream.avail_in = compressed, len(compressed)
                wbits, window, checksum, length = _WITH_HEADER, b"", 0, 0
                _check_zlib_status(libz.inflateReset2(stream_ptr, wbits))
            elif stream.data_type & (_BLOCK_ENDED | _LAST_BLOCK) == _BLOCK_ENDED:
                bit_offset = 8 * (file.tell() - stream.avail_in) - (
                    stream.data_type & _UNUSED_BITS
                )
                checkpoint = BlockCheckpoint(bit_offset, window, checksum, length)
                if wbits == _WITH_HEADER:
                    wbits = _BLOCKS_ONLY
                    _check_zlib_status(libz.inflateReset2(stream_ptr, wbits))
            if checkpoint or len(chunk) >= _CHUNK:
                yield chunk, checkpoint
                chunk = b""
    finally:
        libz.inflateEnd(stream_ptr)


def _check_zlib_status(status: int) -> int:
    if status not in (_OK, _STREAM_END, _NO_PROGRESS):
        raise OSError(f"Damaged gzip file: zlib error {status}")
    return status
