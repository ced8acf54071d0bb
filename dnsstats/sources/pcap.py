"""Reading classic libpcap capture files, plain or compressed.

This is the per-file helper that runs inside Spark tasks: it walks one
capture from start to end (the format cannot be split) and yields its
records.  Files are read in bounded chunks, so a large capture never has to
fit in memory at once.

Format (libpcap): a 24-byte file header whose magic number gives the byte
order and the time-stamp precision, then records of a 16-byte header
(seconds, micro- or nanoseconds, captured length, original length) and the
captured bytes.  pcapng and anything else is a bad file.
"""

from __future__ import annotations

import bz2
import struct
import zlib
from collections.abc import Iterable, Iterator

# Magic numbers as they appear in the first four bytes of the file:
# byte order and time-stamp precision for each.
MAGIC = {
    b"\xd4\xc3\xb2\xa1": ("<", "little", "us"),
    b"\xa1\xb2\xc3\xd4": (">", "big", "us"),
    b"\x4d\x3c\xb2\xa1": ("<", "little", "ns"),
    b"\xa1\xb2\x3c\x4d": (">", "big", "ns"),
}

# File extensions decompressed before reading, and the codec each names.
CODECS = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "zlib", ".zst": "zstd"}

# Extensions of codecs that use their own block framing; files named so are
# rejected by name, whatever their bytes.
REJECTED_CODECS = (".lz4", ".snappy")

FILE_HEADER = 24
RECORD_HEADER = 16
CHUNK = 1 << 20
# Lengths in headers are unsigned; larger ones count as this, the largest a column holds.
MAX_LENGTH = (1 << 31) - 1
# The part of the header's last field that names the link type; the rest describes checksums.
LINK_TYPE_BITS = 0x03FFFFFF


try:
    from zstandard import ZstdError as _ZstdError
except ImportError:
    class _ZstdError(Exception):
        """Stands in when the zstandard module is absent."""


class BadCapture(Exception):
    """A capture file that cannot be read; ``status`` says why."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status
        self.detail = detail


def codec_for(path: str) -> str | None:
    """The codec a file's extension names; raises for rejected codecs."""
    lower = path.lower()
    for ext in REJECTED_CODECS:
        if lower.endswith(ext):
            raise BadCapture("unsupported_codec", f"codec of '{ext}' files is not supported")
    for ext, codec in CODECS.items():
        if lower.endswith(ext):
            return codec
    return None


class _Stream:
    """``read(n)`` over an iterator of byte chunks; ``cut`` tells whether a
    compressed stream ended before its end marker."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = chunks
        self._buf = bytearray()
        self._pos = 0
        self.cut = False
        self.consumed = 0

    def read(self, n: int) -> bytes:
        while len(self._buf) - self._pos < n:
            chunk = next(self._chunks, None)
            if chunk is None:
                break
            if self._pos:
                del self._buf[: self._pos]
                self._pos = 0
            self._buf += chunk
        end = min(len(self._buf), self._pos + n)
        out = bytes(self._buf[self._pos : end])
        self._pos = end
        self.consumed += len(out)
        return out


def _decompressed(raw: Iterable[bytes], codec: str, state: _Stream) -> Iterator[bytes]:
    """Decompress chunk by chunk; marks ``state.cut`` on a stream cut short."""
    def new():
        if codec == "gzip":
            return zlib.decompressobj(16 + zlib.MAX_WBITS)
        if codec == "bzip2":
            return bz2.BZ2Decompressor()
        if codec == "zstd":
            return _zstd_decompressor()
        return zlib.decompressobj()

    magic = {"gzip": b"\x1f\x8b", "bzip2": b"BZh", "zstd": b"\x28\xb5\x2f\xfd"}.get(codec)
    d = new()
    rest = b""  # bytes after a finished member, too few yet to tell whether another one follows
    try:
        for chunk in raw:
            data, rest = rest + chunk, b""
            while data:
                if d.eof:
                    if magic and len(data) < len(magic) and magic.startswith(data):
                        rest = data
                        break
                    if not magic or not data.startswith(magic):
                        return
                    d = new()
                out = d.decompress(data)
                if out:
                    yield out
                data = d.unused_data if d.eof else b""
    except (zlib.error, OSError, ValueError, EOFError, _ZstdError) as exc:
        raise BadCapture("bad_format", f"invalid {codec} data ({exc})") from None
    if not d.eof:
        state.cut = True


def _zstd_decompressor():
    try:
        import zstandard
    except ImportError:
        raise BadCapture("unsupported_codec", "the zstandard module is not installed") from None
    return zstandard.ZstdDecompressor().decompressobj()


def _chunks_of(data: bytes) -> Iterator[bytes]:
    view = memoryview(data)
    for i in range(0, len(view), CHUNK):
        yield bytes(view[i : i + CHUNK])


def _file_chunks(f) -> Iterator[bytes]:
    while True:
        chunk = f.read(CHUNK)
        if not chunk:
            return
        yield chunk


class CaptureReader:
    """Reads one capture.  After ``header()`` the file's byte order,
    precision, link type and snap length are known; ``records()`` yields
    ``(ts_micros, orig_len, frame)`` and afterwards ``status`` is ``'ok'`` or
    ``'truncated'`` and ``records_read`` the number of complete records.
    """

    def __init__(self, path: str, raw_chunks: Iterable[bytes], decompress: bool = True):
        self.path = path
        codec = codec_for(path) if decompress else None
        self._stream = _Stream(iter(()))
        if codec is None:
            self._stream._chunks = iter(raw_chunks)
        else:
            self._stream._chunks = _decompressed(raw_chunks, codec, self._stream)
        self.byte_order = None
        self.precision = None
        self.link_type = None
        self.snaplen = None
        self.status = None
        self.records_read = 0

    @classmethod
    def from_bytes(cls, path: str, content, decompress: bool = True) -> CaptureReader:
        """A reader over bytes in memory (``bytes`` or any buffer, such as
        an Arrow buffer), read in chunks without copying it whole."""
        return cls(path, _chunks_of(content), decompress)

    @classmethod
    def from_file(cls, path: str, f, decompress: bool = True) -> CaptureReader:
        return cls(path, _file_chunks(f), decompress)

    @property
    def bytes_read(self) -> int:
        """Decompressed bytes consumed so far."""
        return self._stream.consumed

    def header(self) -> None:
        head = self._stream.read(FILE_HEADER)
        if len(head) < FILE_HEADER or head[:4] not in MAGIC:
            raise BadCapture("bad_format", "not a classic pcap file header")
        endian, self.byte_order, self.precision = MAGIC[head[:4]]
        self._endian = endian
        _, _, _, _, snaplen, network = struct.unpack(endian + "HHiIII", head[4:])
        self.snaplen = min(snaplen, MAX_LENGTH)
        self.link_type = network & LINK_TYPE_BITS

    def records(self) -> Iterator[tuple[int, int, bytes]]:
        if self.link_type is None:
            self.header()
        unpack = struct.Struct(self._endian + "IIII").unpack
        read = self._stream.read
        nanos = self.precision == "ns"
        status = "ok"
        while True:
            rh = read(RECORD_HEADER)
            if not rh:
                break
            if len(rh) < RECORD_HEADER:
                status = "truncated"
                break
            sec, frac, incl, orig = unpack(rh)
            frame = read(incl)
            if len(frame) < incl:
                status = "truncated"
                break
            self.records_read += 1
            micros = sec * 1_000_000 + (frac // 1000 if nanos else frac)
            yield micros, min(orig, MAX_LENGTH), frame
        if self._stream.cut:
            status = "truncated"
        self.status = status
