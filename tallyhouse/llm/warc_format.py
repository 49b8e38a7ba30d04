"""WARC 1.1 record serialization and ``.warc.zst`` framing.

A file starts with a skippable frame containing a Zstandard dictionary. Each record follows in its
own frame, compressed with that dictionary, which allows random access by offset. Other skippable
frames may appear between or after records and are ignored.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# Zstandard magic numbers, including the one that WARC reserves for the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER = struct.Struct("<II")
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 2**14


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest conventionally used in WARC, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def parse_record(content: bytes) -> Record:
    """Parse a single WARC record and validate its block size against ``Content-Length``."""
    header, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    length = int(fields.get("content-length", 0))
    if not version.startswith("WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError("A frame does not hold exactly one WARC record")
    return Record(fields, body[:length])


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a skippable frame, which Zstandard decoders ignore."""
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def read_archive(archive: memoryview) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed_length, record)`` for each record in an archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if offset + _SKIPPABLE_HEADER.size > len(archive):
            raise ValueError("The file ends within a frame")
        magic, size = _SKIPPABLE_HEADER.unpack_from(archive, offset)
        if magic in SKIPPABLE_MAGICS:
            end = offset + _SKIPPABLE_HEADER.size + size
            if end > len(archive):
                raise ValueError("The file ends within a frame")
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(bytes(archive[end - size : end]))
        else:
            content, end = _read_frame(archive, offset, decompressor)
            yield offset, end - offset, parse_record(content)
        offset = end


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == FRAME_MAGIC:
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame(
    archive: memoryview, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    stream, chunks = decompressor.decompressobj(), []
    while not stream.eof:
        compressed = archive[offset : offset + _READ_CHUNK_BYTES]
        if not compressed:
            raise ValueError("The file ends within a frame")
        chunks.append(stream.decompress(compressed))
        offset += len(compressed)
    return b"".join(chunks), offset - len(stream.unused_data)
