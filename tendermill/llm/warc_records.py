"""Encode and decode WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16


class Record(NamedTuple):
    offset: int
    length: int
    headers: dict[str, str]
    """Header values keyed by lowercase name."""
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress a record, omitting headers whose value is ``None``."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def _parse_record(offset: int, length: int, content: bytes) -> Record:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *fields = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (field.partition(":") for field in fields)
    }
    content_length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/")
        and content_length.isdigit()
        and body[int(content_length) :] == _BLANK_LINE
    ):
        raise ValueError(f"no single, whole WARC record at offset {offset}")
    return Record(offset, length, headers, body[: int(content_length)])


def decode_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records, one in memory at a time. Corrupt input raises ``ValueError`` or ``zlib.error``."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield _parse_record(offset, length, b"".join(chunks))
        offset += length
