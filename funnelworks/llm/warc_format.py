"""WARC 1.1 records in Zstandard archives: an optional dictionary frame, then one frame per record."""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers of the Zstandard format (RFC 8878), and of the skippable frame that holds a WARC dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_HEADER_TERMINATOR = b"\r\n\r\n"


class InvalidWarcError(ValueError):
    """A frame or record is malformed."""


@dataclass(frozen=True)
class WarcRecord:
    """A validated WARC record. Header names are lowercase; ``http_headers`` is empty unless the block is HTTP."""

    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional format for WARC tools."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed


def read_records(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, WarcRecord | InvalidWarcError]]:
    """Yield (frame offset, record or error) for each record in an archive.

    Only one record is in memory at a time. Reading continues past a corrupt record, because frame
    boundaries depend only on block sizes. Corrupt block sizes or a corrupt dictionary stop the read.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _read_frames(stream, max_record_bytes):
            if magic == _FRAME_MAGIC:
                try:
                    yield offset, parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except InvalidWarcError as error:
                    yield offset, error
            elif magic == _DICTIONARY_MAGIC:
                decompressor = _load_dictionary(frame[8:], max_record_bytes)
            offset += len(frame)
    except InvalidWarcError as error:
        yield offset, error


def parse_record(content: bytes) -> WarcRecord:
    """Parse the single record in a decompressed frame, validating its headers, length and payload digest."""
    head, separator, rest = content.partition(_HEADER_TERMINATOR)
    version, *lines = head.split(b"\r\n")
    if not separator or version not in _VERSIONS:
        raise InvalidWarcError("no WARC 1.0 or 1.1 header")
    if not all(b":" in line or line[:1] in b" \t" for line in lines):
        raise InvalidWarcError("a header line has no name")
    headers = _parse_headers(lines)
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise InvalidWarcError(f"missing header {missing[0]}")
    block = rest.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise InvalidWarcError("the block does not have the stated length")
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(_HEADER_TERMINATOR)
        http_headers = _parse_headers(http_head.split(b"\r\n")[1:])
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    has_full_payload = (
        headers["warc-type"] != "revisit" and "warc-truncated" not in headers
    )
    if (
        has_full_payload
        and algorithm.lower() == "sha1"
        and expected_digest.upper() != payload_digest(block)
    ):
        raise InvalidWarcError("the payload does not have the stated digest")
    return WarcRecord(headers, http_headers, block)


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    headers, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text[:1] in " \t":
            headers[name] = f"{headers[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield the magic number and raw bytes of each frame."""
    frame = bytearray()

    def read_exact(size: int) -> bytes:
        if len(frame) + size > max_bytes:
            raise InvalidWarcError(f"a frame is larger than {max_bytes} bytes")
        chunk = stream.read(size)
        if len(chunk) < size:
            raise InvalidWarcError("the archive ends inside a frame")
        frame.extend(chunk)
        return chunk

    while first_byte := stream.read(1):
        frame[:] = first_byte
        magic = int.from_bytes(first_byte + read_exact(3), "little")
        if magic in _SKIPPABLE_MAGICS:
            read_exact(int.from_bytes(read_exact(4), "little"))
        elif magic == _FRAME_MAGIC:
            has_checksum = read_exact(1)[0] & 4
            read_exact(zstandard.frame_header_size(bytes(frame)) - len(frame))
            is_last = False
            while not is_last:
                block_header = int.from_bytes(read_exact(3), "little")
                is_last, block_type, size = (
                    block_header & 1,
                    block_header >> 1 & 3,
                    block_header >> 3,
                )
                read_exact(1 if block_type == _RUN_LENGTH_BLOCK else size)
            read_exact(4 if has_checksum else 0)
        else:
            raise InvalidWarcError("no Zstandard frame begins here")
        yield magic, bytes(frame)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise InvalidWarcError(f"a frame holds more than {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise InvalidWarcError(f"a frame cannot be decoded: {error}") from error


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary stored either uncompressed or as a Zstandard frame."""
    if int.from_bytes(content[:4], "little") == _FRAME_MAGIC:
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    try:
        return zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(content)
        )
    except zstandard.ZstdError as error:
        raise InvalidWarcError(f"the dictionary cannot be loaded: {error}") from error
