"""Serialize and parse Zstandard-compressed WARC files, following ISO 28500 and the IIPC Zstandard specification.

A file may start with a skippable frame containing an optionally compressed dictionary. Each record is then stored in
its own frame, so a reader can seek to any record's offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

DICTIONARY_BYTES = 32 * 2**10
MAX_RECORD_BYTES = 2**30

_FRAME_MAGIC = zstandard.FRAME_HEADER
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_FRAME_MAGICS = {
    struct.pack("<I", magic) for magic in range(0x184D2A50, 0x184D2A60)
}
_RUN_LENGTH_BLOCK = 1
_MAX_DICTIONARY_BYTES = 2**30

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_FIELD_PATTERN = re.compile(r"([!#$%&'*+\-.^_`|~0-9A-Za-z]+):[ \t]*(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when a frame or record is invalid."""


@dataclass(frozen=True)
class Record:
    """A validated record with lowercase field names. Revisits have no payload, but may report the original's size."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_sha256: str | None


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the header of a WARC record or HTTP message, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_header(_VERSIONS[-1], {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def open_archive(
    stream: BinaryIO, samples: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Train and write a compression dictionary if there are enough samples, and return the compressor for records."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8, f=16, steps=1, level=level
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(level, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        _DICTIONARY_FRAME_MAGIC
        + struct.pack("<I", len(compressed_dict))
        + compressed_dict
    )
    return zstandard.ZstdCompressor(level, dict_data=dictionary, write_checksum=True)


def read_archive(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield ``(frame offset, record or error)`` pairs, keeping one frame in memory at a time.

    Frame boundaries are found without decompressing, so reading continues past a record that is corrupt or
    decompresses to more than ``max_record_bytes``. Only a framing error stops the read early.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            if magic == _FRAME_MAGIC:
                frame = _read_frame(stream)
                yield offset, _decode_frame(frame, decompressor, max_record_bytes)
                offset += len(frame)
            elif magic in _SKIPPABLE_FRAME_MAGICS:
                content = _read_exact(
                    stream, *struct.unpack("<I", _read_exact(stream, 4))
                )
                if magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _load_dictionary_decompressor(content, offset)
                offset += 8 + len(content)
            else:
                raise WarcError("not a Zstandard frame")
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(str(error))


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one record, validating its mandatory fields, content length and digests."""
    version, fields, body = _parse_header(content)
    if version not in _VERSIONS:
        raise WarcError("not a WARC 1.0 or 1.1 record")
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"missing field {missing[0]}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("invalid warc-date")
    if not body.endswith(_BLANK_LINE) or _parse_content_length(fields) != len(
        body
    ) - len(_BLANK_LINE):
        raise WarcError("content-length doesn't match the block")

    block = payload = body[: -len(_BLANK_LINE)]
    _check_digest(fields, "warc-block-digest", block)
    http_headers = {}
    if block and fields.get("content-type", "").lower().startswith("application/http"):
        _, http_headers, payload = _parse_header(block, strict=False)
    if fields["warc-type"] == "revisit":
        if "warc-profile" not in fields:
            raise WarcError("missing field warc-profile")
        algorithm, digest = _parse_digest(fields, "warc-payload-digest")
        return Record(
            fields,
            None,
            _parse_content_length(http_headers),
            digest if algorithm == "sha256" else None,
        )
    sha256 = hashlib.sha256(payload).hexdigest()
    if "warc-truncated" not in fields and _parse_digest(
        fields, "warc-payload-digest"
    ) != ("sha256", sha256):
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, len(payload), sha256)


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    if size > _MAX_DICTIONARY_BYTES or len(data := stream.read(size)) < size:
        raise WarcError("the file ends inside a frame")
    return data


def _read_frame(stream: BinaryIO) -> bytes:
    """Read a full frame (header, blocks and optional checksum) whose magic number has already been consumed."""
    frame = bytearray(_FRAME_MAGIC + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    checksum_bytes = 4 * zstandard.get_frame_parameters(frame).has_checksum
    is_last_block = False
    while not is_last_block:
        frame += (block_header := _read_exact(stream, 3))
        bits = int.from_bytes(block_header, "little")
        is_last_block = bits & 1
        block_type = bits >> 1 & 3
        block_size = bits >> 3
        frame += _read_exact(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
    return bytes(frame + _read_exact(stream, checksum_bytes))


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _load_dictionary_decompressor(
    content: bytes, offset: int
) -> zstandard.ZstdDecompressor:
    if offset:
        raise WarcError("a dictionary that doesn't lead the file")
    if content.startswith(_FRAME_MAGIC):
        content = _decompress_frame(
            content, zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record | WarcError:
    try:
        return parse_record(_decompress_frame(frame, decompressor, max_bytes))
    except (WarcError, zstandard.ZstdError) as error:
        return WarcError(str(error))


def _parse_header(
    content: bytes, strict: bool = True
) -> tuple[str, dict[str, str], bytes]:
    """Split ``content`` into its start line, header fields and body.

    Use ``strict=False`` for HTTP headers, since a malformed server response doesn't make the archive invalid.
    """
    header, blank_line, body = content.partition(_BLANK_LINE)
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if strict and not (blank_line and all(matches)):
        raise WarcError("malformed header")
    return (
        start_line,
        {match[1].lower(): match[2].rstrip(" \t") for match in matches if match},
        body,
    )


def _parse_content_length(fields: Mapping[str, str]) -> int | None:
    raw_length = fields.get("content-length", "")
    return int(raw_length) if _LENGTH_PATTERN.fullmatch(raw_length) else None


def _parse_digest(
    fields: Mapping[str, str], name: str
) -> tuple[str | None, str | None]:
    """Parse a hex or Base32 digest field into ``(algorithm, hex digest)``. Both are None for unknown algorithms."""
    algorithm, _, value = fields.get(name, "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None, None
    try:
        is_hex = (
            len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value
        )
        digest = (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
        )
    except ValueError:
        raise WarcError(f"invalid {name}") from None
    return algorithm, digest.hex()


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, digest = _parse_digest(fields, name)
    if algorithm and hashlib.new(algorithm, content).hexdigest() != digest:
        raise WarcError(f"{name} doesn't match")
