"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member.

Headers, lengths, digests and record ids are all derived from the content, so serialization is
deterministic.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_TARGET = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"
_DIGEST_LABEL = "sha256:"


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = _serialize_headers(
        {"software": "catalogsift", "format": "WARC File Format 1.1"}
    )
    return _serialize_record("warcinfo", _record_id(file_name, 0), date, headers, block)


def build_page_record(
    page: Mapping[str, Any],
    copy_index: int,
    original: Mapping[str, Any] | None,
    date: str,
) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit if ``original`` is given.

    A revisit refers to the first copy of ``original``. Both pages must have a ``key``, ``page_id``
    and ``url``. ``copy_index`` is the row's position among rows with the same key.
    """
    payload = page["payload"]
    headers = {
        "WARC-Target-URI": _sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": _digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = b"HTTP/1.1 200 OK\r\n" + _serialize_headers(http_headers) + b"\r\n"
    record_id = _record_id(page["key"], copy_index)
    if original is None:
        return _serialize_record(
            "response", record_id, date, headers, http_head + payload
        )
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _record_id(original["key"], 0),
        "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(
        "revisit", record_id, date, headers | revisit_headers, http_head
    )


def read_pages(compressed: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield a file's response and revisit records, raising ``ValueError`` on a digest mismatch."""
    for headers, block in _read_records(compressed):
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_head, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if is_response and _digest(payload) != headers["WARC-Payload-Digest"]:
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
        page_id = headers.get("Page-ID")
        refers_to = headers.get("Refers-To-Page-ID")
        target_uri = headers["WARC-Target-URI"]
        yield {
            "page_id": page_id and int(page_id),
            "url": None if target_uri == UNKNOWN_TARGET else target_uri,
            "record_type": headers["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload": payload if is_response else None,
            "payload_bytes": int(
                _parse_headers(http_head.split(b"\r\n")[1:])["Content-Length"]
            ),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix(
                _DIGEST_LABEL
            ),
        }


def _serialize_record(
    record_type: str, record_id: str, date: str, headers: dict[str, Any], block: bytes
) -> bytes:
    base_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    block_headers = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    warc_head = (
        VERSION + _serialize_headers(base_headers | headers | block_headers) + b"\r\n"
    )
    return zlib.compress(warc_head + block + _BLANK_LINE, wbits=16 + zlib.MAX_WBITS)


def _read_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    with gzip.open(compressed) as stream:
        while version := stream.readline():
            if version != VERSION:
                raise ValueError(
                    f"expected the start of a record, found {version[:40]!r}"
                )
            lines = []
            while line := stream.readline().rstrip(b"\r\n"):
                lines.append(line)
            headers = _parse_headers(lines)
            block = stream.read(int(headers["Content-Length"]))
            is_terminated = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            if not is_terminated or _digest(block) != headers["WARC-Block-Digest"]:
                raise ValueError(f"the block of {headers['WARC-Record-ID']} is damaged")
            yield headers, block


def _serialize_headers(headers: Mapping[str, Any]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return "".join(lines).encode()


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or UNKNOWN_TARGET
    )


def _record_id(name: str, copy_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}/{copy_index}').urn}>"


def _digest(content: bytes) -> str:
    return _DIGEST_LABEL + hashlib.sha256(content).hexdigest()
