"""Build and parse WARC 1.1 response and revisit records for HTML pages."""

import uuid
from dataclasses import dataclass
from urllib.parse import quote

# The profile that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class Capture:
    """A captured page and its payload's SHA-256 hex digest. `copy` distinguishes duplicates."""

    page_id: int | None
    url: str | None
    digest: str
    copy: int = 0

    @property
    def record_id(self) -> str:
        name = repr((self.page_id, self.url, self.digest, self.copy))
        return uuid.uuid5(uuid.NAMESPACE_URL, name).urn

    @property
    def uri(self) -> str:
        """The URL with characters that are invalid in a URI (e.g. line breaks) percent-encoded."""
        return quote(self.url, _URI_SAFE_CHARS) if self.url else "about:blank"


def build_response_record(capture: Capture, date: str, payload: bytes) -> bytes:
    return _build_record(
        "response", capture, date, {}, _build_http_header(len(payload)) + payload
    )


def build_revisit_record(
    capture: Capture, date: str, payload_bytes: int, original: Capture
) -> bytes:
    fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original.record_id}>",
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(
        "revisit", capture, date, fields, _build_http_header(payload_bytes)
    )


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """Return the record at `start` and the next record's offset. A revisit's payload is None."""
    version, fields, block_start = _parse_header(data, start)
    end = block_start + int(fields["Content-Length"])
    if version != _VERSION or not data.startswith(_BLANK_LINE, end):
        raise ValueError(f"No whole WARC record at byte {start}")
    _, http_fields, body_start = _parse_header(data, block_start)
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    record = {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To", "")[1:-1] or None,
        "payload": data[body_start:end] if fields["WARC-Type"] == "response" else None,
    }
    return record, end + len(_BLANK_LINE)


def _build_record(
    record_type: str, capture: Capture, date: str, extra_fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        **extra_fields,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header(_VERSION, fields) + block + _BLANK_LINE


def _build_http_header(payload_bytes: int) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_header("HTTP/1.1 200 OK", fields)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[str, dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    first_line, *lines = data[start:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.split(": ", 1) for line in lines),
        end + len(_BLANK_LINE),
    )
