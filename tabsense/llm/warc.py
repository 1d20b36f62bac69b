"""Derived WARC records: for each response record its metadata and its plain text.

A ``metadata`` record keeps what the response's headers say; a ``conversion``
record holds the page's text. Both name the response in WARC-Refers-To, and the
metadata names the conversion, so either leads to the source and its digests.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .words import slices, utf8

SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
          "block_digest string, source_digest string, header string, block binary")
NAMES = [f.split()[0] for f in SCHEMA.split(", ")]

TAG = re.compile(r"<(?:!--|/?([a-zA-Z][a-zA-Z0-9]*)|/?[!?])")
UNSEEN = {name: re.compile(rf"</{name} ?>", re.IGNORECASE) for name in ("script", "style", "noscript", "template", "head")} | {"!--": re.compile("-->")}
BREAKS = frozenset("p div br h1 h2 h3 h4 h5 h6 li ul ol tr table section article header footer nav main blockquote pre hr dl dt dd form".split())
BLANKS = re.compile(r"[^\S\n]+")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def title_of(page: str) -> str:
    """What the first title element holds."""
    start = re.search(r"<title\b", page, re.IGNORECASE)
    inside = page.find(">", start.end()) + 1 if start else 0
    end = re.compile("</title ?>", re.IGNORECASE).search(page, inside) if inside else None
    return page[inside:end.start()] if end else ""


def without_tags(page: str) -> str:
    """``page`` without tags, comments and elements that are not shown; block elements become line breaks.

    Reads the page once. Of a comment or element that is never closed only the tag
    goes, and a tag that is never closed is text, with all that follows.
    """
    kept, at, never_closed = [], 0, set()
    while tag := TAG.search(page, at):
        kept.append(page[at:tag.start()])
        at = tag.start()
        end = page.find(">", tag.end()) + 1
        if not end:
            break
        name = (tag[1] or tag[0][1:]).lower()
        if name in UNSEEN and name not in never_closed and page[at + 1] != "/":
            closing = UNSEEN[name].search(page, tag.end() if name == "!--" else end)
            if closing:
                at = closing.end()
                continue
            never_closed.add(name)
        if name in BREAKS:
            kept.append("\n")
        at = end
    return "".join([*kept, page[at:]])


def page_text(page: str) -> str:
    """The text that a reader sees: the title, then one line per block element; entities resolved."""
    page = BLANKS.sub(" ", page.replace("\r", "").replace("\n", " "))
    lines = (BLANKS.sub(" ", html.unescape(line)).strip() for line in [title_of(page), *without_tags(page).split("\n")])
    return "\n".join(line for line in lines if line)


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers (in order, names as given) and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(n.strip(), v.strip()) for n, _, v in (line.partition(":") for line in lines)], body


def record(kind: str, source: dict, content_type: str, block: bytes, more: tuple[tuple[str, str], ...] = ()) -> dict:
    """A record derived from a response; its id follows from the response's, so reruns agree.

    The id for a response without one follows from its address, date and payload.
    """
    of = source["record_id"] or " ".join(str(source[c]) for c in ("target_uri", "warc_date", "payload_digest"))
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {of}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source["record_id"]),
              ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["warc_date"]), *more,
              ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"
    return {"record_id": own, "warc_type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
            "warc_date": source["warc_date"], "content_type": content_type, "block_digest": digest(block),
            "source_digest": source["payload_digest"], "header": header, "block": block}


def derive(source: dict) -> tuple[dict, dict]:
    """The conversion and metadata records of one response."""
    status, headers, body = split_response(source["block"] or b"")
    source = source | {"payload_digest": source["payload_digest"] or digest(body)}
    charset = next((m[1] for n, v in headers if n.lower() == "content-type" and (m := CHARSET.search(v))), "utf-8")
    try:
        page = body.decode(charset, "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    conversion = record("conversion", source, "text/plain; charset=utf-8", page_text(page).encode("utf-8", "replace"))
    facts = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in headers), ("payload-digest", source["payload_digest"]),
             ("payload-length", str(len(body))), ("conversion-id", conversion["record_id"]), ("conversion-digest", conversion["block_digest"])]
    block = "".join(f"{name}: {value}\r\n" for name, value in facts).encode()
    return conversion, record("metadata", source, "application/warc-fields", block)


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records, ``metadata`` and ``conversion``, for each WARC response.

    Needs ``record_id``, ``target_uri``, ``warc_date``, ``payload_digest`` and
    ``block`` (the HTTP response, headers included); other columns are ignored.
    ``header`` and ``block``, followed by two line ends, are a record as it stands
    in a WARC file. A null or empty block gives an empty text; a missing payload
    digest is computed; other null fields are left out of the header. Responses
    without ``record_id`` get ids for their records from address, date and payload. Repeated
    rows give repeated records; an empty table gives none.
    """
    columns = ["record_id", "target_uri", "warc_date", "payload_digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            rows = [r for source, block in zip(batch.select(columns).to_pylist(), utf8(batch, "block"))
                    for r in derive(source | {"block": block})]
            if rows:
                yield pa.record_batch([pa.array([r[n] for r in rows], pa.binary() if n == "block" else pa.string()) for n in NAMES],
                                      names=NAMES)

    return responses.select(*columns, "block").mapInArrow(run, SCHEMA)
