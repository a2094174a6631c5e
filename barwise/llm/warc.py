"""Derivatives of archived web responses: linked metadata and plain-text conversion records."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from barwise.session import ship_library

RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "content_type string, source_headers string, source_digest string, block_digest string, "
    "content_length bigint, block string"
)
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")

_OPENING = re.compile(r"<(?:(head|title|script|style|noscript|template)\b|!--)", re.I)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("head", "title", "script", "style", "noscript", "template")}
_COMMENT_END, _TAG_END, _BODY = re.compile("-->"), re.compile(">"), re.compile(r"<body\b", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|main|blockquote|pre|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-z][^>]*>", re.I)
_HTML = re.compile(r"<html\b[^>]*", re.I)
_LANG = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_TITLE = re.compile(r"<title\b", re.I)
_ANCHOR = re.compile(r"<a\b", re.I)
_HREF = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Ahead:
    """What comes next in a page. Each place is searched once for each pattern, so that pages of unclosed tags take no longer than others."""

    def __init__(self, page: str):
        self.page = page
        self.found: dict[re.Pattern[str], tuple[int, re.Match[str] | None]] = {}

    def next(self, pattern: re.Pattern[str], at: int) -> re.Match[str] | None:
        """The first match from ``at`` on; ``at`` never falls from one call for a pattern to the next."""
        start, match = self.found.get(pattern, (-1, None))
        if start < at:
            match = pattern.search(self.page, at)
            self.found[pattern] = (match.start() if match else len(self.page) + 1, match)
        return match


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def without_hidden(page: str) -> str:
    """The page with a space for each comment and each element that is not shown.

    Scripts, styles, templates and comments reach to the end of the page if nothing closes
    them. A head that is not closed before the body hides only its title, as everything else
    in it that has text is hidden by itself.
    """
    ahead, shown, at, last = Ahead(page), [], 0, 0
    while opening := _OPENING.search(page, at):
        name, at = (opening[1] or "").lower(), opening.end()
        tag_end = ahead.next(_TAG_END, at) if name else opening
        if not tag_end:
            continue
        closing = ahead.next(_CLOSING[name] if name else _COMMENT_END, tag_end.end())
        if name == "head" and closing:
            body = ahead.next(_BODY, tag_end.end())
            closing = None if body and body.start() < closing.start() else closing
        if closing or name not in ("head", "title"):
            shown += [page[last : opening.start()], " "]
            at = last = closing.end() if closing else len(page)
    return "".join(shown) + page[last:]


def _replaced(tags: re.Pattern[str], new: str, page: str) -> str:
    stop = page.rfind(">") + 1  # no tag ends after this
    return tags.sub(new, page[:stop]) + page[stop:]


def plain_text(page: str) -> str:
    """The visible text: hidden elements and tags go, block elements end lines."""
    text = _replaced(_TAG, "", _replaced(_BREAK, "\n", without_hidden(page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _title(page: str) -> str | None:
    opening = _TITLE.search(page)
    start = page.find(">", opening.end()) + 1 if opening else 0
    closing = _CLOSING["title"].search(page, start) if start else None
    return page[start : closing.start()] if closing else None


def _links(page: str) -> Iterator[str]:
    ahead, at = Ahead(page), 0
    while anchor := _ANCHOR.search(page, at):
        tag_end, link = ahead.next(_TAG_END, anchor.end()), ahead.next(_HREF, anchor.end())
        at = tag_end.start() if tag_end else len(page)
        if link and link.start() < at:
            at = link.end()
            yield link[1] or link[2] or link[3] or ""


def page_metadata(page: str) -> str:
    """Title, language and outgoing links as ``name: value`` lines."""
    fields, title = [], _title(page)
    if title is not None:
        fields.append("title: " + " ".join(html.unescape(title).split()))
    lang = next(filter(None, (_LANG.search(tag[0]) for tag in _HTML.finditer(page))), None)
    if lang:
        fields.append("language: " + lang[1])
    fields += ["outlink: " + " ".join(html.unescape(link).split()) for link in _links(page)]
    return "".join(f"{field}\r\n" for field in fields)


def _derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for record_id, uri, date, headers, body in batch.itertuples(index=False):
            body, headers, source = body or "", headers or "", digest((body or "").encode())
            for kind, mime, block in (
                ("metadata", "application/warc-fields", page_metadata(body)),
                ("conversion", "text/plain", plain_text(body)),
            ):
                data = block.encode()
                own = f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{kind} {record_id}')}>"
                out.append((own, kind, record_id, uri, date, mime, headers, source, digest(data), len(data), block))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: its metadata and its plain text.

    ``responses`` has record_id, target_uri, date (text), http_headers and body. Each derived
    record names the response in refers_to and keeps its headers and its payload digest; its
    own id follows from the response's, so a repeated run or row gives the same ids. A null
    or empty body gives records with empty blocks; null ids, addresses and dates stay null.
    Other columns are ignored, and an empty table gives an empty result.
    """
    ship_library(responses.sparkSession)
    return responses.select("record_id", "target_uri", "date", "http_headers", "body").mapInPandas(_derive, RECORD_SCHEMA)


def record_bytes(row: dict) -> bytes:
    """One derived record in the archive file format, ready to be written or compressed."""
    block = (row["block"] or "").encode()
    headers = [
        ("WARC-Type", row["record_type"]), ("WARC-Record-ID", row["record_id"]), ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Target-URI", row["target_uri"]), ("WARC-Date", row["date"]), ("WARC-Block-Digest", row["block_digest"]),
        ("Content-Type", row["content_type"]), ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"
