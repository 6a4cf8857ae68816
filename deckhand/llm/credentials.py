"""Secrets in texts: assigned values, access identifiers, keys, and parts that only count together."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deckhand.llm.frames import add_columns, read_table

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 6
# A run of these characters is matched whole, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Parts of a credential that prove nothing alone: the address of a service, an account
# name, and a long mixed string.
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+")
# The password in an address.
LOGIN = re.compile(r"[a-z0-9+.-]+://[^\s/:@]*:([^\s/@]+)@")
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|account|client_?id|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]{3,})""",
                     re.IGNORECASE | re.ASCII)
MIXED = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIXED_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")

# Parts belong together within so many characters and the same paragraph.  One that
# crosses this border belongs to them whole.
SCOPE_CHARS = 200

KINDS = ("assign", "access", "hex", "linked_secret", "linked_account", "linked_endpoint")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def plain_spans(text: str) -> list[Span]:
    """Secrets that show by their form alone."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def is_mixed(value: str) -> bool:
    """Whether a string has digits, capitals and small letters, as generated keys do."""
    return (any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value))


def scopes(text: str, anchors: list[Span]) -> list[tuple[int, int]]:
    """Stretches around the anchors, merged where they overlap and cut at empty lines.

    A border inside a run of key characters moves outwards to its end.  No character is
    passed twice in each direction, however many anchors stand in a run.
    """
    out: list[tuple[int, int]] = []
    for start, _, end in sorted(anchors):
        low = max(text.rfind("\n\n", max(0, start - SCOPE_CHARS), start) + 1, start - SCOPE_CHARS, 0)
        cut = text.find("\n\n", end, end + SCOPE_CHARS)
        high = cut if cut >= 0 else min(len(text), end + SCOPE_CHARS)
        last = out[-1][1] if out else 0
        while last < low and text[low - 1] in MIXED_CHARS and text[low] in MIXED_CHARS:
            low -= 1
        while last < high < len(text) and text[high - 1] in MIXED_CHARS and text[high] in MIXED_CHARS:
            high += 1
        if out and low <= last and "\n\n" not in text[last:start]:
            out[-1] = (out[-1][0], max(high, last))
        else:
            out.append((low, high))
    return out


def within(parts: list[Span], low: int, high: int) -> list[Span]:
    """The sorted parts that stand in a stretch or cross one of its borders."""
    first = bisect_left(parts, (low,))
    while first and parts[first - 1].end > low:
        first -= 1
    return parts[first:bisect_left(parts, (high,))]


def linked_spans(text: str, plain: list[Span]) -> list[Span]:
    """Weak parts whose complements stand in the same scope.

    Access identifiers, accounts and endpoints open scopes.  Mixed strings are looked for
    only there, and each part is reported if its scope holds both a secret (mixed, or one
    with a plain form) and an identifier (an access identifier or an account).  A sorted
    sweep joins the intervals, so the work grows with the parts, not with their pairs.
    """
    accounts = [Span(m.start(), 4, m.end()) for m in ACCOUNT.finditer(text)] if ":" in text or "=" in text else []
    identifiers = sorted([*accounts, *(s for s in plain if s.kind == 1)])
    if not identifiers:
        return []
    endpoints = [Span(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    taken = sorted((s.start, s.end) for s in [*plain, *accounts, *endpoints])
    out: list[Span] = []
    for low, high in scopes(text, identifiers):
        secrets = []
        for m in MIXED.finditer(text, low, high):
            near = taken[max(0, bisect_left(taken, (m.start(), 0)) - 1):bisect_left(taken, (m.end(), 0))]
            if is_mixed(m[0]) and not any(start < m.end() and m.start() < end for start, end in near):
                secrets.append(Span(m.start(), 3, m.end()))
        if secrets or any(s.kind != 1 for s in within(plain, low, high)):
            out += [*secrets, *within(accounts, low, high), *within(endpoints, low, high)]
    return out


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain and linked spans of a text; none in a null or empty one."""
    if not text:
        return [], []
    plain = plain_spans(text)
    return plain, sorted(set(linked_spans(text, plain)))


def as_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span in order, joined by commas."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def hidden(text: str, span: Span) -> tuple[int, int] | None:
    """The part of a span that must not be seen; None if it is ordinary text.

    Of an assignment that is the value, if it has a digit: a value without one is mostly a
    word or a name in code.  Accounts and addresses stay, but for a password in an address.
    """
    if span.kind == 0:
        start, end = ASSIGNED.match(text, span.start, span.end).span(2)
        return (start, end) if any(map(str.isdigit, text[start:end])) else None
    if span.kind == 5:
        found = LOGIN.match(text, span.start, span.end)
        return found.span(1) if found else None
    return None if span.kind == 4 else (span.start, span.end)


def mask(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with the secret part of each span replaced by ``mark``; overlapping parts become one."""
    parts = sorted(filter(None, (hidden(text, span) for found in find_secrets(text) for span in found)))
    if not parts:
        return text
    out, at = [], 0
    for start, end in parts:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the secrets of each text: counts of the plain kinds, their digest, and all spans.

    Adds ``n_assign, n_access, n_hex``, ``base_sha256`` (digest of the plain spans) and
    ``spans`` (plain and linked), each span as ``kind:start:end`` in code points, end
    exclusive.  Null and empty texts have no spans; columns of these names are replaced.
    """
    def scan(texts: list[str | None]) -> tuple[list, ...]:
        rows = []
        for text in texts:
            plain, linked = find_secrets(text)
            kinds = [s.kind for s in plain]
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                         hashlib.sha256(as_text(plain).encode()).hexdigest(), as_text(sorted([*plain, *linked]))))
        return tuple(zip(*rows, strict=True)) or ([],) * 5

    return add_columns(docs, text_col, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
                       scan, keep)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every secret in their texts masked."""
    columns = docs.columns
    masked = add_columns(docs, text_col, f"`{text_col}` string", lambda texts: ([mask(t) for t in texts],))
    return masked.select(*columns)


def run_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
