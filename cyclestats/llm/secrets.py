"""Finds credentials in texts: by the patterns they follow, and by decoding what looks encoded.

Long runs of base64 or hex are decoded and reported only if their structure proves a secret: a
private key whose nested lengths add up, or a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestats.llm.words import longest_runs

#: In the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")

ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: The header of a signed token, and its claims and signature.
TOKEN_HEADER = re.compile(r"eyJ[A-Za-z0-9_-]++")
TOKEN_REST = re.compile(r"\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
#: How a private key starts in base64, also after a line break written as \n or in a path.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+])|(?<=\\[nr]))(?:M|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{31,}+")
#: What may stand between the letters of a key: its lines may be indented, or breaks written as \n.
_BREAKS = r"(?:\s|\\[nr])*+"
HEX_BYTES = re.compile(r"(?:[0-9a-fA-F]{2}){32,}")

_NAMES = re.compile(r"(?ai:passw|secret|token|api_?key)")
_SHORTEST_RUN = 20
_RUN_BYTES = np.isin(
    np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-.=")
)
_OPENSSH = b"openssh-key-v1\0"
_OPENSSH_BODY = re.compile(rf"[A-Za-z0-9+/]++(?:{_BREAKS}[A-Za-z0-9+/]++)*+={{0,2}}")
#: Object identifiers of password-based ciphers start so (PKCS #5 and #12).
_CIPHERS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
_FINDINGS = "array<struct<kind:string, start:int, end:int>>"


def _der_items(data: bytes) -> list[tuple[int, bytes]]:
    """Tags and contents of consecutive DER values; [] unless they fill the data exactly."""
    items, at = [], 0
    while at < len(data):
        head = _der_head(data[at:])
        if head is None or at + sum(head) > len(data):
            return []
        start = at + head[0]
        items.append((data[at], data[start : start + head[1]]))
        at = start + head[1]
    return items


def _der_head(data: bytes) -> tuple[int, int] | None:
    """Sizes of a DER value's head and contents."""
    if len(data) < 2:
        return None
    if data[1] < 128:
        return 2, data[1]
    width = data[1] - 128
    if not 1 <= width <= 4 or len(data) < 2 + width:
        return None
    return 2 + width, int.from_bytes(data[2 : 2 + width], "big")


def _is_private_key(value: bytes) -> bool:
    """Whether a DER value is an RSA, DSA, elliptic-curve, wrapped or encrypted private key."""
    outer = _der_items(value)
    if [tag for tag, _ in outer] != [0x30]:
        return False
    fields = _der_items(outer[0][1])
    tags = [tag for tag, _ in fields]
    if tags == [0x30, 0x04]:  # the cipher, and the key encrypted with it
        return any(tag == 0x06 and what.startswith(_CIPHERS) for tag, what in _der_items(fields[0][1])[:1])
    if tags[:3] == [0x02, 0x30, 0x04]:  # version, algorithm, wrapped key
        return _der_items(fields[1][1])[:1] != [] and _der_items(fields[1][1])[0][0] == 0x06
    if tags[:2] == [0x02, 0x04]:  # version, elliptic-curve scalar
        return fields[0][1] == b"\x01" and len(fields[1][1]) >= 20
    # DSA has six numbers, RSA nine; the first is the version.
    return set(tags) == {0x02} and len(tags) in (6, 9) and len(fields[1][1]) >= 32


def _private_key_end(text: str, start: int) -> int | None:
    """Where a base64 private key that starts here ends, over line breaks; None if it is none."""
    head = base64.b64decode(text[start : start + 32])
    if head.startswith(_OPENSSH):
        name = int.from_bytes(head[15:19], "big")  # a length before the cipher's name
        return _OPENSSH_BODY.match(text, start).end() if 0 < name <= 64 else None
    sizes = _der_head(head)
    # A version or a cipher comes first.
    if head[0] != 0x30 or sizes is None or sum(sizes) > 1 << 16 or head[sizes[0]] not in (0x02, 0x30):
        return None
    letters = -(-sum(sizes) // 3) * 4
    found = re.compile(f"(?:[A-Za-z0-9+/=]{_BREAKS}){{{letters - 1}}}[A-Za-z0-9+/=]").match(text, start)
    if found is None:
        return None
    try:
        value = base64.b64decode(re.sub(r"\s|\\[nr]", "", found[0]), validate=True)
    except binascii.Error:
        return None
    return found.end() if _is_private_key(value) else None


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while header := TOKEN_HEADER.search(text, at):
        at = header.end()
        if rest := TOKEN_REST.match(text, at):
            at = rest.end()
            if _is_signed_token(text[header.start() : at]):
                yield header.start(), at


def _is_signed_token(token: str) -> bool:
    try:
        header, claims = (
            json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
            for part in token.split(".")[:2]
        )
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every secret, by start, then kind."""
    found = [
        ("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6
    ]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    found += [("signed_token", *span) for span in _signed_tokens(text)]
    past = 0
    for run in KEY_START.finditer(text):
        if run.start() >= past and (end := _private_key_end(text, run.start())):
            found.append(("private_key", run.start(), end))
            past = end
    for run in HEX_BYTES.finditer(text):
        value = bytes.fromhex(run[0])
        sizes = _der_head(value)
        if value[0] == 0x30 and sizes and _is_private_key(value[: sum(sizes)]):
            found.append(("private_key", run.start(), run.start() + 2 * sum(sizes)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Adds `secrets`, an array of (kind, start, end) in code points, to the doc_id of every row.

    The whole text is searched. A null or empty text has an empty array; repeated rows are
    searched alike; an empty table gives no rows. Columns other than doc_id and text are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        )
        for batch in batches:
            runs = longest_runs(batch[1], _RUN_BYTES) if batch.num_rows else []
            # Without a long run, only an assignment can be there.
            found = [
                find_secrets(text) if text and (run >= _SHORTEST_RUN or _NAMES.search(text)) else []
                for text, run in zip(batch[1].to_pylist(), runs, strict=True)
            ]
            rows = [
                [{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found
            ]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(rows, kind)], ["doc_id", "secrets"]
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(scan, f"doc_id long, secrets {_FINDINGS}")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replaces every secret in `text` by `mask`; all rows and columns stay.

    Overlapping findings are masked once. Null and empty texts stay as they are.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            texts = batch[at].to_pylist()
            for i, text in enumerate(texts):
                out, past = [], 0
                for _, start, end in find_secrets(text or ""):
                    if start >= past:
                        out += [text[past:start], mask]
                    past = max(past, end)
                if out:
                    texts[i] = "".join(out) + text[past:]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch[at].type))

    names = docs.columns
    return docs.mapInArrow(redact, docs.schema)
