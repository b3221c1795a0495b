"""Secret scans: patterns find candidates, their decoded structure confirms them.

Assigned passwords, access ids and hexadecimal runs are reported by their
pattern. Encoded runs are reported only after decoding: as a key if the bytes
are nested DER values or SSH fields whose lengths add up, and as a signed token
if its header and payload are JSON and the header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from shoplens.llm.batches import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}")
#: Line breaks, slashes and other characters as strings in JSON, settings and source code write them, also escaped twice.
ESCAPE = r"\\+(?:[nrt/]|u00[0-7][0-9A-Fa-f])"
ESCAPED = re.compile(ESCAPE)
ARMOURED = re.compile(rf"-----BEGIN ([A-Z0-9 ]*KEY)-----([A-Za-z0-9+/=\s]*(?:{ESCAPE}[A-Za-z0-9+/=\s]*)*)-----END \1-----")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

#: Kinds of findings, in the order in which those that start together are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "der_key", "ssh_key", "signed_token")
DER_SEQUENCE, DER_INTEGER, DER_OID = 0x30, 0x02, 0x06


def _der_value(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER value at a position, if it ends by ``end``."""
    if at + 2 > end:
        return None
    size, start = data[at + 1], at + 2
    if size > 0x80:
        width = size & 0x7F
        if width > 4 or start + width > end:
            return None
        size, start = int.from_bytes(data[start : start + width], "big"), start + width
    return (data[at], start, start + size) if size != 0x80 and start + size <= end else None


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence of well-nested values led by numbers, or by an algorithm's id."""
    outer = _der_value(data, 0, len(data))
    if not outer or outer[0] != DER_SEQUENCE or outer[2] != len(data):
        return False
    values, at = [], outer[1]
    while at < len(data):
        value = _der_value(data, at, len(data))
        if not value:
            return False
        values.append(value)
        at = value[2]
    if len(values) < 2:
        return False
    tag, start, end = values[0]
    if tag == DER_INTEGER:
        return True
    inner = _der_value(data, start, end) if tag == DER_SEQUENCE else None
    return bool(inner) and inner[0] == DER_OID


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key, or an SSH public key whose field lengths add up."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) > 1 and re.fullmatch(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+", fields[0]) is not None


def is_signed_token(text: str) -> bool:
    """Whether the first two parts of a dotted token decode to JSON objects, the first naming an algorithm."""
    try:
        header, payload = (json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def _key_kind(encoded: str) -> str | None:
    """What the bytes behind base64 or hexadecimal text are, if they are a key."""
    readings = []
    if len(encoded) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", encoded):
        readings.append(bytes.fromhex(encoded))
    try:
        readings.append(base64.b64decode(encoded + "=" * (-len(encoded) % 4)))
    except binascii.Error:
        pass
    for data in readings:
        if is_der_key(data):
            return "der_key"
        if is_ssh_key(data):
            return "ssh_key"
    return None


def _unescaped(match: re.Match) -> str:
    """The character that an escape stands for; nothing for white space."""
    sign = match[0].lstrip("\\")
    return chr(int(sign[1:], 16)) if sign[0] == "u" else sign.strip("nrt")


def _findings(text: str) -> Iterator[tuple[str, int, int]]:
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18)
    yield from (("hex", *m.span()) for m in HEX.finditer(text))
    if "-----BEGIN " in text:
        for m in ARMOURED.finditer(text):
            if kind := _key_kind("".join(ESCAPED.sub(_unescaped, m[2]).split())):
                yield kind, *m.span()
    for m in ENCODED.finditer(text):
        if kind := _key_kind(m[0]):
            yield kind, *m.span()
    if "eyJ" in text:
        yield from (("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0]))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in characters) of each finding, by start and then by kind."""
    return sorted(set(_findings(text)), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id`` and ``secrets``, an array of kind, start and end.

    Missing texts count as empty and have no findings. Repeated rows each get
    their own row, and an empty table gives an empty result.
    """

    def make():
        return lambda texts: ([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts],)

    return map_texts(docs, make, "secrets array<struct<kind:string,start:int,end:int>>", id_col, text_col)
