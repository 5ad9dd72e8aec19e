"""Find credentials in texts, by pattern and by the structure behind an encoding.

Plain patterns report assignments to secret-like names, cloud access keys and
long hexadecimal runs. Base64, hexadecimal and dotted candidates are reported
only once decoded and parsed: private keys in DER (every nested length must
fit), OpenSSH key files and signed tokens with a readable header.

A null or empty text has no spans. Spans are (kind, start, end) in code points,
end exclusive, ordered by start and then by ``KINDS``; kinds may overlap.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.llm.common import read_table

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
BASE_KINDS = KINDS[:3]
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
#: A line break, real or escaped as in JSON strings, and the indentation after it.
BREAK = re.compile(r"(?:\r|\\+r)?(?:\n|\\+n)[\x20\t]*")
#: Base64 over one or more lines; the structure inside says where a key starts and ends.
BASE64 = re.compile(rf"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{{24,}}(?:{BREAK.pattern}[A-Za-z0-9+/]+)*")
ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{48,}")
SIGNED = re.compile(r"(?<![\w-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")

#: How a PEM file begins that is base64-encoded once more, as cluster secrets are, and how its keys end.
CODED_PEM = "LS0tLS1CRUdJTi"
PEM_END = re.compile(r"(?:\s*-----END [A-Z ]+-----)?")

SEQUENCE, INTEGER, OCTETS, OID = 0x30, 0x02, 0x04, 0x06
OPENSSH = b"openssh-key-v1\0"


def read_der(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, first content byte and end of the DER value at ``at``, if it fits."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        wide = size & 0x7F
        if not 1 <= wide <= 4 or at + wide > end:
            return None
        size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
    return (tag, at, at + size) if at + size <= end else None


def der_parts(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The values that fill ``start`` to ``end`` exactly; none if they don't."""
    parts = []
    while start < end:
        part = read_der(data, start, end)
        if not part:
            return []
        parts.append(part)
        start = part[2]
    return parts


def der_key_size(data: bytes) -> int:
    """Bytes of the DER private key that ``data`` begins with, else 0."""
    outer = read_der(data, 0, len(data))
    if not outer or outer[0] != SEQUENCE:
        return 0
    parts = der_parts(data, outer[1], outer[2])
    tags = [p[0] for p in parts]
    inside = lambda k: [p[0] for p in der_parts(data, parts[k][1], parts[k][2])]
    rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
    curve = tags[:2] == [INTEGER, OCTETS] and data[parts[0][1]:parts[0][2]] == b"\x01"
    wrapped = tags[:3] == [INTEGER, SEQUENCE, OCTETS] and inside(1)[:1] == [OID]
    encrypted = tags == [SEQUENCE, OCTETS] and inside(0)[:1] == [OID]
    return outer[2] if rsa or curve or wrapped or encrypted else 0


def openssh_key_size(data: bytes) -> int:
    """Bytes of the OpenSSH key file that ``data`` begins with, else 0."""
    if not data.startswith(OPENSSH):
        return 0
    at = len(OPENSSH)
    for field in ("cipher", "kdf", "options", "count", "public", "private"):
        if at + 4 > len(data):
            return 0
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 if field == "count" else 4 + size
    return at if at <= len(data) else 0


def key_size(data: bytes) -> int:
    return der_key_size(data) or openssh_key_size(data)


def decode(coded: str) -> bytes:
    return binascii.a2b_base64(coded[:len(coded) - (len(coded) % 4 == 1)] + "===")


def pem_size(text: str) -> int:
    """Characters up to the end of the last private key in a decoded PEM file, else 0."""
    end = max((end for kind, _, end in confirmed_spans(text) if kind == "private_key"), default=0)
    return end and PEM_END.match(text, end).end()


def coded_keys(run: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key that begins a line of ``run``, lines of base64."""
    breaks = [m.span() for m in BREAK.finditer(run)]
    starts, ends = [0, *(b for _, b in breaks)], [*(a for a, _ in breaks), len(run)]
    coded = "".join(run[a:b] for a, b in zip(starts, ends))
    before = [0, *accumulate(b - a for a, b in zip(starts, ends))]  # letters before each line
    done = 0
    for start, at in zip(starts, before):
        if at < done:
            continue
        if run.startswith("M", start):  # a DER sequence; its head tells how much to decode
            outer = read_der(decode(coded[at:at + 24]).ljust(6, b"\0"), 0, (len(coded) - at) * 3 // 4)
            size = der_key_size(decode(coded[at:at - (-outer[2] * 4 // 3)])) if outer else 0
        elif coded.startswith(CODED_PEM, at):
            size = pem_size(decode(coded[at:]).decode("latin-1"))
        else:
            size = openssh_key_size(decode(coded[at:])) if coded.startswith("b3BlbnNzaC1r", at) else 0
        if size:
            done = at - (-size * 4 // 3)
            last = bisect_left(before, done) - 1
            yield start, starts[last] + done - before[last]


def json_object(part: str) -> dict:
    try:
        found = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
        return found if isinstance(found, dict) else {}
    except (ValueError, RecursionError):
        return {}


def confirmed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans whose decoded content has the structure of a key or signed token."""
    spans = []
    for m in BASE64.finditer(text):
        first = m.start() + (m[0][0] in "nrt" and text.endswith("\\", 0, m.start()))  # that letter belongs to an escape
        for start, end in coded_keys(text[first:m.end()]):
            end += first
            while text[end:end + 1] == "=":
                end += 1
            spans.append(("private_key", first + start, end))
    for m in ANY_HEX.finditer(text):
        if size := key_size(bytes.fromhex(m[0][:len(m[0]) // 2 * 2])):
            spans.append(("private_key", m.start(), m.start() + 2 * size))
    for m in SIGNED.finditer(text):
        if "alg" in json_object(m[1]) and json_object(m[2]):
            spans.append(("signed_token", m.start(), m.end()))
    return spans


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text, ordered by start and kind."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(spans + confirmed_spans(text), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: str | Column) -> Column:
    """The spans of each text, as an array of structs."""
    found = lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "")]
    return F.pandas_udf(lambda texts: texts.map(found), SPANS)(text)


def mask(text: str | None) -> str | None:
    """The text with its secrets (overlapping ones as one) replaced by ``[secret]``."""
    if not text:
        return text
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(text: str | Column) -> Column:
    return F.pandas_udf(lambda texts: texts.map(mask), "string")(text)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the pattern spans."""
    found = read_table(spark, root, "documents").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"), *map(count, KINDS[3:]))
