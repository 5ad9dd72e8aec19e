import base64
import re
import json

import pytest

from lifelog.llm import secrets


def der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


# All keys and tokens here are made up for the test; they only have the right structure.
RSA = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([7]) * n) for n in (128, 3, 128, 64, 64, 64, 64, 64)))
WRAPPED = der(0x30, der(2, b"\0") + der(0x30, der(6, b"*\x86H") + der(5, b"")) + der(4, RSA))
OPENSSH = secrets.OPENSSH + b"".join(len(f).to_bytes(4, "big") + f for f in (b"none", b"none", b"")) + b"\0\0\0\1" + b"".join(
    len(f).to_bytes(4, "big") + f for f in (b"p" * 51, b"k" * 140))
url64 = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).rstrip(b"=").decode()
TOKEN = f'{url64({"alg": "HS256", "typ": "JWT"})}.{url64({"sub": "x"})}.c2lnbmF0dXJl'


@pytest.mark.parametrize("data", [RSA, WRAPPED, OPENSSH])
def test_private_keys_are_confirmed_by_their_nested_lengths(data):
    coded = base64.encodebytes(data).decode().strip()
    text = f"before\n{coded}\nafter"
    assert [text[s:e] for k, s, e in secrets.find_secrets(text) if k == "private_key"] == [coded]
    plain = data.hex().upper()
    assert ("private_key", 2, 2 + len(plain)) in secrets.find_secrets(f"é {plain} x")
    broken = base64.b64encode(data[:40] + data[60:]).decode()
    assert not [s for s in secrets.find_secrets(broken) if s[0] == "private_key"]


def test_signed_tokens_need_a_readable_header():
    assert secrets.find_secrets(f"see {TOKEN}, ok") == [("signed_token", 4, 4 + len(TOKEN))]
    assert secrets.find_secrets("see eyJhbGciOi.eyJzdWIi.abc") == []


def test_pattern_spans():
    text = 'password: "short" API_key = longenough1 token=secret=abcdefgh AKIAABCDEFGHIJKL AKIASHORT ' + "0a" * 16 + " paſſword=abcdefgh"
    assert [(k, text[s:e]) for k, s, e in secrets.find_secrets(text)] == [
        ("assign", "API_key = longenough1"), ("assign", "token=secret=abcdefgh"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0a" * 16)]
    # a failing match still uses up its text
    assert secrets.find_secrets('secret=token="abcdefghijk"') == []


def test_columns_and_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x token=" + "ab" * 20 + " y"), (3, "x token=" + "ab" * 20 + " y"), (None, "word " * 50_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, found int")
    found = docs.select(secrets.joined(secrets.secret_spans("text")).alias("spans"), secrets.mask_secrets("text").alias("masked")).collect()
    assert [r.spans for r in found] == ["", "", "assign:2:48,hex:8:48", "assign:2:48,hex:8:48", ""]
    assert [r.masked for r in found] == [None, "", "x [secret] y", "x [secret] y", "word " * 50_000]


@pytest.mark.parametrize("data", [RSA, WRAPPED, OPENSSH])
@pytest.mark.parametrize("line_break", ["\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t"])
def test_private_keys_in_json_strings_and_indented_blocks(data, line_break):
    coded = base64.encodebytes(data).decode().strip().replace("\n", line_break)
    text = line_break.join(['key: "-----BEGIN PRIVATE KEY-----', coded, '-----END PRIVATE KEY-----"'])
    assert [text[s:e] for k, s, e in secrets.find_secrets(text) if k == "private_key"] == [coded]
    assert coded not in secrets.mask(text)


def test_each_of_several_keys_in_lines_of_base64_is_found():
    coded = [base64.b64encode(data).decode() for data in (b"0" * 60, RSA, OPENSSH, b"1" * 33, WRAPPED)]
    text = "keys:\n  " + "\n  ".join(coded)
    assert [text[s:e] for k, s, e in secrets.find_secrets(text) if k == "private_key"] == [coded[1], coded[2], coded[4]]


@pytest.mark.parametrize("data", [RSA, WRAPPED, OPENSSH])
def test_a_key_file_that_is_encoded_once_more(data):
    """As in cluster secrets; the key is made up."""
    body = "\n".join(re.findall(".{1,64}", base64.b64encode(data).decode()))
    pem = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----\n"
    coded = base64.b64encode(pem.encode()).decode()
    text = f"data:\n  tls.key: {coded}\n  other: {base64.b64encode(b'-----BEGIN nothing').decode()}\n"
    (kind, start, end), = [s for s in secrets.find_secrets(text) if s[0] == "private_key"]
    assert text[start:end].rstrip("=") == coded[:end - start].rstrip("=") and len(coded) - (end - start) <= 4
    assert coded[20:-20] not in secrets.mask(text)
