"""Web archives: write page records, normalise whole-file gzip, read by offset.

An archive compressed as one gzip stream can't be read from the middle. The
normaliser inflates such a file once, from front to back, writes every record
as a gzip member of its own, and puts an offset index beside the new archive,
so that any record can then be read alone.

Pages with equal payloads are stored once: the one with the largest page_id
is the response and the others are revisits that refer to it. A null html is an
empty payload; a null url leaves out the address; a null page_id never is the
response while another page has one. Repeated rows become repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from io import TextIOWrapper
from itertools import batched
from operator import and_
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.llm.common import materialise, open_store, read_table, run_folder

RECORD_END = "\r\n\r\n"
ARCHIVE = "archive string, records long, bytes long"
PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
DATE = "2024-01-01T00:00:00Z"
CHUNK = 1 << 20
#: Pages read from an archive before they are handed on.
ROWS = 10_000


def page_records(pages: DataFrame, date: str = DATE) -> DataFrame:
    """One column, ``record``: the WARC record of each page (page_id, url, html), without its end."""
    digest = F.pandas_udf(lambda hexes: hexes.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode()), "string")
    rows = pages.select("page_id", F.regexp_replace("url", r"[\s\p{Cntrl}]", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"sha1": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    first = rows.groupBy("sha1", "size").agg(F.max("page_id").alias("response"))
    # Payloads meet their own page_id only, so that a common page doesn't bring all its copies to one task.
    own = first.select("sha1", "size", F.col("response").alias("page_id"))
    stored = rows.join(own, reduce(and_, (rows[c].eqNullSafe(own[c]) for c in own.columns)), "left_semi").withColumn("response", F.col("page_id"))
    copies = rows.withColumn("html", F.lit("")).join(first, ["sha1", "size"]).where(~F.col("page_id").eqNullSafe(F.col("response")))
    rows = stored.withColumn("revisit", F.lit(False)).unionByName(copies.withColumn("revisit", F.lit(True)))
    revisit = F.col("revisit")
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(RECORD_END))
    block = F.concat(http, F.col("html"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest("sha1"))),
        F.when(revisit, line("WARC-Refers-To", name("response"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"), line("Content-Length", F.octet_length(block).cast("string")))
    return rows.select(F.concat(header, F.lit(RECORD_END), block).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as archives that are one gzip stream each."""
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def read_pieces(file) -> Iterator[bytes]:
    """The content of an open file, piece by piece."""
    return iter(lambda: file.read(CHUNK), b"")


def inflate(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The content of gzip data, of one member or several, in pieces of bounded size."""
    stream = zlib.decompressobj(31)
    for piece in pieces:
        while piece:
            yield stream.decompress(piece, CHUNK)
            piece = stream.unused_data if stream.eof else stream.unconsumed_tail
            if stream.eof:
                stream = zlib.decompressobj(31)
    yield stream.flush()


def headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and full bytes of each record of an archive's content."""
    pieces, held, end = iter(pieces), bytearray(), RECORD_END.encode()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        while held[:2] == b"\r\n" or (len(held) < 2 and fill(2) and held[:2] == b"\r\n"):
            del held[:2]
        seen = 0
        while (at := held.find(end, max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                if held.strip():
                    raise ValueError("the archive ends inside a record header")
                return
        head = headers(bytes(held[:at]))
        size = at + 4 + int(head["content-length"])
        if not fill(size):
            raise ValueError(f"the archive ends inside record {head.get('warc-record-id')}")
        yield head, bytes(held[:size])
        del held[:size]


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite the ``*.gz`` archives under ``source`` with a gzip member per record.

    Returns the new archives under ``folder``. Beside each lies ``<archive>.index``,
    a line of JSON per record: id, type, offset and length. A repeated task writes
    new names, and only listed archives count.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        store.create_dir(path)
        for archive in (a for batch in batches for a in batch["path"]):
            name, records, offset = f"{os.urandom(8).hex()}.warc.gz", 0, 0
            source_store, source_path = open_store(quote(archive, safe=":/"))
            with (source_store.open_input_stream(source_path, compression=None) as file, store.open_output_stream(f"{path}/{name}", compression=None) as out,
                  store.open_output_stream(f"{path}/{name}.index") as index):
                for head, record in split_records(inflate(read_pieces(file))):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record + RECORD_END.encode()) + packer.flush()
                    out.write(member)
                    place = {"id": head.get("warc-record-id"), "type": head.get("warc-type"), "offset": offset, "length": len(member)}
                    index.write(json.dumps(place).encode() + b"\n")
                    records, offset = records + 1, offset + len(member)
            yield pd.DataFrame({"archive": [name], "records": [records], "bytes": [offset]})

    # Only paths leave the listing; each task streams its archives, however large they are.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    return materialise(files.select("path").mapInPandas(rewrite, ARCHIVE))


def read_record(file, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header and block of the one record at ``offset``."""
    file.seek(offset)
    return next((head, record[record.index(RECORD_END.encode()) + 4:]) for head, record in split_records(inflate([file.read(length)])))


def read_pages(spark: SparkSession, folder: str, archives: DataFrame) -> DataFrame:
    """Page records, each read through the offset index; sizes and digests are of the full payload."""
    def page(head: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(RECORD_END.encode())
        number = lambda key: int(n) if (n := head.get(key, "").removeprefix("<urn:page:").rstrip(">")) else None
        if head["warc-type"] == "revisit":
            size, digest = int(headers(http)["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
        else:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return number("warc-record-id"), size, digest, head["warc-type"], number("warc-refers-to")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        for name in (n for batch in batches for n in batch["archive"]):
            with store.open_input_stream(f"{path}/{name}.index") as index, store.open_input_file(f"{path}/{name}") as file:
                places = (json.loads(line) for line in TextIOWrapper(index, "utf-8"))
                for some in batched(places, ROWS):
                    rows = [page(*read_record(file, p["offset"], p["length"])) for p in some]
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in PAGE.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.select("archive").mapInPandas(read, PAGE)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list the records as read back."""
    whole, folder = run_folder(spark, "warc-whole"), run_folder(spark, "warc")
    write_archives(page_records(read_table(spark, root, "pages")), whole)
    return read_pages(spark, folder, normalise_archives(spark, whole, folder))
