"""Decoding of journal backup files, on small made-up backups built here."""

import base64
import io
import json
import zipfile

import pandas as pd
import pytest

from lifelog.sources import backups
from tests import landed

PREFS = [{"key": "AUTO_BACKUP_IS_ON", "value": True}, {"key": "LAST_DAYS_IN_ROWS_NUMBER", "value": 3},
         {"key": "DAYS_IN_ROW_LONGEST_CHAIN", "value": 9},
         {"key": "LAST_ENTRY_CREATION_TIME", "value": 1704067200000}]


def document(**overrides):
    doc = {"version": 15, "customMoods": [], "tags": [], "tag_groups": [], "goals": [],
           "goalEntries": [], "prefs": PREFS,
           "dayEntries": [{"id": 1, "datetime": 1704067200000, "mood": 2, "note": "café ☕",
                           "note_title": "", "tags": [3, 3], "extra": "ignored"},
                          {"id": 2, "datetime": 0}]}
    doc.update(overrides)
    return doc


def zipped(payload: bytes | None, extra: dict | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        if payload is not None:
            z.writestr("backup.journal", payload)
        for name, data in (extra or {}).items():
            z.writestr(name, data)
    return buf.getvalue()


def encoded(doc, wrap=False) -> bytes:
    text = base64.b64encode(json.dumps(doc).encode("utf-8"))
    if wrap:
        text = b"\n".join(text[i:i + 76] for i in range(0, len(text), 76)) + b"\n"
    return text


@pytest.mark.parametrize("content,reason", [
    (b"not a zip at all", "not_zip"),
    (zipped(encoded(document()))[:40], "not_zip"),
    (zipped(None, {"other.txt": b"x"}), "no_backup_member"),
    (zipped(b"!!!notbase64"), "bad_payload"),
    (zipped(base64.b64encode(b"[1, 2]")), "bad_payload"),
    (zipped(base64.b64encode(b"\xff\xfe")), "bad_payload"),
    (zipped(encoded({k: v for k, v in document().items() if k != "goals"})), "missing_collection"),
    (zipped(encoded(document(tags={"a": 1}))), "missing_collection"),
    (zipped(encoded(document(prefs=PREFS[:3]))), "missing_pref"),
    (zipped(encoded(document())), None),
    (zipped(encoded(document(), wrap=True), {"assets/photo.jpg": b"\x00\x01"}), None),
])
def test_decode_file_reasons(content, reason):
    assert backups.decode_file(content)[0] == reason


def test_decode_on_spark(spark):
    files = spark.createDataFrame([
        ("/landing/journal/owner_id=1/backup_2024_06_30.journal", 1, zipped(encoded(document(), wrap=True))),
        ("/landing/journal/owner_id=2/backup_2024_06_30.journal", 2, zipped(b"broken")),
        ("/landing/journal/owner_id=3/backup_2024_06_29.journal", 3, zipped(encoded(document(dayEntries=[])))),
    ], "path string, owner_id bigint, content binary")
    chosen = backups.listing(files.selectExpr("*", "current_timestamp() AS modification_time",
                                              "length(content) AS length"))
    decoded = backups.decode(files, chosen)
    entries = backups.collection(decoded, "dayEntries").orderBy("owner_id", "id").collect()
    assert [(r.owner_id, r.id, r.note, r.tags) for r in entries] == [
        (1, 1, "café ☕", [3, 3]), (1, 2, None, None)]
    rejected = backups.rejects(decoded).collect()
    assert [(r.owner_id, r.reason) for r in rejected] == [(2, "bad_payload")]
    prefs = backups.collection(decoded, "prefs").where("owner_id = 1").orderBy("position").collect()
    assert [(p.position, p.key, p.value) for p in prefs] == [
        (0, "AUTO_BACKUP_IS_ON", "true"), (1, "LAST_DAYS_IN_ROWS_NUMBER", "3"),
        (2, "DAYS_IN_ROW_LONGEST_CHAIN", "9"), (3, "LAST_ENTRY_CREATION_TIME", "1704067200000")]


def test_backup_day_names(spark):
    names = ["backup_2024_06_30.journal", "backup_2024_02_30.journal", "backup_2024_6_30.journal",
             "Backup_2024_06_30.journal", "backup_2024_06_30.journal.tmp", "notes.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(backups.backup_day(df.n)).collect()]
    assert str(got[0]) == "2024-06-30" and got[1:] == [None] * 5


def test_archive_round_trip(spark):
    """Archived collections read back equal the decoded collections."""
    from lifelog.plans.journal_load import archive_root, archive_snapshots, read_archive
    from lifelog.sources.backups import collection, decoded_backups
    from tests.conftest import data_root
    from tests.frames import spark_rows

    root = data_root("sf0.001")
    stamp = "20240701_0000"
    summary = archive_snapshots(spark, root, stamp=stamp)
    assert summary.count() > 0
    decoded = decoded_backups(spark, root)
    for key in ("dayEntries", "prefs", "goals"):
        want = collection(decoded, key)
        got = read_archive(spark, archive_root(spark, root), key, stamp).select(*want.columns)
        assert spark_rows(got) == spark_rows(want)


def test_archive_holds_one_folder_per_owner_and_minute(spark, scratch):
    """A rerun in the same minute replaces its own copy; another minute gets a new one."""
    from lifelog.plans.journal_load import archive_root, archive_snapshots, read_archive

    name = "backup_2024_06_30.journal"
    files = [landed.backup_row(o, name, landed.backup(tags=[{"id": i} for i in range(o)])) for o in (1, 2)]
    root = landed.write_landed(spark, scratch, backup_files=files)
    want = [(1, "prefs", 4), (1, "tags", 1), (2, "prefs", 4), (2, "tags", 2)]
    for stamp in ("20240701_0000", "20240701_0000", "20240701_0001"):
        found = archive_snapshots(spark, root, stamp=stamp)
        assert sorted((r.owner_id, r.collection, r.rows) for r in found.collect()) == want
    archive = archive_root(spark, root)
    assert read_archive(spark, archive, "tags").count() == 6
    folders = {f.rsplit("/", 1)[0].split("snapshot_archive/")[1].split("/", 1)[1] for f in spark.read.text(archive).inputFiles()}
    assert folders == {f"snapshot=20240701_000{m}/owner_id={o}" for m in (0, 1) for o in (1, 2)}


def test_decoded_texts_are_passed_on_in_pieces():
    """A batch of many backups never lies decoded in memory as a whole."""
    note = "x" * (backups.MOST_HELD // 2)
    content = landed.backup(dayEntries=[{"id": 1, "note": note}])
    batch = pd.DataFrame({"path": list("abcde"), "owner_id": 1, "file_name": "f", "content": [content] * 4 + [b"broken"]})
    pieces = list(backups._decode_batches(iter([batch])))
    assert [list(p["path"]) for p in pieces] == [["a", "b"], ["c", "d"], ["e"]]
    assert list(pieces[2]["reason"]) == ["not_zip"]


def test_any_damage_to_a_compressed_backup_is_a_reject():
    """Every single flipped byte of a made-up compressed backup gives a reason or a document."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("backup.journal", encoded(document()))
    whole = buf.getvalue()
    reasons = {backups.decode_file(whole[:i] + bytes([whole[i] ^ 0xFF]) + whole[i + 1:])[0] for i in range(len(whole))}
    assert "not_zip" in reasons
    assert backups.decode_file(zipped(encoded(document(prefs=[{"key": ["a"]}, *PREFS]))))[0] is None
