"""Importing real files, made up for the tests, in one run and as they arrive."""

import json
import os

from lifelog.catalog import QUERIES
from lifelog.sources import backups, files
from tests.frames import spark_rows
from tests.landed import PREFS, backup, ms, write_landed

NIGHT = {"logId": 1, "dateOfSleep": "2024-06-08", "startTime": "2024-06-08T00:10:00.000", "endTime": "2024-06-08T07:10:00.000", "duration": 25_200_000}


def put(folder, owner, name, content):
    os.makedirs(f"{folder}/owner_id={owner}", exist_ok=True)
    with open(f"{folder}/owner_id={owner}/{name}", "wb") as file:
        file.write(content if isinstance(content, bytes) else json.dumps(content, indent=2).encode())


def test_files_report_and_land_their_records(spark, scratch):
    folder, target = f"{scratch}/in", f"{scratch}/out"
    entries = [{"id": i, "datetime": ms("2024-06-01"), "mood": 1, "tags": [i], "note": "é\n"} for i in range(3)]
    whole = {c: [] for c in backups.COLLECTIONS} | {"prefs": PREFS, "dayEntries": entries, "more": 1}
    put(folder, 1, "backup_2024_06_02.journal", backup(dayEntries=entries))
    put(folder, 1, "notes.txt", b"nothing")
    put(folder, 2, "backup_2024_06_02.json", whole)
    put(folder, 2, "backup_2024_06_03.journal", b"broken")
    report = lambda: sorted((r for r in map(tuple, files.import_folder(spark, folder, target, 2).collect()) if r[3] != 0), key=str)
    first = [(1, "backup_2024_06_02.journal", "dayEntries", 3, None), (1, "backup_2024_06_02.journal", "prefs", 4, None),
             (2, "backup_2024_06_02.json", "dayEntries", 3, None), (2, "backup_2024_06_02.json", "prefs", 4, None), (2, "backup_2024_06_03.journal", None, None, "not_zip")]
    assert report() == first
    put(folder, 3, "sleep_2024-06-09.json", {"sleep": [NIGHT, NIGHT]})
    put(folder, 3, "broken.json", b'{"sleep": [')
    put(folder, 3, "latin.json", b'{"sleep": [], "x": "\xe9"}')
    put(folder, 3, "backup_2024_06_02.json", {c: v for c, v in whole.items() if c != "goals"})
    bad = [(3, name, None, None, "bad_json") for name in ("backup_2024_06_02.json", "broken.json", "latin.json")]
    assert report() == first + bad + [(3, "sleep_2024-06-09.json", "sleep", 2, None)] == report()

    # What was landed serves the queries like tables that came another way.
    landed = [{"owner_id": o, "backup_name": "backup_2024_06_02.journal", **e} for o in (1, 2) for e in entries]
    want = write_landed(spark, f"{scratch}/want", journal_entries=landed)
    assert spark_rows(QUERIES["clean_entries"](spark, target)) == spark_rows(QUERIES["clean_entries"](spark, want))
    assert [(r.owner_id, r.duration_hours) for r in QUERIES["clean_sleep"](spark, target).collect()] == [(3, 7.0)]
