"""Entry versions, the owner calendar and note words on hand-made tables."""

from datetime import date

from lifelog.operators.calendar import calendar_report
from lifelog.operators.history import backfill_history
from lifelog.operators.notes import note_words
from tests.landed import backup, backup_row, ms, write_landed


def name(day):
    return f"backup_2024_01_{day:02d}.journal"


def test_an_entry_that_changes_vanishes_and_returns(spark, scratch):
    entry = lambda day, id, **values: {"owner_id": 1, "backup_name": name(day), "id": id, "datetime": 5, "mood": 2, "tags": [1, 2]} | values
    element = lambda id, **values: {"id": id, "datetime": 5, "mood": 2, "tags": [1, 2]} | values
    landed = [entry(1, 7), entry(1, 7), entry(1, 8, note=None), entry(1, 9), entry(3, 7, note="new"), entry(3, 8, note=""), entry(3, 9, tags=[2, 1]),
              {"owner_id": 2, "backup_name": name(1), "id": 7}]
    files = [
        backup_row(1, name(2), backup(dayEntries=[element(7), element(8), element(9), element(9, mood=4)])),
        backup_row(1, name(3), backup(dayEntries=[element(7, note="a landed snapshot counts first")])),
        backup_row(1, name(4), backup()),  # no entries at all
        backup_row(1, name(5), backup(dayEntries=[element(7, note="new")])),
        backup_row(1, name(6), b"broken"),
        backup_row(1, "notes.txt", backup()),
        backup_row(3, name(2), backup(dayEntries=[element(1)])),
        backup_row(3, "old/" + name(2), backup(dayEntries=[element(2)])),
    ]
    found = backfill_history(spark, write_landed(spark, scratch, journal_entries=landed, backup_files=files))
    assert sorted(map(tuple, found.collect())) == [
        (1, 7, name(1), name(2), "changed"), (1, 7, name(3), name(3), "deleted"), (1, 7, name(5), name(5), "current"),
        (1, 8, name(1), name(2), "changed"), (1, 8, name(3), name(3), "deleted"),
        (1, 9, name(1), name(2), "changed"), (1, 9, name(3), name(3), "deleted"),
        (2, 7, name(1), name(1), "current"), (3, 2, name(2), name(2), "current")]


def test_gaps_between_entry_days(spark, scratch):
    days = {1: ["2024-06-27", "2024-06-27", "2024-06-30"], 2: ["2017-12-31", "2024-07-02"], 3: ["2024-07-01", "2017-12-31"]}
    entries = [{"owner_id": o, "backup_name": name(1), "id": i, "datetime": ms(d)} for o, ds in days.items() for i, d in enumerate(ds)]
    entries.append({"owner_id": 4, "backup_name": name(1), "id": 1, "datetime": 0})
    found = calendar_report(spark, write_landed(spark, scratch, journal_entries=entries)).collect()
    assert sorted(map(tuple, found)) == [
        (1, date(2024, 6, 27), 2, 0), (1, date(2024, 6, 28), 0, 2), (1, date(2024, 6, 29), 0, 2),
        (1, date(2024, 6, 30), 1, 0), (1, date(2024, 7, 1), 0, 1), (3, date(2024, 7, 1), 1, 0)]


def test_words_by_letters_and_marks(spark, scratch):
    notes = [(1, "Café!", "café CAFÉ\nit's 2nd"), (2, None, "cafe"), (3, "", None), (2, "नमस्ते", " 7 ☕ "), (9, "unknown mood", None), (4, "café", None)]
    entries = [{"owner_id": 1, "backup_name": name(1), "id": i, "datetime": 0, "mood": m, "note_title": t, "note": n} for i, (m, t, n) in enumerate(notes)]
    moods = [{"owner_id": 1, "backup_name": name(1), "id": m, "mood_group_id": g} for m, g in ((1, 1), (2, 2), (3, 5), (4, 6))]
    found = note_words(spark, write_landed(spark, scratch, journal_entries=entries, journal_moods=moods)).collect()
    want = {"café": 5, "it": 5, "s": 5, "nd": 5, "cafe": 4, "नमस्ते": 4}
    assert {r.word: (r.entries, r.avg_mood, r.owner_avg) for r in found} == {w: (1, m, 14 / 4) for w, m in want.items()}
