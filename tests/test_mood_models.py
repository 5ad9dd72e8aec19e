"""Mood models against dense algebra and a search over every cut, and on hand-made tables."""

from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest

from lifelog.operators.mood_models import fit_effects, mood_drivers, mood_periods, period_starts
from tests.landed import ms, write_landed

NAME = "backup_2024_06_30.journal"
MOODS = [{"owner_id": o, "backup_name": NAME, "id": m, "mood_group_id": m} for o in (1, 2) for m in range(1, 7)]


def entry(owner, id, day, mood, tags=None):
    return {"owner_id": owner, "backup_name": NAME, "id": id, "datetime": ms(day), "mood": mood, "tags": tags}


@pytest.mark.parametrize("seed", range(6))
def test_effects_equal_a_dense_solution(seed):
    random = np.random.default_rng(seed)
    held = random.random((random.integers(1, 300), random.integers(1, 60))) < random.random()
    held[0] = True  # every factor occurs
    mood = random.uniform(1, 5, len(held))
    x = held - held.mean(0)
    want = np.linalg.solve(x.T @ x + np.eye(held.shape[1]), x.T @ (mood - mood.mean()))
    assert np.allclose(fit_effects(*np.nonzero(held), mood), want, atol=1e-6)


@pytest.mark.parametrize("seed", range(40))
def test_periods_cost_no_more_than_any_cut(seed):
    random = np.random.default_rng(seed)
    mood, penalty = random.integers(1, 6, random.integers(1, 11)).astype(float), random.choice([0.0, 0.5, 2.0, 10.0])
    cost = lambda cuts: sum(((p - p.mean()) ** 2).sum() + penalty for p in np.split(mood, cuts))
    least = min(cost(cuts) for n in range(len(mood)) for cuts in combinations(range(1, len(mood)), n))
    first, *cuts = period_starts(mood, penalty)
    assert first == 0 and cost(cuts) == pytest.approx(least, abs=1e-9)


def test_a_lasting_change_splits_the_history(spark, scratch):
    days = [f"2024-{m:02d}-{d:02d}" for m in (1, 3) for d in range(1, 21)]
    entries = [entry(1, i, day, 5 if day < "2024-02" else 1) for i, day in enumerate(days)]
    entries += [entry(1, 100, "2024-02-10", 6), entry(1, 101, "2024-02-11", 9), entry(1, 102, days[0], 3)]  # unknown group, unknown mood, a second entry
    entries += [entry(2, 1, "2024-01-01", 2)]
    root = write_landed(spark, scratch, journal_entries=entries, journal_moods=MOODS)
    assert sorted(map(tuple, mood_periods(spark, root).collect())) == [
        (1, date(2024, 1, 1), date(2024, 1, 20), 20, pytest.approx(1.05)), (1, date(2024, 3, 1), date(2024, 3, 20), 20, 5.0),
        (2, date(2024, 1, 1), date(2024, 1, 1), 1, 4.0)]
    assert mood_periods(spark, root, penalty=1000).count() == 2


def test_factors_of_a_day_count_once(spark, scratch):
    tags = [{"owner_id": 1, "backup_name": NAME, "id": i, "name": n} for i, n in ((1, "run"), (2, "run"), (3, "Run"))]
    log = lambda start, end, hours: {"startTime": start, "endTime": end, "dateOfSleep": "2024-06-04", "duration": int(hours * 3_600_000)}
    nights = [log("2024-06-03T22:00:00.000", "2024-06-04T05:00:00.000", 7), log("2024-06-04T00:30:00.000", "2024-06-04T05:30:00.000", 5)]
    sleep = [{"owner_id": 1, "response_name": "sleep_2024-06-05.json", "fetched_at": datetime(2024, 6, 5), "sleep": nights}]
    entries = [entry(1, 1, "2024-06-03", 1, [1, 2, 99]), entry(1, 2, "2024-06-03", 3, [1]), entry(1, 3, "2024-06-04", 4, [3, 3]), entry(1, 4, "2024-06-05", 9, [1])]
    root = write_landed(spark, scratch, journal_entries=entries, journal_moods=MOODS, journal_tags=tags, sleep_responses=sleep)
    found = {(r.kind, r.factor): (r.days, r.effect) for r in mood_drivers(spark, root).collect()}
    # Two days, 4 and 2: with n factors against m, the fitted difference is 2 (n + m) / (n + m + 2), shared equally.
    up, down = 2 / 7, -2 / 7
    assert found == {key: (1, pytest.approx(value, abs=1e-5)) for key, value in {
        ("activity", "run"): up, ("weekday", "Monday"): up, ("activity", "Run"): down, ("weekday", "Tuesday"): down, ("sleep", "Good"): down}.items()}
