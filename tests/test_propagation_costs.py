"""Label propagation avoids shuffling per-user weights, and block size does not affect results."""

from __future__ import annotations

from featuretide.models import propagation
from tests.comparison import assert_same, count_shuffled_rows
from tests.rows import frame


def test_categories_shared_by_all_users_are_not_shuffled_per_user(spark, monkeypatch):
    num_users, num_categories, results = 1000, 100, []
    rows = [
        (f"u{n}", f"known {n % num_categories}", f"kind {n % num_categories}")
        for n in range(num_users)
    ]
    rows += [
        (f"u{n}", item, "Unknown")
        for n in range(num_users)
        for item in ("viral", f"new {n % 7}")
    ]
    events = frame(spark, "user_id string, content_id string, category string", rows)

    def propagate():
        results.append(propagation.propagate_categories(events, iterations=2).toArrow())

    assert 0 < count_shuffled_rows(spark, propagate) < num_users * num_categories / 2
    assert len(results[0]) == 8 * num_categories
    monkeypatch.setattr(propagation, "LINKS_PER_BLOCK", 700)
    propagate()
    assert_same(*results)
