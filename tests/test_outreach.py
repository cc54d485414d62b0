"""Audience, gifts after broadcasts and giving gaps: against SQL, and by hand."""

from collections import defaultdict

import pytest

from supporter_analytics.plans import giving, outreach

from compare import assert_same_rows, duck_for


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    ("run_next_broadcast_audience", "NEXT_BROADCAST_AUDIENCE_SQL"),
    ("run_gifts_after_broadcasts", "GIFTS_AFTER_BROADCASTS_SQL"),
])
def test_matches_duckdb_statement(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same_rows(getattr(outreach, job)(spark, folder), duck_for(folder), getattr(outreach, sql))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_giving_gaps_by_hand(spark, request, folder):
    folder = request.getfixturevalue(folder)
    days = defaultdict(set)
    for vanid, received in duck_for(folder).sql(
        "select vanid, datereceived from contributions where contributionstatusid = 6 and datecanceled is null").fetchall():
        days[vanid].add(received.date())
    rows = giving.run_donor_giving_gaps(spark, folder).collect()
    assert {r.vanid for r in rows} == {v for v, d in days.items() if len(d) > 1} != set()
    for r in rows:
        own = sorted(days[r.vanid])
        gaps = {(b - a).days: (a, b) for a, b in zip(own, own[1:])}
        assert (r.gift_days, r.longest_gap_days, r.last_gift_day) == (len(own), max(gaps), own[-1])
        assert (r.gap_to - r.gap_from).days == max(gaps) and own.index(r.gap_to) == own.index(r.gap_from) + 1
    assert [r.longest_gap_days for r in rows] == sorted((r.longest_gap_days for r in rows), reverse=True)
