"""Groups of contacts that share a phone number or address, against a plain search over all contacts."""

import re
from collections import Counter, defaultdict

import pytest

from supporter_analytics.plans import supporters

from compare import duck_for


def _groups(contacts, subscriptions) -> dict:
    """Each contact's smallest relative, found by walking from contact to contact."""
    reached = defaultdict(set)
    for vanid, phone in contacts:
        digits = re.sub("[^0-9]", "", phone or "")
        digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
        if len(digits) == 10:
            reached[digits].add(vanid)
    known = {vanid for vanid, _ in contacts}
    for vanid, email in subscriptions:
        if vanid in known and "@" in (email or ""):
            reached["".join(c.lower() if c.isascii() else c for c in email.strip(" "))].add(vanid)
    near = defaultdict(set)
    for people in reached.values():
        for vanid in people:
            near[vanid] |= people
    found = {}
    for vanid in sorted(near):
        todo = [vanid]
        while todo:
            if (one := todo.pop()) not in found:
                found[one] = vanid
                todo += near[one]
    sizes = Counter(found.values())
    return {v: (g, sizes[g]) for v, g in found.items() if sizes[g] > 1}


def _result(df) -> dict:
    rows = df.collect()
    assert len({r.vanid for r in rows}) == len(rows)
    return {r.vanid: (r.group_id, r.group_size) for r in rows}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_groups_equal_a_plain_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck_for(folder)
    expected = _groups(con.sql("select vanid, phone from contacts").fetchall(), con.sql("select vanid, email from email_subscriptions").fetchall())
    assert _result(supporters.run_contact_duplicates(spark, folder)) == expected


def test_links_by_hand(spark):
    """Made-up contacts: a chain over phone and address, a shared switchboard, and values that link nobody."""
    contacts = [(9, "1 (212) 555-0100"), (4, "212.555.0100"), (7, None), (1, "555-0100"), (2, "555-0100"), (3, None)]
    contacts += [(100 + i, "+1 646 555 0199") for i in range(200)]
    emails = [(4, " Ann@Example.org"), (7, "ann@example.org "), (3, "none"), (1, "none"), (50, "x@example.org"), (3, "x@example.org"), (None, "ann@example.org")]
    found = _result(supporters.contact_duplicates(
        spark.createDataFrame(contacts, "vanid long, phone string"), spark.createDataFrame(emails, "vanid long, email string")))
    assert found == {v: (4, 3) for v in (4, 7, 9)} | {100 + i: (100, 200) for i in range(200)}
