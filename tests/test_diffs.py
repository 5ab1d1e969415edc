"""Golden cases for the recursive body diff."""

from ledgerfold.plans.diffs import diff_bodies


def test_diff_reports_changes_additions_and_removals():
    # Made-up bodies for the test.
    old = '{"filing": {"header": {"name": "x"}, "changeOfAddress": {"offices": {"registeredOffice": {"city": "A"}}}, ' \
          '"parties": [{"id": 1, "n": "a"}, {"id": 2, "n": "b"}]}}'
    new = '{"filing": {"header": {"name": "y"}, "changeOfAddress": {"offices": {"registeredOffice": {"city": "B"}}}, ' \
          '"parties": [{"id": 1, "n": "z"}, {"id": 3, "n": "c"}], "correction": {"comment": "fix"}}}'
    got = diff_bodies(old, new)
    assert ("/filing/changeOfAddress/offices/registeredOffice/city", '"A"', '"B"') in got
    assert ("/filing/parties/0/n", '"a"', '"z"') in got
    assert ("/filing/parties", None, '{"id": 3, "n": "c"}') in got
    assert ("/filing/parties", '{"id": 2, "n": "b"}', None) in got
    assert not any(p.startswith("/filing/header") or p.startswith("/filing/correction") for p, _, _ in got)


def test_diff_of_malformed_bodies_is_empty():
    assert diff_bodies("{bad", '{"filing": {}}') == []
    assert diff_bodies(None, None) == []
