"""All sites, blocklists and allowlists in these tests are synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tallyframe.llm.url_filter import (
    drop_blocked,
    judge_captures,
    build_validity_intervals,
)
from tests.compare import assert_rows_equal, get_physical_plan

CHANGES_SCHEMA = "list_name string, verdict string, pattern string, action string, changed_at timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
HOSTS = ["a.test", "www.a.test", "x.www.a.test", "ba.test"]
PATHS = ["", "/p", "/p/q", "/pq"]


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def active_entries(changes, host, path, as_of):
    """Replay the change log through `as_of` and yield the active entries matching the URL."""
    is_active_by_entry = {}
    for *entry, action, changed_at in sorted(
        changes, key=lambda change: (change[4], change[3])
    ):
        if changed_at <= as_of:
            is_active_by_entry[tuple(entry)] = action == "add"
    for (list_name, verdict, pattern), is_active in is_active_by_entry.items():
        domain, slash, path_prefix = pattern.partition("/")
        matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{path_prefix}/"
        )
        if is_active and matches_url:
            yield -len(domain), -len(
                path_prefix
            ), verdict != "block", list_name, pattern


@pytest.mark.parametrize("rows_per_task", [200_000, 10])
def test_blocked_flags_match_change_log_replay(table, spread_out, rows_per_task):
    choice = random.Random(1).choice
    changes = [
        (
            choice("mn"),
            choice(["block", "allow"]),
            choice(HOSTS) + choice(PATHS),
            choice(["add", "remove"]),
        )
        + (day(choice(range(1, 30))),)
        for _ in range(900)
    ]
    captures, expected = [], []
    for host, path, fetched_at in (
        (h, p, day(d)) for h in HOSTS for p in PATHS for d in range(32)
    ):
        matches = sorted(active_entries(changes, host, path, fetched_at))
        _, _, is_allowed, list_name, pattern = (
            matches[0] if matches else (0, 0, True, None, None)
        )
        captures.append((f"https://{host}{path}", fetched_at))
        expected.append(
            (*captures[-1], not is_allowed, len(matches), list_name, pattern)
        )
    intervals_df = build_validity_intervals(table(CHANGES_SCHEMA, changes))
    flagged_df = judge_captures(
        table(CAPTURES_SCHEMA, captures), intervals_df, rows_per_task=rows_per_task
    )
    columns = [
        "url",
        "fetched_at",
        "blocked",
        "n_active",
        "entry.list_name",
        "entry.target",
    ]
    assert_rows_equal(flagged_df.select(*columns), expected)
    assert "Python" not in get_physical_plan(
        flagged_df
    ) and "NestedLoop" not in get_physical_plan(flagged_df)


def test_builds_validity_intervals_from_change_log(table):
    history = [
        ("remove", 0),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("add", 3),
        ("add", 5),
    ]
    history += [
        ("add", 20),
        ("add", 40),
        ("remove", 41),
        ("add", 42),
        ("remove", 43),
        ("add", 44),
    ]
    changes = [("l", "block", "*.A.test/p/", action, day(d)) for action, d in history]
    invalid_changes = [
        (None, "block", "b.test", "add", day(1)),
        ("l", "maybe", "b.test", "add", day(1)),
        ("l", "block", "/p", "add", day(1)),
        ("l", "block", None, "add", day(1)),
        ("l", "block", "b.test", "add", None),
    ]
    periods = [(day(1), day(3)), (day(5), day(41)), (day(42), day(43)), (day(44), None)]
    expected = [("a.test/p", "l", "block", *period) for period in periods]
    assert_rows_equal(
        build_validity_intervals(table(CHANGES_SCHEMA, changes + invalid_changes)),
        expected,
    )


def test_handles_url_variants_edge_case_rows_and_column_name_conflicts(table):
    intervals_df = build_validity_intervals(
        table(CHANGES_SCHEMA, [("l", "block", "a.test/p", "add", day(1))])
    )
    blocked_urls = [
        "HTTP://user:pw@WWW.A.Test.:8080//p/?q#f",
        "a.test/p",
        "a.test/p",
        "//a.test/p#x",
    ]
    blocked_urls.append("http://" + "x." * 50_000 + "a.test" + "/p" * 50_000)
    allowed_urls = [
        "http://a.test/P",
        "http://a.test@b.test/p",
        "http://b.test/?u=@a.test/p",
        "",
        None,
    ]
    allowed_rows = [(url, day(2)) for url in allowed_urls] + [
        ("a.test/p", None),
        ("a.test/p", day(0)),
    ]
    captures_df = table(
        CAPTURES_SCHEMA, allowed_rows + [(url, day(2)) for url in blocked_urls]
    )
    conflicting_df = captures_df.withColumns(
        {"blocked": lit("own"), "_capture": lit(1)}
    )
    assert_rows_equal(
        drop_blocked(conflicting_df, intervals_df),
        [(*row, "own", 1) for row in allowed_rows],
    )
    assert judge_captures(conflicting_df, intervals_df).filter(
        "blocked"
    ).count() == len(blocked_urls)


def test_handles_empty_tables(table):
    intervals_df = build_validity_intervals(table(CHANGES_SCHEMA, []))
    assert (
        drop_blocked(table(CAPTURES_SCHEMA, [("a.test", day(1))]), intervals_df).count()
        == 1
    )
    assert judge_captures(table(CAPTURES_SCHEMA, []), intervals_df).collect() == []
