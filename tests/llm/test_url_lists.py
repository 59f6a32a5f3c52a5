"""Tests for matching captures to the URL list entries valid at fetch time. Lists are synthetic."""

import random
from datetime import datetime, timedelta, timezone

from farebook.llm.url_lists import match_captures_to_lists, validity_intervals
from tests.support import assert_same_rows

ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "at int, url string, fetched_at timestamp, pattern string"


def hour(offset):
    if offset is not None:
        return datetime(1969, 12, 25, tzinfo=timezone.utc) + timedelta(hours=offset)
    return None


def get_verdicts(frame, entries, captures):
    """Return the matched pattern and blocked flag for each capture, in input order."""
    log_df = frame(
        ENTRY_SCHEMA,
        *((*entry[:3], hour(entry[3]), hour(entry[4])) for entry in entries),
    )
    rows = [
        (i, url, hour(fetch_hour), "clash")
        for i, (url, fetch_hour) in enumerate(captures)
    ]
    verdicts_df = match_captures_to_lists(
        frame(CAPTURE_SCHEMA, *rows), validity_intervals(log_df)
    )
    return [(row.pattern, row.blocked) for row in verdicts_df.orderBy("at").collect()]


def test_most_specific_active_entry_takes_precedence(frame):
    entries = [
        ("spam", "Bad.Example", "block", 10, None),
        ("spam", "*.bad.example.", "block", 10, 12),
        ("spam", "bad.example", "remove", 20, None),
        ("spam", "bad.example", "remove", 30, None),
        ("spam", "bad.example", " BLOCK ", 30, 40),
        (None, "https://bad.example/docs/", "allow", 0, None),
        ("appeal", "bad.example", "allow", 35, 45),
        ("spam", "0.0.1", "block", 0, None),
        ("spam", "good.example", "block", 5, 5),
        ("spam", "good.example", "ponder", 0, None),
        ("spam", "good.example", "block", None, None),
        ("spam", None, "block", 0, None),
        ("spam", "", "block", 0, None),
    ]
    cases = [
        ("http://bad.example/", 9.999, None, False),
        ("http://bad.example/", 10, "bad.example", True),
        ("http://bad.example/", 10, "bad.example", True),
        ("HTTPS://good.example@WWW.bad.example.:8080?x=/docs", 19, "bad.example", True),
        ("http://bad.example/", 20, None, False),
        ("http://bad.example/", 36, "bad.example", True),
        ("http://bad.example/", 40, "bad.example", False),
        ("http://m.bad.example/docs/" + "a/" * 20_000, 15, "bad.example/docs", False),
        ("http://bad.example/docsets", 15, "bad.example", True),
        ("http://notbad.example/bad.example", 15, None, False),
        ("http://10.0.0.1/", 15, None, False),
        ("http://good.example/", 5, None, False),
        ("http://bad.example/", None, None, False),
        (None, 15, None, False),
        ("", 15, None, False),
    ]
    assert get_verdicts(frame, entries, [case[:2] for case in cases]) == [
        case[2:] for case in cases
    ]


def test_pattern_with_long_history_matches_log_replay(frame):
    rng = random.Random(1)
    entries = [
        (
            "one",
            "hot.example",
            rng.choice(["block", "allow", "remove"]),
            start,
            rng.choice(ends),
        )
        for start in sorted(rng.sample(range(3_000), 400))
        for ends in [[None, start + 0.001, start + 3, start + 10_000]]
    ]
    fetch_hours = [
        rng.choice([rng.randrange(-5, 3_100), rng.uniform(0, 3_000)])
        for _ in range(600)
    ]

    def replay(fetch_hour):
        prior_entries = [entry[2:] for entry in entries if entry[3] <= fetch_hour]
        action, _, expiry = prior_entries[-1] if prior_entries else ("remove", 0, None)
        is_active = action != "remove" and (expiry is None or fetch_hour < expiry)
        return ("hot.example", action == "block") if is_active else (None, False)

    captures = [("https://hot.example/page", fetch_hour) for fetch_hour in fetch_hours]
    assert get_verdicts(frame, entries, captures) == [
        replay(fetch_hour) for fetch_hour in fetch_hours
    ]


def test_later_entry_in_same_list_closes_validity_interval(frame):
    entries = [("a", "block", 1), ("b", "block", 2), ("a", "allow", 3)]
    rows = [
        (name, "x.example", action, hour(start), None)
        for name, action, start in entries
    ]
    log_df = frame(ENTRY_SCHEMA, *rows)
    durations_df = validity_intervals(log_df).selectExpr(
        "list_name", "action", "timestampdiff(HOUR, valid_from, valid_until)"
    )
    assert_same_rows(
        durations_df, [("a", "block", 2), ("a", "allow", None), ("b", "block", None)]
    )


def test_blocks_nothing_when_either_input_is_empty(frame):
    assert get_verdicts(frame, [], [("http://a.example/", 1)]) == [(None, False)]
    assert get_verdicts(frame, [("spam", "a.example", "block", 0, None)], []) == []
