"""Test the temporal URL list join against a replay of all entries per capture. Hosts are fake."""

import posixpath
import random
from datetime import date, datetime, timedelta, timezone
from itertools import product
from urllib.parse import unquote

from pixelmill.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.llm import made_up
from tests.support.executions import watch

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def make_timestamp(days: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def judge(spark, captures: list[tuple], entries: list[tuple]):
    dfs = (
        spark.createDataFrame(*args)
        for args in ((captures, CAPTURE_SCHEMA), (entries, ENTRY_SCHEMA))
    )
    captures, entries = map(made_up.with_clashing_columns, dfs)
    return flag_blocked_captures(captures, build_validity_intervals(entries))


def evaluate_url_rules(
    entries: list[tuple], host: str, path: str, as_of_date: date
) -> bool:
    def sort_key(entry: tuple) -> tuple:
        return (
            entry[3],
            ["remove", "allow", "block"].index(entry[2]),
            entry[4] or date.max,
        )

    latest_entries = {
        entry[:2]: entry
        for entry in sorted(entries, key=sort_key)
        if entry[3] <= as_of_date
    }
    matching_rules = []
    for _, pattern, action, _, expires_on in latest_entries.values():
        domain, _, path_prefix = pattern.partition("/")
        path_matches = not path_prefix or f"{path}/".startswith(f"{path_prefix}/")
        url_matches = path_matches and f".{host}".endswith(f".{domain}")
        if url_matches and action != "remove" and as_of_date < (expires_on or date.max):
            matching_rules.append((len(domain), len(path_prefix), action == "block"))
    return max(matching_rules, default=[False])[-1]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "*.Bad.test", "block", day(1), None),
        ("spam", "bad.test", "remove", day(5), None),
        ("spam", "https://bad.test/", "block", day(9), day(12)),
        ("spam", "bad.test", "remove", day(9), None),
        ("spam", "bad.test", "allow", day(20), None),
        ("spam", "bad.test", "allow", day(20), None),
        ("spam", "expired.test", "block", day(3), day(2)),
        *(
            (None, "x.test", "block", day(0), None),
            ("spam", None, "block", day(0), None),
        ),
        *(
            ("spam", "x.test", None, day(0), None),
            ("spam", "x.test", "block", None, None),
        ),
    ]
    assert set(
        build_validity_intervals(spark.createDataFrame(entries, ENTRY_SCHEMA)).collect()
    ) == {
        ("spam", "bad.test", "block", day(1), day(5)),
        ("spam", "bad.test", "block", day(9), day(12)),
        ("spam", "bad.test", "allow", day(20), None),
    }


def test_blocked_flags_match_reference_implementation(spark):
    rng = random.Random(0)
    hosts = ["a.test", "w.a.test", "x.w.a.test", "ba.test"]
    paths = ["", "p", "p/q", "pq", "p/q/r"]
    entries = [
        (
            rng.choice(["one", "two"]),
            f"{rng.choice(hosts)}/{rng.choice(paths[:3])}".rstrip("/"),
            rng.choice(["block", "allow", "remove"]),
            day(rng.randrange(30)),
            rng.choice([None, day(rng.randrange(40))]),
        )
        for _ in range(120)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.uniform(-2, 42)) for _ in range(1500)
    ]
    captures = [
        (i, f"https://{h}/{p}?x=1", make_timestamp(t))
        for i, (h, p, t) in enumerate(fetches)
    ]
    expected = {
        i: evaluate_url_rules(entries, h, p, make_timestamp(t).date())
        for i, (h, p, t) in enumerate(fetches)
    }
    assert (
        dict(judge(spark, captures, entries).select("page_id", "blocked").collect())
        == expected
    )
    assert 300 < sum(expected.values()) < 1200


def test_handles_url_variants_interval_boundaries_and_malformed_captures(spark):
    entries = [
        ("spam", "bad.test/a b", "block", day(1), day(2)),
        ("addresses", "[::1]", "block", day(0), None),
    ]
    blocked = [
        (1, "HTTP://user:pw@WWW.Bad.Test.:8080//a%20b/c#top", make_timestamp(1)),
        (
            2,
            "bad.test/a%20b" + "/deep" * 20_000,
            make_timestamp(2) - timedelta(microseconds=1),
        ),
        *[(None, "http://[::1]:80/%zz", make_timestamp(5))] * 2,
    ]
    allowed = [
        (3, "http://bad.test/a%20b", make_timestamp(2)),
        (4, "http://bad.test/a%20b", None),
        (5, "http://bad.test@good.test/a%20b", make_timestamp(1)),
        *(
            (6, url, make_timestamp(1))
            for url in (None, "", "://", "http://good.test/?u=bad.test/a%20b")
        ),
    ]
    rows = judge(spark, blocked + allowed, entries).filter("visit = 'theirs'").collect()
    assert len(rows) == len(blocked + allowed)
    assert sorted(row.url for row in rows if row.blocked) == sorted(
        url for _, url, _ in blocked
    )


def test_resolves_dot_segments_before_matching_rules(spark):
    entries = [
        ("spam", "a.test/bad", "block", day(0), None),
        ("spam", "a.test/bad/./fine", "allow", day(0), None),
    ]
    paths = list(map("/".join, product(["bad", "fine", ".", "..", "%2E%2e"], repeat=4)))
    captures = [
        (i, f"http://a.test/{path}", make_timestamp(1)) for i, path in enumerate(paths)
    ]
    resolved = (posixpath.normpath(f"/{unquote(path)}") + "/" for path in paths)
    expected = [
        path.startswith("/bad/") and not path.startswith("/bad/fine/")
        for path in resolved
    ]
    actual = judge(spark, captures, entries).select("page_id", "blocked").collect()
    assert dict(actual) == dict(enumerate(expected))


def test_hot_url_does_not_cause_task_skew(spark, session_settings):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    url_expr = "concat('http://hot.test/', if(id % 2 = 0, 0, id)) url"
    captures_df = spark.range(20_000).selectExpr(
        "id page_id", url_expr, "timestamp'2024-06-01' fetched_at"
    )
    entries_df = spark.createDataFrame(
        [("spam", "hot.test", "block", day(0), None)], ENTRY_SCHEMA
    )
    with watch(spark) as executions:
        flagged_df = flag_blocked_captures(
            captures_df, build_validity_intervals(entries_df)
        )
        assert flagged_df.filter("blocked").count() == 20_000
    assert executions.most_rows_in_a_task() < 4000


def test_empty_tables(spark):
    assert judge(spark, [], [("spam", "a.test", "block", day(0), None)]).collect() == []
    assert judge(spark, [(1, "a.test", make_timestamp(0))], []).select(
        "blocked"
    ).collect() == [(False,)]
