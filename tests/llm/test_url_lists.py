import random
from datetime import datetime, timedelta

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillflow.llm.url_lists import classify_captures, validity_intervals


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 3, 1, 2, 30) + timedelta(offset)


def create_entries_df(spark, rows):
    timestamped_rows = [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    schema = "pattern string, action string, category string, listed_at timestamp_ntz, expires_at timestamp_ntz"
    return create_df(spark, timestamped_rows, schema)


def create_captures_df(spark, rows):
    return create_df(
        spark,
        [(url, day(fetch_day)) for url, fetch_day, *_ in rows],
        "url string, fetched_at timestamp_ntz",
    )


URL_LIST_ENTRIES = [
    ("bad.example", "block", "first", 10, None),
    ("bad.example", "block", "first", 10, None),
    ("BAD.example.", "remove", None, 20, None),
    ("*.bad.example", "Block", "second", 30, 40),
    ("bad.example", "allow", "tied", 30, None),
    ("https://bad.example/help/", "allow", "help", 15, None),
    ("ok.bad.example", "allow", "subdomain", 0, None),
    ("stale.example", "block", "expired at once", 5, 5),
    (None, "block", "no pattern", 0, None),
    ("", "block", "no host", 0, None),
    ("other.example", "block", "no date", None, None),
    ("other.example", None, "no action", 0, None),
]


def test_builds_validity_intervals_from_entries(spark):
    expected = [
        ("bad.example", "block", "first", day(10), day(20)),
        ("bad.example", "block", "second", day(30), day(40)),
        ("bad.example/help", "allow", "help", day(15), None),
        ("ok.bad.example", "allow", "subdomain", day(0), None),
    ]
    assert_same_rows(
        validity_intervals(create_entries_df(spark, URL_LIST_ENTRIES)), expected
    )


def test_classifies_captures_as_of_fetch_time(spark):
    cases = [
        ("http://bad.example", fetch_day, category)
        for fetch_day, category in [(9, None), (10, "first"), (19, "first")]
    ]
    cases += [
        ("http://bad.example/", fetch_day, category)
        for fetch_day, category in [(20, None), (30, "second"), (40, None)]
    ]
    cases += [
        # The username and password are dummy credentials.
        (
            "HTTPS://me:secret@a.b.c.Bad.Example.:8080/x?u=//ok.bad.example#y",
            12,
            "first",
        ),
        ("bad.example/help/page", 12, "first"),
        ("bad.example/help/page", 16, "help"),
        ("bad.example/help/page", 16, "help"),
        ("bad.example/helpless", 16, "first"),
        ("http://ok.bad.example/help", 16, "subdomain"),
        (f"http://{'a.' * 20_000}bad.example{'/b' * 20_000}", 12, "first"),
        ("http://notbad.example", 12, None),
        ("http://bad.example.org/@bad.example", 12, None),
        ("http://other.example", 12, None),
        ("http://bad.example", None, None),
        (None, 12, None),
        ("", 12, None),
    ]
    result = classify_captures(
        with_conflicting_columns(create_captures_df(spark, cases), "action", "blocked"),
        create_entries_df(spark, URL_LIST_ENTRIES),
    ).collect()
    assert_same_rows(
        [(row.url, row.fetched_at, row.category, row.blocked) for row in result],
        [
            (url, day(fetch_day), category, category in ("first", "second"))
            for url, fetch_day, category in cases
        ],
    )
    assert_conflicting_columns_preserved(result)


def test_skewed_host_with_long_history(spark_at_scale):
    rng = random.Random(0)
    history = [
        (
            "hot.example",
            rng.choice(["block", "allow", "remove"]),
            str(listed_day),
            listed_day,
            rng.choice([None, listed_day + 2]),
        )
        for listed_day in sorted(rng.sample(range(1_000), 300))
    ]

    def get_category_as_of(fetch_day: int) -> str | None:
        _, action, category, _, expiry = [
            (None, "remove", None, 0, 0),
            *(e for e in history if e[3] <= fetch_day),
        ][-1]
        return (
            category
            if action != "remove" and (expiry is None or fetch_day < expiry)
            else None
        )

    rows = [(f"http://hot.example/{i}", rng.randrange(1_000)) for i in range(2_000)]
    classified_df = classify_captures(
        create_captures_df(spark_at_scale, rows),
        create_entries_df(spark_at_scale, history),
    )
    assert_same_rows(
        classified_df.select("url", "category"),
        [(url, get_category_as_of(fetch_day)) for url, fetch_day in rows],
    )


def test_empty_inputs(spark):
    assert (
        classify_captures(
            create_captures_df(spark, []), create_entries_df(spark, URL_LIST_ENTRIES)
        ).collect()
        == []
    )
    assert (
        classify_captures(
            create_captures_df(spark, [("bad.example", 12)]),
            create_entries_df(spark, []),
        )
        .first()
        .blocked
        is False
    )
