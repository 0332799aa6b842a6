"""Small test tables covering edge cases: nulls, ties, duplicates, cycles and boundary values.

All names, addresses, payloads and model replies are synthetic test data, and many are
intentionally malformed.
"""

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from dataproof.sources.tables import SCHEMAS
from tests.support import at, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)
ASSET_KEYS = [f"team/daily_{index}" for index in range(30)]
ASSET_KEYS += ["", "*", "Team/daily_1", "é/revenue", "😀", "ｚ"]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    '""',
    "back\\slash\\",
    "x\ny",
    "x\r\ny\r",
]
TEXTS += [
    "\n",
    " padded ",
    "#hash",
    "e\u0301",
    "é",
    "😀",
    "\t",
    '\\"',
    "\u2028",
    "z" * 20_000,
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "0.01", "0.02", "-5", "999.99", "1000", "9" * 16 + ".99"]),
]
CRONS = [None, None, *["0 9 * * *"] * 3, "0 12 * * *", "1 12 30 1 *", "0 0 29 2 *"]
CRONS += [
    "*/7 3-21/6 * * 7",
    "0 9 1,15 * 5",
    "0 9 */2 * 1",
    "5/2 * * * *",
    "0 9 * * 5-1",
    "",
    "a",
]
CRONS += [
    "*/0 * * * *",
    "0 0 31 2 *",
    "0 9 * * * *",
    "60 * * * *",
    "0,,1 9 * * *",
    "0 9 0 * *",
]
CRONS += [
    "*/99999999999 09 * * 0-7/7",
    "0 9 * *",
    "0 9 * * 1\n",
    "0 9 13 * */5",
    "٠ 9 * * *",
]
WORDS = [
    "disk",
    "full",
    "Crash",
    "on",
    "start",
    "ÉCHEC",
    "ошибка",
    "错误",
    "e42",
    "snake_case",
]


def write_edge_case_tables(folder, seed=7):
    rng = Random(seed)
    users = [_make_user(rng, index) for index in range(120)]
    return write_tables(
        folder,
        assets=_assets(rng),
        asset_events=_with_duplicates(
            rng, [_make_event(rng, index) for index in range(4_000)]
        ),
        check_history=_with_duplicates(
            rng, [_make_check_result(rng, index) for index in range(1_500)]
        ),
        courses=[_make_course(rng, index) for index in range(25)],
        course_reviews=_with_duplicates(
            rng, [_make_review(rng, index) for index in range(300)]
        ),
        app_users=users,
        user_replica=_with_duplicates(rng, _make_user_replica(rng, users)),
        ledger_entries=_make_ledger(rng),
        order_csv=[_make_order_line(rng, index) for index in range(600)],
        issue_responses=[_make_issue_response(rng, index) for index in range(300)],
        deck_files=_make_deck_files(rng),
        model_calls=[_make_model_call(rng, index) for index in range(400)],
        customer=[{"c_custkey": index} for index in range(5)],
        orders=[
            {"o_orderkey": index, "o_custkey": index or None} for index in range(7)
        ],
        documents=[{"doc_id": index, "text": text} for index, text in enumerate(TEXTS)],
    )


def write_empty_tables(folder):
    return write_tables(folder, **dict.fromkeys(SCHEMAS, []))


def _random_boundary_timestamp(rng):
    """Return a timestamp on or just off a 15-minute boundary near a cutoff used by the rules."""
    anchors = [
        "2023-12-04",
        "2023-12-31 23:00",
        "2024-01-16",
        "2024-01-29",
        "2024-01-29 07:00",
    ]
    anchor = at(rng.choice([*anchors, "2024-01-30 07:00", *["2024-01-30 11:00"] * 2]))
    jitter = rng.choice([0, 0, 0, 1, -1, 20_500_000]) * ONE_MICROSECOND
    return anchor + timedelta(minutes=15 * rng.randint(-8, 8)) + jitter


def _random_delay(rng):
    hour = timedelta(hours=1)
    return rng.choice(
        [
            0 * hour,
            hour / 60,
            hour / 2,
            hour,
            hour + ONE_MICROSECOND,
            72 * hour,
            -5 * hour,
        ]
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_asset_key(rng):
    return (
        ASSET_KEYS[1]
        if rng.random() < 0.33
        else rng.choice([*ASSET_KEYS[3:], "unknown"])
    )


def _assets(rng):
    def random_parents(index):
        candidates = [*ASSET_KEYS[max(index - 4, 0) : index + 1], None, "unknown"]
        parents = rng.choices(candidates, k=rng.randint(0, 4))
        if rng.random() < 0.15:
            parents += ASSET_KEYS[index + 1 : index + 3]
        return parents or rng.choice([None, []])

    return [
        {
            "asset_key": key,
            "owner": rng.choice(
                [None, "", "  ", "Finance", " finance ", "ÉQUIPE", "unowned"]
            ),
            "is_external": rng.random() < 0.2,
            "description": rng.choice(
                [None, "", " ", "Weekly REFUND by_customer", "revenues"]
            ),
            "tags": rng.choice([None, [], [None], ["certified", "ledger", "Ledger"]]),
            "parents": random_parents(index),
            "max_lag_minutes": rng.choice(
                [None, 0, -5, 1, 15, 60, 1_440, 2_000_000_000]
            ),
            "deadline_cron": CRONS[index % len(CRONS)],
            "delivery_period": rng.choice([None, "day", "day", "week", "Day"]),
            "created_at": rng.choice(
                [at("2020-02-29"), at("2024-01-22"), _random_boundary_timestamp(rng)]
            ),
        }
        for index, key in enumerate(ASSET_KEYS)
    ]


def _make_event(rng, index):
    event_time = _random_boundary_timestamp(rng)
    event_types = [
        "queued",
        "queued",
        "started",
        "failed",
        "canceled",
        "QUEUED",
        *["materialized"] * 3,
    ]
    return {
        "event_id": index - 5,
        "asset_key": None if rng.random() < 0.03 else _random_asset_key(rng),
        "run_id": rng.choice([None, 0, event_time.day * 100 + rng.randint(0, 99)]),
        "event_type": rng.choice(event_types),
        "event_time": event_time,
        "received_at": event_time + _random_delay(rng),
        "partition_date": rng.choice(
            [None, date(2023, 12, 4), date(2024, 1, 29), event_time.date()]
        ),
        "row_count": rng.choice(
            [None, -1, 0, 49, 50, 100, 100, 100, 200, 201, 2**63 - 1]
        ),
        "message": rng.choice(TEXTS[:8]),
    }


def _make_check_result(rng, index):
    evaluated_at = _random_boundary_timestamp(rng)
    return {
        "result_id": index,
        "asset_key": _random_asset_key(rng),
        "check_name": rng.choice(["fresh", "fresh", "Fresh", ""]),
        "dimension": rng.choice([None, "unassigned", "validity", "*"]),
        "severity": rng.choice(["ERROR", "WARN", "error"]),
        "passed": rng.random() < 0.6,
        "evaluated_at": evaluated_at,
        "received_at": evaluated_at + _random_delay(rng),
    }


def _make_course(rng, index):
    skus = [
        None,
        "",
        "CRS-000000018",
        "CRS-000000019",
        "crs-000000018",
        "CRS-000000018\n",
    ]
    return {
        "course_id": index,
        "sku": rng.choice([*skus, "CRS-00000001٨", f"LAB-{rng.randrange(10**9):09}"]),
        "price": rng.choice(AMOUNTS),
        "published_at": rng.choice([None, _random_boundary_timestamp(rng)]),
    }


def _make_review(rng, index):
    created_at = _random_boundary_timestamp(rng)
    loaded_at = created_at + _random_delay(rng)
    is_dirty = loaded_at.day % 2 == 0
    return {
        "course_review_id": rng.choice([index, None, 0, 7]) if is_dirty else index + 10,
        "course_id": rng.choice([None, 99, 1, rng.randrange(25)]),
        "user_id": rng.choice([None, -1, rng.randrange(130)]),
        "rating": rng.choice([None, 0, 1, 5, 6, 2**31 - 1]),
        "recommended": rng.choice([0, 1, None, 2] if is_dirty else [0, 1]),
        "review_text": rng.choice(TEXTS),
        "created_at": None if rng.random() < 0.1 else created_at,
        "loaded_at": loaded_at,
    }


def _make_user(rng, index):
    emails = ["a.b+c@mail.example", "A@B-1.Test"]
    emails += ["a@b.c", "a@b..test", "é@b.test", "a@b.test\n", "a@b"]
    dates = [
        None,
        "",
        "2000-02-29",
        "1900-02-29",
        "2000-1-01",
        " 2000-01-01",
        "0000-01-01",
        "2000",
    ]
    return {
        "user_id": index * 9_000,
        "first_name": rng.choice([None, "", "  ", "\t", "Ada", "NaN"]),
        "last_name": rng.choice([None, "", "Ada", "é"]),
        "email": rng.choice([None, "", *emails]),
        "account_type": rng.choice(
            [None, "", "checking", "savings", "Savings", "loan"]
        ),
        "country": rng.choice([None, "", "é", "e\u0301"]),
        "birth_date": rng.choice(dates),
        "balance": rng.choice(AMOUNTS),
        "lat": rng.choice(
            [None, math.nan, math.inf, 91.0, 90.0, 0.0, 0.0, 0.0008, 0.001]
        ),
        "lon": rng.choice([None, math.nan, 180.0, -180.0, 179.9996, -179.9996, 0.0]),
        "signed_up_at": at("2021-02-01")
        + timedelta(days=30 * (index // 3))
        - ONE_MICROSECOND,
    }


def _make_user_replica(rng, users):
    def make_replica_row(user):
        column = rng.choice([*list(user)[1:], *[None] * 20])
        overrides = {column: _make_user(rng, 0)[column]} if column else {}
        if rng.random() < 0.05:
            overrides = {
                "first_name": user["last_name"],
                "last_name": user["first_name"],
            }
        return {**user, **overrides, "synced_at": _random_boundary_timestamp(rng)}

    return [
        make_replica_row(user)
        for user in [*users[4:], *users[:10:3], *users[5:12], _make_user(rng, 500)]
    ]


def _make_ledger(rng):
    def random_transfer():
        accounts = [None, "treasury", "treasury", "Treasury", "", *"abcdefgh"]
        return {
            "sender": rng.choice(accounts[:5]),
            "receiver": rng.choice(accounts),
            "seq": rng.choice(
                [None, *(base + rng.randint(-2, 2) for base in seq_bases)]
            ),
            "amount": rng.choice(AMOUNTS),
            "booked_at": _random_boundary_timestamp(rng),
        }

    seq_bases = [0, 0, 64, 2**21, 2**42, -(2**42), 2**60]
    entries = []
    for tx_id in range(500):
        transfer = random_transfer()
        for ledger in rng.choice(
            [*[["internal", "chain"]] * 30, ["chain"], ["internal"] * 2]
        ):
            entries.append({**transfer, "tx_id": tx_id, "ledger": ledger})
        if rng.random() < 0.08:
            column = rng.choice(list(transfer))
            entries[-1][column] = random_transfer()[column]
        if rng.random() < 0.03:
            ledger = rng.choice(["chain", "Chain"])
            entries.append(
                {**transfer, "tx_id": rng.choice([tx_id, -tx_id]), "ledger": ledger}
            )
    return [{**entry, "entry_id": index - 3} for index, entry in enumerate(entries)]


def _make_order_line(rng, index):
    def random_field(*valid, invalid):
        missing = ["", '""', "NA", '"null"', "NaN"]
        return rng.choice(valid if rng.random() < 0.8 else invalid + missing)

    long_note = '"' + 'x""' * 5_000 + '"'
    invalid_ids = ["-1", "1.0", " 1", "9" * 19, "x", "١", "na"]
    fields = [
        random_field(str(index), invalid=['"a,b"']),
        random_field(
            str(rng.randrange(40) * 30_000), '"007"', "9" * 18, invalid=invalid_ids
        ),
        random_field("432", invalid=invalid_ids),
        random_field(
            "5",
            "-0.5",
            "12.34",
            "9" * 16,
            invalid=["1.234", "1.", ".5", "+1", "1e2", "9" * 17],
        ),
        random_field(
            "2024-02-29",
            "0001-01-01",
            invalid=["2023-02-29", "2024-1-1", "0000-01-01", "2024"],
        ),
        random_field(
            "ok",
            '"a, ""b"""',
            " é😀 ",
            "a\\",
            long_note,
            invalid=['"open', 'a"b', '"a"b'],
        ),
    ]
    num_fields = rng.choice([0, 5, 7, *[6] * 20])
    return {
        "line_id": index,
        "file_name": f"orders_{index // 50}.csv",
        "line_no": index % 50 + 1,
        "landed_at": at("2024-01-01") + timedelta(days=index // 50 % 5),
        "line": ",".join([*fields, "extra"][:num_fields]),
    }


def _make_issue_response(rng, index):
    def random_text():
        return " ".join(rng.choices(WORDS, k=rng.randint(0, 4)))

    fields = {
        "number": rng.choice([1, 1, 1, -7, "6", 6.0, 6.5, None, True]),
        "title": rng.choice(
            [random_text(), random_text(), random_text(), '"quoted"\n\\', 5, None]
        ),
        "body": rng.choice([random_text(), random_text(), None, ["disk"], 12]),
        "state": rng.choice(["open", "open", "", {"a": 1}]),
        "comments": rng.choice([0, 0, 0, 1e300, []]),
        "user": rng.choice(
            [*[{"login": "ada"}] * 2, {"Login": "x"}, "ada", {"login": 1}]
        ),
    }
    fields.pop(rng.choice([*fields, *[None] * 20]), None)
    valid = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    malformed = [
        None,
        "",
        "null",
        "{}",
        valid[:-1],
        f"{valid} x",
        f"{valid}{valid}",
        f"{valid},{valid}",
    ]
    malformed += [
        f"[{valid}]",
        f"{valid}]",
        valid.replace('"', "'"),
        '{"a":{"b":1,"b":2},' + valid[1:],
    ]
    return {
        "response_id": index,
        "issue_id": rng.randrange(120) * 5_000,
        "repo": rng.choice(["engine", "engine", "Engine", ""]),
        "fetched_at": _random_boundary_timestamp(rng),
        "payload": rng.choice([*[valid] * 30, f" \n{valid}\t", *malformed]),
        "marked_duplicate_of": rng.choice([None, rng.randrange(20) * 5_000]),
    }


def _make_deck_files(rng):
    def random_long_text():
        return "a" * rng.randint(9_995, 10_000) + rng.choice(
            ["😀é", "\n\n\n\n\nx", "€€"]
        )

    def random_content():
        body = rng.choice([*TEXTS[1:-1], "%s {title} $1", random_long_text()])
        return rng.choice(
            [None, "", *("-\r\n" * n + body for n in (13, 14, 14, 14, 15))]
        )

    def random_pages():
        pages = rng.choices([*TEXTS[:-1], random_long_text()], k=rng.randint(0, 7))
        return rng.choice([None, pages, pages, pages])

    stems = [
        "a",
        "b c",
        "d+e",
        "f%20g",
        ".hidden",
        "_draft",
        "ü😀",
        "x.pdf.old",
        "",
        "q*[1]?",
    ]
    stems += ["h:i", "n" * 300, "line\nbreak"]
    folders = ["slides", "slides/sub", "slides/_sub/.deep", "slides/a.md", "slides/.."]
    folders += ["slides/", "other"]
    paths = [
        f"{folder}/{stem}.{extension}"
        for folder in folders
        for stem in stems
        for extension in ("pdf", "md", "jpg", "PDF", "JPG")
        if rng.random() < (0.7 if folder == "slides" or extension == "md" else 0.2)
    ]
    return [
        (
            path,
            rng.choice([0, 5]),
            _random_boundary_timestamp(rng),
            random_content(),
            random_pages(),
        )
        for path in paths
    ]


def _make_model_call(rng, index):
    replies = [
        None,
        "",
        "\n\n",
        " ",
        "Error: busy",
        "TypeError: x",
        "ERROR: no",
        "a\nERROR: no",
    ]
    replies += [
        "a\rERROR: x",
        "error: x",
        "Explore v1.2... Now!\n",
        "\x0bLearn how it's done",
    ]
    replies += ["Explore", "See how “x” works.", "Discover a. B? C.", "Explored it."]
    replies += ["Explore a.\u00a0b.\u2028"]
    return {
        "call_id": index,
        "request_id": rng.randrange(200),
        "attempt": rng.randint(1, 3),
        "task": rng.choice([None, "", "answer", "Answer", "tie"]),
        "model": rng.choice(["small", "large", "Large"]),
        "prompt": "é" * rng.randrange(3) + "x" * rng.randrange(52),
        "reply": rng.choice(replies),
        "quality": rng.choice([None, math.nan, -0.1, 1.1, 0.0, 0.3, 1.0]),
        "cost_micros": rng.choice([None, 0, 1_000]),
        "latency_ms": rng.choice([None, 500, 500]),
        "called_at": _random_boundary_timestamp(rng),
    }
