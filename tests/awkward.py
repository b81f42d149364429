"""Generate a small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately corrupted CSV lines.
"""

import random
from datetime import timedelta

from shoptrail import settings
from tests.builders import INT_MAX, INT_MIN, at

# Low thresholds make small inputs exercise the hot-key code paths.
TINY_TASK_CONF = {
    settings.MIN_HOT_ROWS: "5",
    settings.ROWS_PER_TASK: "20",
    settings.SLICE_SECONDS: "60",
}

DAY = 86_400
CUTOFF = 1_712_534_400
FEED_START = CUTOFF + 7 * DAY

GUEST_SESSION = ("U0", "S0")
USERS = [f"U{i}" for i in range(14)] + ["u1", "U1 ", "", "Ü" * 50, "🛒"]
COMMON_PAGES = ["/home", "/cart", "/checkout", "/c/toys", "/p/toys/kite", "/p/rugs/red"]
EDGE_CASE_PAGES = [
    "/Home",
    " /home",
    "/cart ",
    "null",
    "pool",
    "",
    "#top",
    '/s?q="a,b"',
    "/s?q=a\\",
    "/c/café",
    "/c/cafe\u0301",
    "ｌ",
    "🎁" * 50,
]
TRANSACTION_KINDS = "AAABBaC"

# Timestamp ties, plus gaps on both sides of each threshold: one minute, 30 minutes and one week.
SHORT_GAPS = [0, 0, 0, 1, 1, 5, 5, 5, 59, 60, 61, 899, 900, 1799, 1800, 1801]
GAPS = [*SHORT_GAPS, DAY, 7 * DAY, 7 * DAY + 1]

MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    ",,,",
    "collector restarted",
    "user,session_id,timestamp,page",
    "U1,S1,7",
    ",S1,5,A",
    '"",S1,5,A',
    "U1,S1,n/a,A",
    "U1,S1,1.5,A",
    "U1,S1, 15,A",
    "U1,S1,15 ,A",
    "U1,S1,15\u2028,A",
    "U1,S1,1e3,A",
    "U1,S1,١٢,A",
    "U1,S1,2147483648,A",
    "U1,S1,99999999999999999999999,A",
    f"{'U' * 51},S1,5,A",
    f"U1,S1,5,{'x' * 5000}",
    '"U1","S1"," 1713139200123.75 ", B ',
    "U1,S1,-1713139200123,A",
    f"U1,S1,5,/s?q={'x' * 50}",
    f"U1,S1,5,?{'x' * 50}",
]
IRREGULAR_BUT_VALID_LINES = [
    "U1,S1,+15,A",
    "U1,S1,-2147483648,B",
    "U1,S1,0000000000000017,A",
    "U1,S1,8,A,mobile",
    '"U,1","S1","9","A"',
    " U1 , S1 ,10, ",
    "#U1,S1,11,🎁",
    "U\r1,S1,12,\r",
    "\x00U1,S\x001,13,\x00",
    "\ufeffU1,S1,14,\u2028",
]


def _page(rng: random.Random) -> str:
    return rng.choice(COMMON_PAGES if rng.random() < 0.8 else EDGE_CASE_PAGES)


def _generate_traffic(
    rng: random.Random,
    start: int,
    span_seconds: int,
    num_sessions: int,
    gaps: list[int],
) -> tuple[list[tuple], list[tuple]]:
    views, trans = [], []
    for i in range(num_sessions):
        session = (
            GUEST_SESSION
            if i % 4 == 0
            else (rng.choice(USERS), f"S{rng.randrange(300)}")
        )
        time = start + rng.randrange(span_seconds) // 300 * 300
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13])):
            time += rng.choice(gaps if rng.random() < 0.3 else SHORT_GAPS)
            event_time = (
                rng.choice([0, -1, INT_MIN, INT_MAX]) if rng.random() < 0.02 else time
            )
            log, detail = (
                (trans, rng.choice(TRANSACTION_KINDS))
                if rng.random() < 0.2
                else (views, _page(rng))
            )
            log += [(*session, event_time, detail)] * rng.choice([1, 1, 1, 1, 2, 3])
    return views, trans


def _generate_history(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    views, trans = _generate_traffic(rng, CUTOFF - 30 * DAY, 37 * DAY, 180, GAPS)
    views += [(*GUEST_SESSION, INT_MAX, "/cart")] * 70
    views += [
        ("U2", "fast", CUTOFF + 31 + step * 59 // 29, _page(rng)) for step in range(30)
    ]
    views += [
        ("U2", "brisk", CUTOFF + 31 + step * 60 // 29, _page(rng)) for step in range(30)
    ]
    views += [
        ("U3", "deep", CUTOFF - 9 + step, f"/p/deep/{step}") for step in range(1, 4)
    ]
    views += [
        ("U3", "deep", CUTOFF - 9, "/home"),
        ("loner", "alone", CUTOFF - DAY, "/orphan"),
    ]
    views += [
        ("patient", "early", CUTOFF - 7 * DAY + offset, f"/p/week/{offset}")
        for offset in (-1, 0)
    ]
    trans += [("patient", "late", CUTOFF, "A"), ("blind", "deep", CUTOFF, "B")]
    return _assign_to_loads(rng, views), _assign_to_loads(rng, trans)


def _assign_to_loads(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Assign rows to nightly loads, including one retried load and one that only looks retried."""
    load_times = [
        at(CUTOFF + day * DAY + rng.random()) for day in rng.sample(range(-4, 4), 6)
    ]
    loads = {loaded_at: [] for loaded_at in load_times}
    for row in rows:
        loads[rng.choice(load_times)].append(row)
    retried_rows = loads[load_times[0]]
    false_retry_rows = loads[load_times[1]]
    loads[load_times[0]] = retried_rows[: len(retried_rows) // 2]
    loads[load_times[0] + timedelta(minutes=5)] = loads[
        load_times[0] + timedelta(minutes=10)
    ] = retried_rows
    loads[load_times[1]], loads[load_times[1] + timedelta(minutes=5)] = (
        false_retry_rows + false_retry_rows[:1],
        false_retry_rows,
    )
    return [(*row, loaded_at) for loaded_at, load in loads.items() for row in load]


def _generate_feed(
    rng: random.Random, rows: list[tuple], history: list[tuple]
) -> list[tuple]:
    late_rows = [
        (*row[:2], row[2] + rng.choice([-5, 0, 5]), row[3])
        for row in rng.sample(history, 40)
    ]
    feed_rows = []
    for row in rows + late_rows:
        base_time = (
            row[2]
            if 0 <= row[2] - FEED_START < DAY
            else FEED_START + rng.randrange(20_000)
        )
        delay = rng.choice([0, 0.5, 2, 40, 3599, 3600.9, 3601, -3600, -3600.1, 9000])
        fields = list(row)
        if rng.random() < 0.1:
            column_index = rng.randrange(4)
            oversized_value = (
                rng.choice([2**31, -(2**63), 2**63 - 1])
                if column_index == 2
                else "x" * 51
            )
            fields[column_index] = rng.choice([None, oversized_value])
        feed_rows.append((*fields, at(base_time + delay)))
    return [*feed_rows, (None, None, None, None, at(FEED_START))]


def _lines(rng: random.Random, log_name: str, rows: list[tuple]) -> list[tuple]:
    csv_lines = [
        ",".join(map(str, row))
        for row in rows
        if all(row) and not set(row[3]) & set('"\\')
    ]
    chunk_size = len(csv_lines) // 3
    header = "user,session_id,timestamp,page"
    clean_lines = ["\ufeff" + header.upper(), *csv_lines[chunk_size : 2 * chunk_size]]
    dirty_lines = csv_lines[:chunk_size] + MALFORMED_LINES
    rng.shuffle(dirty_lines)
    files = {
        f"{log_name} 1+1%=.csv": (0, clean_lines),
        f"_{log_name}_broken.csv": (0, ["\ufeff", *dirty_lines]),
        "007": (
            1,
            [""] * 25
            + [
                " ",
                "U1,S1,1,A",
                *IRREGULAR_BUT_VALID_LINES,
                *csv_lines[2 * chunk_size :],
            ],
        ),
        f"{log_name}_20240414_resent.csv": (1, clean_lines),
        f"{log_name}_20240231_blank.csv": (1, [""]),
        f"{log_name}_header.csv": (3 if log_name == "views" else 1, [header]),
    }
    # In long files, the later lines arrive after midnight.
    lines = [
        (
            file_name,
            line_number,
            text,
            at(FEED_START + (day + 1) * DAY - 30 + line_number),
        )
        for file_name, (day, content) in files.items()
        for line_number, text in enumerate(content, start=1)
    ]
    rng.shuffle(lines)
    return lines


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    views, trans = _generate_history(rng)
    feed_views, feed_trans = _generate_traffic(rng, FEED_START, 30_000, 90, SHORT_GAPS)
    csv_views, csv_trans = _generate_traffic(rng, FEED_START, DAY, 40, SHORT_GAPS)
    return {
        "staged_views": views,
        "staged_trans": trans,
        "view_feed": _generate_feed(rng, feed_views, views),
        "trans_feed": _generate_feed(rng, feed_trans, trans),
        "view_lines": _lines(rng, "views", csv_views),
        "trans_lines": _lines(rng, "trans", csv_trans),
    }
