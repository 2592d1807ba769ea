"""Small synthetic test tables with many ties, boundary values, duplicates and malformed strings."""

import random
from pathlib import Path

from rillwork.functions.times import DAY_MS, HOUR_MS
from tests.support import MONDAY_MS, write_tables

STEPS_MS = [0, 0, 0, 1, 400, 999, 1000, 1001, 2500, 4999, 5000, 5001]
LOCATIONS = [
    "hall",
    "hall",
    "hall",
    "Hall",
    "hall ",
    "",
    "café",
    "café",
    "～",
    "\U0001f600",
    "a\nb",
]
USERS = [
    "7",
    "7",
    "7",
    "+7",
    "007",
    "-3",
    "0",
    "-0",
    "11",
    "12",
    "13",
    "14",
    *map(str, [2**53 + 1, 2**53, 2**63 - 1]),
]
INTENSITIES = [
    "6",
    "6",
    "7",
    "8",
    "9",
    "10",
    "11",
    "+12",
    "030",
    "5",
    "1",
    "0",
    "-9",
    str(2**53 + 1),
]
BAD_PAYLOADS = [
    None,
    "",
    ",",
    ",,,",
    "7,hall",
    "7,hall,",
    "7,hall,,9",
    ",hall,9",
    "x,hall,9",
    "7,hall,6.5",
    "7,hall, 9",
    "7,hall,9\r",
    "7,hall,9\n",
    "﻿7,hall,9",
    f"7,hall,{2**63}",
    "7;hall;9",
    '{"u":"\\"}',
    "7,hall,٩",
    "+,hall,9",
    "\x00\t",
    "(7,hall,6,2)",
]
BAD_FEED_LINES = [
    "",
    ",",
    "5",
    "5,",
    "5,,",
    ",5",
    "5,,1",
    "x,1",
    "5.0,1",
    "5,1.5",
    "5, 1",
    "5,1\n",
    f"5,{2**31}",
]
BAD_LOG_LINES = [
    "",
    " ",
    "12",
    "12 ",
    "12   ",
    " 12 up",
    "12\tup",
    "up 12",
    f"{2**63} up",
    "1.5 up",
    "12\n up",
]
TEXTS = [
    None,
    "",
    "  ",
    "?!",
    "The the THE",
    "ubicación",
    "Kelvin kelvin",
    "İstanbul Iı",
    "a_b 007 a-b",
    "tab\tand space",
    "two\nlines\r",
    '\x00nul   \U0001f600 \\ "',
    "﻿the end",
    "ΣΑΣ the",
]


def generate_adversarial_tables(
    seed: int, start_ms: int = MONDAY_MS
) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in the order a stream would deliver them."""
    rng = random.Random(seed)
    topic_rows = _generate_topic_rows(rng, start_ms)
    texts = [
        (arrival_ms, line_id, rng.choice(TEXTS))
        for arrival_ms, line_id in _assign_random_ids(
            rng, _generate_arrival_times(rng, start_ms, 90)
        )
    ]
    return {
        "topic_messages": topic_rows,
        "topic_commits": _generate_commit_rows(rng, topic_rows),
        "index_docs": _index(rng, topic_rows, start_ms),
        "feed_lines": _generate_feed_rows(rng, start_ms),
        "log_lines": _generate_log_rows(rng, start_ms),
        "text_lines": [
            (line_id, arrival_ms, text) for arrival_ms, line_id, text in texts
        ],
        "documents": [(line_id, text) for _, line_id, text in texts],
        "keyed_pairs": _generate_pair_rows(rng, start_ms),
        "keyed_ticks": [
            (
                tick_id,
                rng.randrange(4),
                arrival_ms,
                rng.choice(["K0", "K0", "k0", ""]),
                rng.choice([-7, 1, 2, 9, 2**31 - 1]),
            )
            for arrival_ms, tick_id in _assign_random_ids(
                rng, _generate_arrival_times(rng, start_ms, 240)
            )
        ],
    }


def write_adversarial_tables(folder: Path, seed: int) -> str:
    """Write the generated tables to `folder`. Rows are reversed, since results must not depend on row order."""
    return write_tables(
        folder,
        {name: rows[::-1] for name, rows in generate_adversarial_tables(seed).items()},
    )


def _generate_arrival_times(
    rng: random.Random, start_ms: int, count: int, steps: list[int] = STEPS_MS
) -> list[int]:
    """Generate three bursts of timestamps: two that span midnight, and one starting six hours after the second ends."""
    timestamps = []
    for burst_ms in (start_ms + DAY_MS - 20_000, start_ms + 2 * DAY_MS - 5000, None):
        arrival_ms = timestamps[-1] + 6 * HOUR_MS if burst_ms is None else burst_ms
        for _ in range(count // 3):
            timestamps.append(arrival_ms)
            arrival_ms += rng.choice(steps)
    return timestamps


def _assign_random_ids(
    rng: random.Random, timestamps: list[int]
) -> list[tuple[int, int]]:
    return sorted(zip(timestamps, rng.sample(range(-500, 5000), len(timestamps))))


def _generate_topic_rows(rng: random.Random, start_ms: int) -> list[tuple]:
    offsets = {0: 0, 1: 2**32 + 60, 5: 17}
    rows = []
    user_location = "7,hall"
    for arrival_ms in _generate_arrival_times(rng, start_ms, 600):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 1, 1, 2, 5000])
        if rng.random() < 0.5:
            user_location = f"{rng.choice(USERS)},{rng.choice(LOCATIONS)}"
        payload = f"{user_location},{rng.choice(INTENSITIES)}{rng.choice(['', '', '', ',', ',more,'])}"
        if partition != 5 and rng.random() < 0.2:
            payload = rng.choice(BAD_PAYLOADS)
        sent_ms = rng.choice(
            [
                None,
                arrival_ms,
                arrival_ms,
                arrival_ms - 1,
                arrival_ms - 5000,
                arrival_ms - 12_000,
                arrival_ms + 3000,
                arrival_ms - DAY_MS,
            ]
        )
        rows += [
            (partition, offsets[partition], None, sent_ms, arrival_ms, payload)
        ] * rng.choice([1] * 12 + [2, 9])
    return rows


def _generate_commit_rows(rng: random.Random, topic_rows: list[tuple]) -> list[tuple]:
    rows = [
        (-1, "early", 0, 0, topic_rows[0][4] - 1),
        (-2, "elsewhere", 9, 5, topic_rows[-1][4]),
    ]
    for commit_id in rng.sample(range(1000), 60):
        partition, offset, _, _, arrival_ms, _ = rng.choice(topic_rows[::25])
        group = rng.choice(["a", "A", "", "b/c d=é"])
        rows.append(
            (
                commit_id,
                group,
                partition,
                offset + rng.choice([-3, 0, 1, 10**7]),
                arrival_ms - rng.randrange(2),
            )
        )
    return rows


def _index(rng: random.Random, topic_rows: list[tuple], start_ms: int) -> list[tuple]:
    doc_ids = {row[5] for row in topic_rows[::7]} - {None} | {
        "",
        "never sent",
        "(7,hall,6,2)",
        "(+7,hall,9,3)",
        "(8,,-4,2)",
        "(8,zero,9,0)",
        "(1,a\nb,6,2)",
        "(1,(x),6,2)",
        "(7,hall,6,2)\n",
        "(7,hall,6)",
        "(7,hall,6,2,1)",
        "(7,hall,6, 2)",
        f"({2**63},hall,6,2)",
        "()",
        "(",
        f"(9,big,{2**62},3)",
    }
    corrupt_bodies = [None, {"data": None}, {"data": "edited"}]
    return [
        (
            doc_id,
            rng.choice([{"data": doc_id}] * 4 + corrupt_bodies),
            version,
            start_ms - 1,
        )
        for version, doc_id in enumerate(sorted(doc_ids), 1)
    ]


def _generate_feed_rows(rng: random.Random, start_ms: int) -> list[tuple]:
    rows = [
        (9001, 1, start_ms, "-7001,007"),
        (9002, 1, start_ms, "-1,+3"),
        (9003, 2, start_ms, "0,4"),
    ]
    for arrival_ms, line_id in _assign_random_ids(
        rng, _generate_arrival_times(rng, start_ms, 300)
    ):
        lag_ms = rng.choice(
            [0, 0, 0, 1, 999, 1000, 5000, 6000, 61_000, 66_000, DAY_MS, -1000, -8000]
        )
        value = rng.choice(
            ["1", "42", "007", "+3", "-5", "0", "9,", "9,retry", str(2**31 - 1)]
        )
        text = (
            f"{arrival_ms // 1000 * 1000 - lag_ms},{value}"
            if rng.random() < 0.85
            else rng.choice(BAD_FEED_LINES)
        )
        rows.append((line_id, rng.choice([1, 1, 1, 2, 3, line_id]), arrival_ms, text))
    return rows


def _generate_log_rows(rng: random.Random, start_ms: int) -> list[tuple]:
    poll_times = _generate_arrival_times(
        rng, start_ms, 60, steps=[0, 1000, 4000, 5000, 60_000, HOUR_MS]
    )
    path_prefixes = ["", "", "", "a b/", "a_b/c.d/", "_", ".", "a/_tmp/", "a/.git/"]
    polled_files = sorted(
        {
            (poll_ms, f"{rng.choice(path_prefixes)}{rng.randrange(12)}.log")
            for poll_ms in poll_times
        }
    )
    numbers = ["1", "01", "+1", "2", "-4", "30", str(2**53 + 1), str(2**63 - 1)]
    words = [
        "up",
        "up",
        "up",
        "up ",
        "up and more",
        "Up",
        " x",
        "～",
        "\U0001f600",
        "a\tb",
    ]

    def generate_line() -> str:
        return (
            f"{rng.choice(numbers)} {rng.choice(words)}"
            if rng.random() < 0.85
            else rng.choice(BAD_LOG_LINES)
        )

    return [
        (path, poll_ms, i + 1, generate_line())
        for poll_ms, path in polled_files
        for i in range(rng.choice([1, 2, 5, 40]))
    ]


def _generate_pair_rows(rng: random.Random, start_ms: int) -> list[tuple]:
    timestamps = _generate_arrival_times(
        rng, start_ms, 300, steps=[0, 0, 0, 0, 0, 1, 20_000, 20_000, 60_000, 60_001]
    )
    keys = [1, 1, 1, 1, 2, -2, 2**53 + 1, None]
    values = [2, 9, -4, -3, 0, 2**53 + 1, -(2**53) - 3, None]
    return [
        (pair_id, arrival_ms, rng.choice(keys), rng.choice(values))
        for arrival_ms, pair_id in _assign_random_ids(rng, timestamps)
    ]
