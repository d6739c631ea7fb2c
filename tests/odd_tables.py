"""Small edge-case tables. All rows, including the malformed ones, are synthetic test data."""

from math import inf, nan
from random import Random

from tests.building import from_epoch_seconds, make_numbered_rows

# 2012-06-14 23:00:00 UTC, chosen so that the time series span midnight.
START_EPOCH_SECONDS = 1_339_714_800


def _corpus() -> list[tuple]:
    rng = Random(1)
    words = ["the", "the", "the", "perfect", "sea", "salt", "wind", "ship", "a", "o"]
    regular_lines = [
        " ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(130)
    ]
    edge_case_lines = [
        None,
        "",
        " \t ",
        "42 - !",
        "solo",
        "solo solo solo",
        "Pleas'd, CAFÉ x2y für \N{KELVIN SIGN}elp İnn 山 🌙",
        "PERFECT perfect,perfect perfectly imperfect perfect",
        "sea " * 40 + "beyond reach",
        " ".join(first + second for first in "bcdefgh" for second in "aeiouyz"),
    ]
    lines = regular_lines + edge_case_lines * 6
    rng.shuffle(lines)
    return [
        (i, "hot" if i % 3 else f"work {i % 2}", line)
        for i, line in make_numbered_rows(lines)
    ][::-1]


def _bars() -> list[tuple]:
    rng = Random(2)
    rows = []
    for market, minutes in [
        ("hot", 420),
        ("thin", 75),
        ("ten", 10),
        ("four", 4),
        ("", 1),
    ]:
        for minute in range(minutes):
            close_price = 100 + rng.randint(-8, 8) / 16
            if 150 <= minute < 240 or rng.random() < 0.08:
                close_price = rng.choice([None, nan, inf, -inf])
            epoch_seconds = (
                START_EPOCH_SECONDS
                + 60.0 * minute
                + (3 * 86_400 if minute > 380 else 0)
            )
            for offset in rng.choice([[0]] * 12 + [[], [0, 0], [0.5], [17], [0, 59.9]]):
                high_price = rng.choice([101.0, 101.0, 99.0, None, nan])
                volume = rng.choice([1.5, 0.0, -1.0, None, nan])
                open_price = rng.choice([100.0, 100.25, 0.0, None, inf])
                rows.append(
                    (
                        market,
                        epoch_seconds + offset,
                        open_price,
                        high_price,
                        99.25,
                        close_price,
                        volume,
                    )
                )
    rows += [
        ("zero", START_EPOCH_SECONDS + 60.0 * minute, 0.0, 0.0, 0.0, 0.0, 0.0)
        for minute in range(15)
    ]
    rows += [
        ("same", START_EPOCH_SECONDS + 600.0, 1.0, 1.0, 1.0, 1.0 + i % 4, 1.0)
        for i in range(30)
    ]
    rows += [
        (market, None, 1.0, 1.0, 1.0, 1.0, 1.0) for market in ["hot", "timeless"] * 4
    ]
    rows += [
        ("ends", epoch_seconds, 1.0, 1.0, 1.0, 1.0, 1.0)
        for epoch_seconds in (0.0, 4_294_967_295.0)
    ]
    rng.shuffle(rows)
    return [(2**40 + i, *row) for i, row in enumerate(rows)]


def _transactions() -> list[tuple]:
    rng = Random(3)
    rows = [
        (
            None,
            None,
            None,
            None,
            None,
            from_epoch_seconds(START_EPOCH_SECONDS + 121),
            from_epoch_seconds(START_EPOCH_SECONDS + 721),
        )
    ] * 2
    for _ in range(120):
        epoch_seconds = START_EPOCH_SECONDS + rng.choice(
            [0, 59.999999, 60, 600, 3_599, 3_600, 5_400, 6_359, 900_000]
        )
        satoshi = rng.choice([None, 0, 25_000_000, 5 * 10**9])
        btc = None if satoshi is None else satoshi / 1e8
        delay = rng.choice([5, 600, 600.5, 200_000])
        event_time = from_epoch_seconds(epoch_seconds) if rng.random() < 0.9 else None
        n_inputs = rng.choice([None, 1, 2, 2**31 - 1])
        rows.append(
            (
                int(epoch_seconds),
                n_inputs,
                2,
                satoshi,
                btc,
                event_time,
                from_epoch_seconds(epoch_seconds + delay),
            )
        )
    return rows


def _price_lines() -> list[tuple]:
    header = "Timestamp,Open,High,Low,Close,Volume"
    body = [
        "60,1,2,0.5,1.5,10",
        "60,1,2,0.5,1.5,10",
        " 1.2e2 , +1. , .5 , -2E-1 ,, NaN ",
        "4294967295,1,1,1,1,1",
        "180.9,1,2,3,4,5,6,7",
        "0,,,,,,,",
        "4294967295.5,1,1,1,1,1",
        "-1,1,1,1,1,1",
        "NaN,1,1,1,1,1",
        ",1,1,1,1,1",
        *(
            f"60,1,1,1,1,{value}"
            for value in ("n/a", "nan", "Infinity", "1e999", "1d", "0x1p3", ".")
        ),
        "60,1,1,1,1,1 2",
        "60,1,5,2,1,1,1",
        "60,1,1",
        "",
        header,
    ]
    files = {
        "six.csv": [header, *body],
        "eight.csv": [f" {header} , Volume_(Currency),Weighted_Price", *body],
        "unheaded.csv": body,
    }
    rows = [
        (name, i, line) for name, lines in files.items() for i, line in enumerate(lines)
    ]
    return [*rows, ("cut.csv", 1, header), ("cut.csv", 2, body[0])]


def _instances() -> list[tuple]:
    rng = Random(4)
    lines = [
        None,
        "",
        "lonely",
        "bare spam",
        "  d,1\tspam  +1 001 1 -2 \t",
        "d1 SPAM 3 3 3",
        "d2 1 999999999999999999",
        "d2 ham 1000000000000000000",
        *(
            f"d3 spam 1 {feature}"
            for feature in ("12x7", "3.5", "+", "٣", "1\N{NO-BREAK SPACE}2")
        ),
        "d4 spam " + "4 " * 5_000,
        "d5 ham " + "5 " * 300,
    ]
    for _ in range(70):
        features = " ".join(str(rng.randint(-2, 9)) for _ in range(rng.randint(0, 5)))
        lines.append(f"d{rng.randint(0, 20)} {rng.choice(['spam', 'ham'])} {features}")
    dataset_names = ["group_x", "group_y", "group_z", "test"]
    return [
        (i, rng.choice(dataset_names), line)
        for i, line in make_numbered_rows(lines + lines[3:9])
    ]


def _judgments() -> list[tuple]:
    rng = Random(5)
    labels = ["spam", "1", "ham", "0", "SPAM", "-1", "ham spam", "0 extra"]
    lines = [f"d{rng.randint(0, 24)} {rng.choice(labels)}" for _ in range(40)]
    return [
        ("judged.txt", line)
        for line in [*lines, None, "", "d1", " bare\t1 ", "d,1 spam"]
    ]


ADJACENCY = [
    "0 24 24 7 0",
    "\t24  135 024 ",
    "24 0 9 10 11 12 13 14 15 16 17 18 19 20",
    "24 0",
    "135",
    "7",
    "7",
    None,
    "",
    "  ",
    "9 10",
    '10 é,"x 2054',
    "a b",
    "b a",
    "c d",
    "d e",
    "e c",
    "f c",
    "self self",
    "alone",
]

WEIGHTS = {
    "model_x": {1: 1 / 64, 2: -0.5, 3: 1 / 64, 4: 0.25, 5: -0.25, 6: 0.0, -2: 0.5},
    "model_y": {1: -1.0, 2: 0.75, 7: 3 / 64, 999_999_999_999_999_999: 2.0**40},
    "model_z": {1: 0.5, 3: -(2.0**-20), 8: -0.5, 12_345: 1.0},
}

QUERIES = [
    ["the"],
    ["sea", "salt"],
    ["sea", "salt"],
    ["sea", "sea", "wind"],
    ["beyond", "kelp"],
    ["sea", None],
    ["sea", "unknown"],
    ["Sea"],
    ["sea "],
    [None],
    [],
    None,
]

TABLES = {
    "chain_transactions": _transactions(),
    "corpus_lines": _corpus(),
    "documents": [
        (-3, "a b\nA"),
        (0, None),
        (1, ""),
        *((n, "a copy\ncopy") for n in range(2, 9)),
    ],
    "peer_adjacency": make_numbered_rows(ADJACENCY),
    "peer_edges": [
        *(
            ("hub", str(n % 12), from_epoch_seconds(START_EPOCH_SECONDS + n))
            for n in range(30)
        ),
        ("0", "24", None),
        ("0", "7", from_epoch_seconds(START_EPOCH_SECONDS + 9)),
        ("0", "7", from_epoch_seconds(START_EPOCH_SECONDS)),
        ("0", "7", None),
        ("135", "135", from_epoch_seconds(START_EPOCH_SECONDS)),
        ("alone", "hub", from_epoch_seconds(START_EPOCH_SECONDS)),
        *(
            (invalid_id, "0", from_epoch_seconds(START_EPOCH_SECONDS))
            for invalid_id in (None, "", "a b", "x\n")
        ),
        ("0", None, None),
    ],
    "price_bars": _bars(),
    "price_csv_lines": _price_lines(),
    "rank_sources": [
        ("wide", "0"),
        ("wide", "0"),
        ("wide", "a"),
        ("wide", None),
        ("wide", "missing"),
        ("stuck", "alone"),
        ("island", "a"),
        ("gone", "missing"),
    ],
    "search_queries": list(enumerate(QUERIES)),
    "spam_instances": _instances(),
    "spam_judgments": _judgments(),
    "spam_weights": [
        (name, *entry) for name, model in WEIGHTS.items() for entry in model.items()
    ],
}
