"""A small test dataset covering many edge cases. All data, including the malformed strings, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import interest_row, price_row

NAN, INF = math.nan, math.inf
FIRST_DAY, N_DAYS = date(2022, 11, 25), 500
FIRST_CLOSE = datetime(2023, 1, 1, 23, 59, 59)

# WIDE_SYMBOL sorts before EMOJI_SYMBOL in code-point order, but after it in UTF-16 order.
WIDE_SYMBOL = "\N{FULLWIDTH LATIN CAPITAL LETTER X}"
EMOJI_SYMBOL = "\N{ROCKET}"
TERMS = [
    "digital coins",
    "Digital coins",
    ' say "hi", ok ',
    "курс 価格",
    "",
    "two\nlines\r\nback\\slash",
    "flat",
]

BAD_TIMES = [
    None,
    "",
    "  ",
    "2023-02-30",
    "27/03/2023",
    "2023-3-05",
    "2023-03",
    "0000-01-01",
    "2023-03-05 24:00:00",
]
BAD_TIMES += [
    "2023-03-05 23:59:60",
    "2023-03-05T10:00",
    "2023-03-05 10:00:00Z",
    "2023-03-05\n",
    "\t2023-03-05",
]
BAD_TIMES += ["٢٠٢٣-٠٣-٠٥", "Date", "<html>" + "x" * 5000]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1,204.75",
    "$3.18",
    "7.1.4",
    "12d",
    "1f",
    "0x1p3",
]
BAD_NUMBERS += [".", "-", "e5", "1e", "1_000", "٣", "5\n", "\t5", "5\N{NO-BREAK SPACE}"]

PRICE_HEADER = "Date,Open,High,Low,Close,Volume,Currency"
BOM = "\N{BYTE ORDER MARK}"


def tables() -> dict[str, list[tuple]]:
    return {
        "price_rows": _price_rows(),
        "coin_history": _coin_history(),
        "search_interest": _search_interest(),
        "studies": _studies(),
        "investor_shares": _investor_shares(),
        "leaderboard": _leaderboard(),
        "data_files": [
            (path, text, datetime(2024, 9, 1 + n))
            for n, (path, text) in enumerate(files().items())
        ],
        "file_runs": file_runs(),
    }


def files() -> dict[str, str]:
    months = [f"2023-{month:02}" for month in range(1, 13)]
    price_csv = "".join(
        f"{month}-01,1,1,1,{10 ** (n % 4) + n},1,USD\n"
        for n, month in enumerate(months)
    )
    interest_csv = "".join(f"{month},{5 * n}\n" for n, month in enumerate(months))
    quoted_header = 'Month,"""q"", ok: (a): (Land)"'
    return {
        "a/coins/alpha.csv": (
            f"{PRICE_HEADER}\n{price_csv}{PRICE_HEADER}\n2023-01-01,1,1,1,1.0\n2023-01-15,1,1,1,21\n2023\n"
        ),
        "a/coins/2022 old/alpha.csv": f"{PRICE_HEADER}\n2022-01-01,1,1,1,5,1,USD",
        "a/coins/z/Beta+ (v2.0) 100%.csv": (
            f'{BOM}\r\n"Close",Volume,"Date"\r\n\r\n" 7 ",,2023-02-01\r\n"1,5",,2023-02-02\r\n'
        ),
        "a/coins/b/Beta+ (v2.0) 100%.csv": "Close,Date\n-0,2023-01-01,surplus\n0,2023-01-01\n,2023-01-02\n  \n",
        "a/coins history/coin_Gamma.csv": (
            'SNo,Name,Symbol,Date,Close\n1,"Gamma, ""2""",GAM,2023-03-01 23:59:59,2\n2,Gamma,,2023-03-01 23:59:59,2\n'
            '3,Gamma,"",2023-03-02,3\n,,"G,M",2023-03-03,4\n'
        ),
        "a/coins/empty.csv": "",
        "a/coins/blank.csv": f"{BOM}\n\r\n",
        "a/coins/header only.csv": f"{PRICE_HEADER}\n",
        "a/coins/lower.csv": "date,close\n2023-01-01,1\n",
        "a/coins/semicolons.csv": "Date;Close\n2023-01-01;1\n",
        "a/coins/alpha.csv.bak": f"{PRICE_HEADER}\n2023-05-01,1,1,1,9,1,USD\n",
        "a/coins/[board] {1}.csv": "Rank,Name,Symbol\n1,Alpha,ALP\n",
        "a/timeline.csv": (
            f"Note\n\nMês,coins: (guide): (Far away)\n{interest_csv}2023-01,0\n2023-02,<1\n2023-03,<10\n2023-13,4\n"
        ),
        "a/timeline (2).csv": f"{BOM}2023-01,5\r\n{quoted_header}\r\n2023-01,5\r\n2023-02\r\n{quoted_header}",
        "a/exports/timeline (3).csv": "Note\nWeek,plain term,more\n2023-01-01,5\n",
        "a/exports/timeline (4).csv": "Note\n\nMonth,none: (Land)\n",
        "a/exports/timeline (5).csv": "Note\nno data\n2023-01,5\n",
        "a/exports/timeline (6).csv": "Note only\n",
        "notes.txt": "Fetched by hand.\n",
    }


def file_runs() -> list[tuple]:
    run_configs = [
        ("a/coins", "alpha.csv", "a", "timeline.csv"),
        ("a", "alpha.csv", "a", "timeline.csv"),
        ("a/coins", "Beta+ (v2.0) 100%.csv", "a", "timeline (2).csv"),
        ("a/coins", "coin_Gamma.csv", "a", "timeline.csv"),
        ("a/coins history", "coin_Gamma.csv", "a", "timeline.csv"),
        ("a/coins", "empty.csv", "a", "timeline.csv"),
        ("a/coins", "header only.csv", "a", "timeline (4).csv"),
        ("a/coins", "alpha.csv.bak", "a", "timeline.csv"),
        ("a/coins", "alpha.csv", "a", "timeline (5).csv"),
        ("a/coins", "alpha.csv", "missing", "timeline.csv"),
        ("a/coins", "*.csv", "a", "Timeline.csv"),
        ("a/coins", "alpha.csv", "a", "timeline.csv"),
    ]
    return [
        (run_id, f"RUN{run_id}", *config)
        for run_id, config in enumerate(run_configs, 1)
    ]


def _price_rows() -> list[tuple]:
    rng, rows = random.Random(1), []
    prices = dict.fromkeys(["VRAXO", "vraxo", "", WIDE_SYMBOL, "TINY"], 100.0) | {
        "VRAXO": 30000.0,
        "TINY": 2e-7,
    }
    for n in range(N_DAYS):
        day, loaded_at = FIRST_DAY + timedelta(n), str(FIRST_DAY + timedelta(n + 1))
        prices = {
            symbol: price * math.exp(rng.gauss(0, 0.04))
            for symbol, price in prices.items()
        }
        closes = {
            symbol: f"{price:.6g}"
            for symbol, price in prices.items()
            if rng.random() > 0.05
        }
        if WIDE_SYMBOL in closes:
            closes[EMOJI_SYMBOL] = closes[WIDE_SYMBOL]
        if 20 < n < 130:
            closes.pop("vraxo", None)
        rows += [
            price_row(symbol, str(day), close, loaded_at)
            for symbol, close in (closes | {"PEG": "1"}).items()
        ]
    rows += rng.sample(rows, 40)
    rows += [price_row("VRAXO", text, "1", "2023-06-01") for text in BAD_TIMES]
    rows += [
        price_row("VRAXO", "2023-03-05", text, "2024-06-01") for text in BAD_NUMBERS
    ]
    numeric_strings = ("7", "7.", "+7.0", " .7E+1 ", "0", "-0")
    rows += [
        price_row("SPELT", " 2023-01-01 ", text, "2023-01-02")
        for text in numeric_strings
    ]
    return rows + [
        price_row("SPELT", "2023-01-01T00:00:00", "7", "2024-02-01"),
        price_row("SPELT", "2023-01-01 23:59:59", "7", "2024-02-01"),
        price_row("VRAXO", "2023-01-01 12:00:00", "31000", "2024-05-01"),
        price_row("VRAXO", "2023-07-04", "3000000", "2023-07-06"),
        price_row("TINY", "2023-08-01", "-1", "2023-08-03"),
        price_row("CLOCK", "2018-11-04 00:30:00", "1", "2018-11-04T00:30:00"),
        price_row("CLOCK", "2021-01-01", "2", "2021-01-02"),
        price_row("ZERO", "2023-01-10", "0", "2023-01-11"),
        price_row("ZERO", "2023-02-10", "-2", "2023-02-11"),
        price_row("ZERO", "2023-03-10", "4", "2023-03-11"),
        *[
            price_row("BACK", "2023-01-01", close, f"2023-02-0{n}")
            for n, close in enumerate("11211", 1)
        ],
        price_row("UNREADABLE", "x", "y", "2023-01-01"),
        ("BARS", "2023-01-02", "5", "4", "6", "5", "-1", " usd ", datetime(2023, 1, 3)),
        ("BARS", "2023-01-03", "9", "6", "4", "5", "1", None, datetime(2023, 1, 4)),
        ("BARS", "2023-01-03", "5", "6", "4", "5", "2", "EUR", datetime(2023, 1, 4)),
        ("BARS", "2023-01-04", None, "6", "4", "5", "1", "USD", datetime(2023, 1, 5)),
    ]


def _coin_history() -> list[tuple]:
    def make_row(sno, symbol, day, close, volume, market_cap):
        return (
            sno,
            None,
            symbol,
            day and FIRST_CLOSE + timedelta(day - 1),
            None,
            None,
            None,
            close,
            volume,
            market_cap,
        )

    return [
        *[
            make_row(day, "VRAXO", day, 100.0 + day, 1.0, 1e3 + day)
            for day in (-5, -4, 1, 2, 3, 4, 6, 365, 366, 367)
        ],
        make_row(1, "OWN", 1, 5.0, NAN, 10.0),
        make_row(2, "OWN", 2, 6.0, INF, 0.0),
        make_row(3, "OWN", 3, 7.0, 1.0, None),
        make_row(3, "OWN", 3, 7.0, None, 20.0),
        make_row(2, "OWN", 3, 9.0, 1.0, 30.0),
        make_row(4, "OWN", 4, 0.0, 1.0, INF),
        make_row(5, "OWN", 4, NAN, 1.0, 1.0),
        make_row(1, "ZERO", 10, 3.0, 1.0, NAN),
        make_row(1, None, 1, 1.0, 1.0, 1.0),
        make_row(1, "OWN", None, 1.0, 1.0, 1.0),
    ]


def _search_interest() -> list[tuple]:
    rng = random.Random(2)
    months = [
        f"{year}-{month:02}" for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    values = ["<1", " <1 ", "3", "7", "12", "20", "37.5", "100"]
    rows = [
        interest_row(
            term,
            month,
            "100" if term == "flat" else rng.choice(values),
            f"2025-01-0{n}",
        )
        for n, term in enumerate(TERMS, 1)
        for month in months
        if term in ("flat", TERMS[0]) or rng.random() > 0.05
    ]
    latest_export = "2025-02-01"
    older_export = "2024-01-01"
    rows += [
        interest_row(TERMS[0], "2023-04", text, latest_export)
        for text in [*BAD_NUMBERS, "<10", "12%"]
    ]
    rows += [
        interest_row(TERMS[0], text, "5", latest_export)
        for text in (None, "2023-13", "2023-1", "2023-01-01", "0000-01")
    ]
    rows += [
        interest_row(TERMS[0], " 2023-05 ", text, latest_export)
        for text in ("-1", "140", "140")
    ]
    return rows + [
        interest_row(TERMS[0], "2023-06", "99", older_export),
        interest_row("nothing", None, None, older_export),
    ]


def _studies() -> list[tuple]:
    symbols = [
        "VRAXO",
        "vraxo",
        "",
        WIDE_SYMBOL,
        "TINY",
        "PEG",
        "ZERO",
        "SPELT",
        "UNKNOWN",
    ]
    pairs = [(symbol, TERMS[0]) for symbol in symbols] + [
        ("VRAXO", term) for term in [*TERMS, "nothing", "unknown"]
    ]
    return [(2**40 + n, *pair) for n, pair in enumerate([*pairs, ("PEG", "flat")])]


def _investor_shares() -> list[tuple]:
    series = {
        (1, "men"): [(2021, 94.0), (2023, 91.0), (2023, 91.0)],
        (1, "women"): [(2021, 6.0), (2023, 9.0), (2022, NAN), (2022, None)],
        (2, "men"): [
            (2016, 1.0),
            (2016, 2.0),
            (2018, 10.0),
            (2021, 40.0),
            (2023, 41.0),
            (2203, 5.0),
        ],
        (2, "women"): [
            (2017, 30.0),
            (2019, 31.0),
            (2021, 60.0),
            (2021, 61.0),
            (2024, 3.0),
        ],
        (3, "men"): [(2021, 120.0), (2022, INF), (2022, 50.0), (2023, -3.0)],
        (3, "Men"): [(21, 5.0), (None, 5.0)],
        (3, "women"): [(2019, 1.0), (2019, 2.0), (2022, 0.0), (2022, -0.0)],
        (4, "women"): [(2021, 98.0), (2023, 97.9), (2023, None)],
        (4, None): [(2021, 2.0)],
    }
    return [
        (panel, "gender", group, *point)
        for (panel, group), points in series.items()
        for point in points
    ]


def _leaderboard() -> list[tuple]:
    raw_metrics = [
        ("$4.27M", " $3B ", "0%", "+3.08%", "-4.5%"),
        ("$12", "$1.5K", " 1% ", "-0%", "100%"),
        ("$--", "-", "-", "%", ""),
        (None, "$1.M", None, "1.%", "5"),
        ("$1m", "1M", "1 %", "$1%", "1e2%"),
    ]
    symbols = [
        "VRAXO",
        "PEG",
        "VRAXO",
        WIDE_SYMBOL,
        EMOJI_SYMBOL,
        "vraxo",
        "UNREADABLE",
        "OWN",
    ]
    return [
        (rank, "name", symbol, 0.0, *raw_metrics[rank % 5], None)
        for rank, symbol in enumerate(symbols, 1)
    ]
