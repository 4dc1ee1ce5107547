"""A small market dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the corrupted files and the error page.
"""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.builders import (
    Delivery,
    day,
    make_file_rows,
    make_price_file,
    make_price_workbook,
    generate_random_feed,
    make_statement_file,
    make_statement_rows,
    workbook,
    write_market,
)

EDGE_CASE_TICKERS = [
    "",
    " AAA",
    "aaa",
    "A&B+C",
    "A/B",
    ".DOT",
    "_BAR",
    "A:B",
    'Q"1,2',
    "%41",
]
# These two sort in this order by code point, but in reverse by UTF-16 code unit.
EDGE_CASE_TICKERS += ["\uff21", "\U0001d400"]


def _generate_deliveries(rng: random.Random) -> list[Delivery]:
    trade_dates = [date(2023, 6, 1) + timedelta(days=3 * step) for step in range(312)]
    rows = generate_random_feed(["AAA", "BBB"], trade_dates)
    rows += generate_random_feed(
        EDGE_CASE_TICKERS, [day(n) for n in (1, 2, 5, 365, 370)]
    )
    rows += generate_random_feed(["GAP"], [date(2021, 1, 4), day(60), date(2026, 2, 1)])
    rows += [Delivery(0, "HALT", day(n), 7.5, 7.5, 7.5, 7.5, 0) for n in range(1, 206)]
    rows += [
        Delivery(0, "ONE", day(1)),
        Delivery(0, None, day(1)),
        Delivery(0, "AAA", None),
        Delivery(0, None, None, None, None, None, None, None),
        # This timestamp falls in the daylight saving gap of the test session's time zone.
        Delivery(0, "ODD", day(1), received_at=datetime(2024, 3, 10, 2, 30)),
        Delivery(0, "ODD", day(2), close=nan),
        Delivery(0, "ODD", day(3), high=inf, low=-inf),
        Delivery(0, "ODD", day(4), open=0.0),
        Delivery(0, "ODD", day(5), high=8.0, volume=-5),
        Delivery(0, "ODD", day(6), close=-1.0, open=-2.0, volume=None),
        Delivery(0, "ODD", day(7), close=0.0, volume=2**63 - 1),
        Delivery(0, "ODD", day(8), high=1e9, volume=2**63 - 1),
        Delivery(0, "ODD", day(9), close=13.0),
        Delivery(0, "ODD", day(10), close=None, open=None),
    ]
    for row in rng.sample(rows[:620], 40):
        delay = timedelta(days=rng.choice([0, 1, 400, 800]))
        overrides = rng.choice(
            [{}, {"volume": None}, {"open": nan}, {"close": row.close + 3}]
        )
        rows.append(row._replace(received_at=row.received_at + delay, **overrides))
    for poll in range(300):
        received_at = datetime(2024, 1, 3, 9) + timedelta(minutes=poll // 3)
        rows.append(
            Delivery(
                0, "HOT", day(3), rng.choice([10.0, 10.5]), received_at=received_at
            )
        )
    rows = [row._replace(row_id=row_id) for row_id, row in enumerate(rows, 1)]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _scores(rng: random.Random, deliveries: list[Delivery]) -> list[tuple]:
    score_generators = {
        "fine": rng.random,
        "coarse": lambda: rng.choice(
            [0.0, 0.3, 0.5, 0.7, 1.0, 1.0, None, nan, -1.0, 55.0]
        ),
        "Constant": lambda: 0.5,
    }
    scores = [
        (model, bar.ticker, bar.trade_date, generate_score())
        for model, generate_score in score_generators.items()
        for bar in rng.sample(deliveries, 500)
    ]
    scores += [("halts", "HALT", day(n), 0.25) for n in range(1, 9)]
    scores += [
        ("fine", "UNTRADED", day(1), 0.99),
        ("barless", "UNTRADED", day(2), 0.75),
    ]
    rows = [
        (n, *score, datetime(2025, 1, rng.randint(1, 3)))
        for n, score in enumerate(scores)
    ]
    return rows + rng.sample(rows, 30)


def _build_price_files(rng: random.Random) -> dict[str, str]:
    edge_case_lines = [
        '\ufeff Open ,"Note, ""free""",Date,Close,Low,High,Close,200_SMA,,Volume,50_SMA',
        '10,"a, b",2024-01-03,11,9,12,99,5,x,12.0,6',
        '" 10 ",, 2024-01-01 , "11.5" ,9,12,,,,1e3,6',
        "",
        ",,,,",
        "Open,,Date,Close",
        "10,,2024-01-02,1d,9,12,,5,,12.5,0x1p2",
        "10,2024-01-01,2024-01-02,+.5e2,9.,12,,7,,9223372036854775808,6",
        "10,,2024-02-30,11,9,12",
        "10,,2024-1-4,11,9,12",
        "10,,0000-01-01,11,9,12",
        "0,,2024-01-04,11,9,12",
        "10,,2024-01-05,1e999,9,NaN",
        "10,,2024-01-08,11",
        "10,,2024-01-09,\uff11\uff12,9,12",
        '10,say "hi",2024-01-10,12,9,12,,,,-9223372036854775808',
        "10,,2024-01-11,13,9,12",
    ]
    return {
        "ODD_technicals.csv": "\r\n".join(edge_case_lines),
        "AAA_technicals.csv": make_price_file(
            [rng.randint(400, 440) / 4 for _ in range(230)]
        ),
        "HALT_technicals.csv": "Date,Open,High,Low,Close,Volume\n2024-01-01,7.5,7.5,7.5,7.5004,0",
        "A&B+C_technicals.csv": make_price_file([5, 6, 6, 4]),
        "X_technicals_technicals.csv": make_price_file([1, 2]),
        "BOTH_technicals.csv": "Date,Price,Open,High,Low,Close\n2020-01-01,2024-01-01,1,2,1,2\n",
        "BARE_technicals.csv": "Price,Open,High,Low,Close,Unused",
        "NOLOW_technicals.csv": "Price,Open,High,low,Close\n2024-01-01,1,2,1,2\n",
        "EMPTY_technicals.csv": "",
        "PAGE_technicals.csv": "<html>try again later</html>",
        "_technicals.csv": make_price_file([1, 2]),
        "AAA.csv": make_price_file([1, 2]),
        "UPPER_technicals.CSV": make_price_file([1, 2]),
        "old/AAA_technicals.csv": make_price_file([1, 2]),
    }


def _build_statement_files() -> dict[str, str]:
    quarter_overrides = {(17, index): 25.0 for index in range(3, 9)} | {(2, 10): 100.05}
    edge_case_cells = {
        (1, 1): "TTM",
        (1, 2): "",
        (1, 3): "2017-02-30",
        (1, 4): "Feb-24",
        (1, 5): "mar-19",
        (1, 8): date(2023, 3, 31),
        (2, 6): 0.0,
        (2, 7): "n.a.",
        (3, 1): "1e18",
        (3, 2): "-0.005",
        (3, 3): "1.5e2",
        (3, 4): '","',
        (15, 9): "",
        (30, 2): "",
        **{(line_no, 3): "" for line_no in range(42, 45)},
    }
    valid_csv = make_statement_file(make_statement_rows(1000.0))
    return {
        "Alpha.csv": valid_csv,
        "Alpha (1).csv": make_statement_file(
            make_statement_rows(2000.0, 2025, quarter_overrides), padded=True
        ),
        "Beta & Co..csv": valid_csv,
        "Gamma (2) (3).csv": make_statement_file(
            make_statement_rows(1000.0), padded=True
        ),
        "Delta.csv": make_statement_file(
            make_statement_rows(2000.0, 2025, quarter_overrides)
        ),
        "Delta (12).csv": make_statement_file(
            make_statement_rows(-300.0, cells=edge_case_cells)
        ),
        "Lone(1).csv": make_statement_file(
            [row[:7] for row in make_statement_rows(5.0)]
        ),
        "Cut.csv": valid_csv[:900],
        "Shifted.csv": valid_csv.replace("Tax,", "tax,", 1),
        "Headless.csv": valid_csv.split("\n", 1)[1],
        "Empty.csv": "",
        "Alpha.txt": valid_csv,
        "old/Alpha.csv": valid_csv,
    }


def write_edge_case_market(folder: Path) -> None:
    rng = random.Random(7)
    deliveries = _generate_deliveries(rng)
    workbooks = {
        "AAA_technicals.xlsx": make_price_workbook([3, 4, 5, 6], first_day=-1),
        "ONLY_technicals.xlsx": make_price_workbook([3, 2]),
        "Alpha (1).xlsx": workbook(make_statement_rows(1.0)),
        "CUT_technicals.xlsx": make_price_workbook([1])[:300],
        "OTHER_technicals.xlsx": workbook([[1]], sheet="all data"),
        "old/AAA_technicals.xlsx": make_price_workbook([1]),
    }
    selections = [
        (None, None),
        ([], None),
        ([None], None),
        (["BBB", "ODD", "BBB", None, "nobody", ""], None),
        (["nobody"], "HALT"),
        (EDGE_CASE_TICKERS, "nobody"),
        ([None, "GAP"], "ODD"),
    ]
    listings = {
        "AAA": "Alpha",
        "BBB": "Delta",
        "GAP": "Delta",
        "ODD": "ALPHA",
        "ONE": None,
    }
    write_market(
        folder,
        daily_bars=deliveries,
        model_scores=_scores(rng, deliveries),
        price_files=make_file_rows(_build_price_files(rng)),
        statement_files=make_file_rows(_build_statement_files()),
        workbooks=make_file_rows(workbooks),
        selections=[
            (selection_id, *selection)
            for selection_id, selection in enumerate(selections)
        ],
        listings=[*listings.items(), ("UNTRADED", "Alpha")],
    )
