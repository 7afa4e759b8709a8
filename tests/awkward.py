"""Generate a small edge-case dataset with nulls, NaN, ties, duplicates, hot keys and clock skew.

All data, including the malformed text lines, is synthetic.
"""

from datetime import timedelta
from pathlib import Path
from random import Random

from candlemill.defaults import SYMBOL
from tests.builders import FIELDS, INF, NAN, at, make_bar, day, version, write_tables

_EDGE_CASE_SYMBOLS = (None, "", " AB", "ab", "AB", "ＡＢ", "😀", "ELEVENCHARS")
_EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -1.0)

# Days 60 to 64 span the North American daylight saving transition on 9 March 2025, which skips an hour.
_FEED_DAYS = range(60, 65)

_OFFSETS = ("", "+03:00", "-04:30", "+18:00", "-18:01")


def _generate_ohlcv(rng: Random, close: float) -> list[float]:
    open_price = round(close + rng.choice((-0.25, 0, 0.25)), 2)
    return [
        open_price,
        max(open_price, close) + 0.5,
        min(open_price, close) - 0.25,
        close,
        rng.choice((0.0, 100.0, 300.0)),
    ]


def _corrupt_values(
    rng: Random,
    values: list[float],
    probability: float,
    replacements: tuple = _EDGE_CASE_NUMBERS,
) -> list:
    return [
        rng.choice(replacements) if rng.random() < probability else value
        for value in values
    ]


def _generate_random_walk(rng: Random, length: int) -> list[float]:
    closes = [50.0]
    while len(closes) < length:
        closes.append(
            max(
                round(closes[-1] + rng.choice((-0.7, -0.3, -0.1, 0, 0.1, 0.3, 0.7)), 2),
                1.0,
            )
        )
    return closes


def _generate_raw_prices(rng: Random) -> list[tuple]:
    rows = []
    for symbol in (SYMBOL, *_EDGE_CASE_SYMBOLS):
        day_offsets = [
            n
            for n in range(-150 if symbol in (SYMBOL, "AB") else 40, 180)
            if not 80 < n < 125
        ]
        for day_offset, close in zip(
            day_offsets, _generate_random_walk(rng, len(day_offsets)), strict=True
        ):
            num_copies = rng.choice((0, 1, 1, 1, 1, 2)) * (3 if symbol == SYMBOL else 1)
            rows += [
                (
                    symbol,
                    day(day_offset),
                    *_corrupt_values(rng, _generate_ohlcv(rng, close), 0.006),
                )
                for _ in range(num_copies)
            ]
    rows += [make_bar("FLAT", day_offset, 0.1, volume=0.0) for day_offset in range(30)]
    rows += [make_bar(SYMBOL, 61, 50.0)] * 300
    return [
        *rows,
        make_bar("ONCE", -900, 5.0),
        make_bar("INVALID", 3, -5.0),
        make_bar("AB", 0, 5.0, date=None),
        (None,) * 7,
    ]


def _generate_price_loads(rng: Random) -> list[tuple]:
    rows = []
    for symbol in (SYMBOL, None, "", "AB", "NEW"):
        ohlcv_by_day = {
            160 + step: _generate_ohlcv(rng, close)
            for step, close in enumerate(_generate_random_walk(rng, 30))
        }
        for run in (0, 1, 2, 4, 5):
            for day_offset in rng.sample(sorted(ohlcv_by_day), 3):
                ohlcv_by_day[day_offset][rng.choice((0, 3, 4))] += 0.25
            loaded_days = [
                day_offset
                for day_offset in list(ohlcv_by_day)[run : run + 24]
                if rng.random() > 0.05
            ]
            num_copies = 4 if symbol == SYMBOL else 1
            rows += [
                (
                    at(180 + run),
                    symbol,
                    day(n),
                    *_corrupt_values(rng, ohlcv_by_day[n], 0.005),
                )
                for n in loaded_days * num_copies
            ]
    for run, close in ((0, 25.0), (2, 24.5), (5, 98.0)):
        rows += [
            (at(180 + run), *make_bar("ab", day_offset, close))
            for day_offset in range(150 + 2 * run, 175)
        ]
    return [
        *rows,
        (at(183), *make_bar("AB", 170, -1.0)),
        (at(184), *make_bar("AB", -140, 7.0)),
        (at(185), *make_bar("AB", 100, 9.0)),
    ]


def _generate_price_versions(rng: Random, raw_prices: list[tuple]) -> list[tuple]:
    rows = [
        (row, at(170), None)
        for row in raw_prices
        if None not in row[1:] and row[1] > day(150)
    ]
    for symbol in (SYMBOL, None, "", "AB"):
        for day_offset in (*range(-230, -215), *range(50, 64)):
            starts = sorted(
                at(day_offset + rng.choice((0, 1, 8, 40)), rng.choice((0, 11)), 0)
                for _ in range(3)
            )
            closes = [rng.choice((50.0, 50.0, 51.0, 55.0, NAN, -1.0)) for _ in starts]
            ends = [
                rng.choice((next_start, next_start, next_start, None, at(day_offset)))
                for next_start in (*starts[1:], at(110))
            ]
            rows += zip(
                (make_bar(symbol, day_offset, close) for close in closes),
                starts,
                ends,
                strict=True,
            )
            rows += [
                (make_bar(symbol, day_offset, 40.0), at(110), at(120)),
                (make_bar(symbol, day_offset, 50.0), at(120), None),
            ]
    for _ in range(len(rows) // 2):
        start = rng.choice((at(110), at(rng.choice(_FEED_DAYS), rng.randrange(24), 0)))
        rows.append(
            (
                make_bar(SYMBOL, 59, rng.choice((49.0, 50.0, 53.0))),
                start,
                start + timedelta(minutes=90),
            )
        )
    version_ids = rng.sample(range(10_000), len(rows))
    return [
        version(f"v{version_id}", *row)
        for version_id, row in zip(version_ids, rows, strict=True)
    ]


def _generate_signal_versions(rng: Random) -> list[tuple]:
    rows = []
    for scd_id in range(-5, 300):
        key = rng.choice((SYMBOL, "FLAT", "FLAT", None, "")), day(
            rng.choice((0, 0, rng.randrange(60)))
        )
        signal = rng.choice((100.0, 100 - 1e-10, 99.9, NAN, None)), rng.choice(
            ("Overbought", "overbought", None)
        )
        rows.append(
            (
                scd_id,
                *key,
                NAN,
                None,
                *signal,
                at(170),
                at(170),
                rng.choice((None, None, at(169), at(171))),
            )
        )
    return rows


def _generate_delay(rng: Random) -> timedelta:
    is_typical = rng.random() > 0.15
    return timedelta(
        seconds=(
            60
            if is_typical
            else rng.choice((-4e5, -5, 0.25, 300, 600, 600.000001, 3601, 150_000))
        )
    )


def _generate_trades(rng: Random) -> list[tuple]:
    rows = []
    for trade_id in rng.sample(range(10_000), 1_500):
        hour, minute = rng.choice(
            ((0, 0), (2, 20), (9, 29), (9, 30), (10, 59), (11, 0), (15, 59), (23, 59))
        )
        ts = at(
            rng.choice(_FEED_DAYS),
            hour,
            minute,
            rng.choice((0, 0, 60, 59.999999, rng.random() * 400)),
        )
        ts = at(60, 11, 0) if rng.random() < 0.3 else ts
        symbol = SYMBOL if rng.random() < 0.6 else rng.choice(_EDGE_CASE_SYMBOLS)
        (price,) = _corrupt_values(rng, [round(rng.uniform(45, 55), 1)], 0.03)
        (qty,) = _corrupt_values(rng, [rng.randrange(1, 500)], 0.03, (None, 0, -5))
        rows.append(
            (
                trade_id,
                symbol,
                ts if rng.random() > 0.01 else None,
                price,
                qty,
                ts + _generate_delay(rng),
            )
        )
    return (
        rows
        + rng.sample(rows, 50)
        + [(-1, SYMBOL, at(63, 10, 0), 50.0, 7, at(63, 10, 1))] * 700
    )


def _generate_minute_bars(rng: Random) -> list[tuple]:
    rows = []
    for symbol, minutes in ((SYMBOL, 150), ("", 40), ("ab", 9)):
        timestamps = [
            at(day_offset, 9, 25 + minute)
            for day_offset in (60, 61, 63)
            for minute in range(minutes)
        ]
        for ts, close in zip(
            timestamps, _generate_random_walk(rng, len(timestamps)), strict=True
        ):
            ts += timedelta(seconds=rng.choice((0,) * 12 + (30,)))
            for _ in range(rng.choice((0, 1, 1, 1, 2))):
                ohlcv = _corrupt_values(rng, _generate_ohlcv(rng, close), 0.01)
                rows.append(
                    (
                        symbol,
                        ts,
                        *ohlcv,
                        ts + max(_generate_delay(rng), timedelta(minutes=-3)),
                    )
                )
    rows += [
        (
            SYMBOL,
            at(60, 10, 0),
            *_generate_ohlcv(rng, 50.0),
            at(60, 10, rng.randrange(2_000)),
        )
        for _ in range(350)
    ]
    return [
        *rows,
        (SYMBOL, None, *_generate_ohlcv(rng, 50.0), at(60)),
        ("ab", at(64, 10, 0), *_generate_ohlcv(rng, 5.0), at(60)),
    ]


def _generate_landing_lines(rng: Random) -> list[tuple]:
    edge_case_lines = [
        "",
        " \t\r",
        "symbol,date,open,high,low,close,volume",
        "AB;2025-01-06;1;1;1;1;1",
        "AB,2025-01-06,1,1,1,1,1,",
        ",2025-01-06,1,1,1,1,1",
        "ELEVENCHARS,2025-01-06,1,1,1,1,1",
        " 😀 ,\t2025-01-06 , +1.5e1,2E+1,1,007,0\r",
        *(
            f"AB,{text},1,1,1,1,1"
            for text in (
                "2025-02-30",
                "2025-1-6",
                "２０２５-01-06",
                "0000-01-01",
                "2025-01-06T",
            )
        ),
        *(
            f"AB,2025-01-07,1,{text},1,1,1"
            for text in ("NaN", "", "1.", ".5", "1d", "0x10", "١", "1e999", "-1", "0")
        ),
    ]
    rows = []
    for file_index, file_name in enumerate(
        ("b.csv", "a.csv", "B.csv", "é.csv", "c.csv", "d.csv")
    ):
        bars = [
            f"AB,{day(rng.randrange(20, 32))},1,9,1,{rng.randrange(1, 9)},5"
            for _ in range(12)
        ]
        lines = ["AB,2025-01-01,1,1,1,1,1", *bars, *edge_case_lines[file_index::3]]
        rows += [
            (file_name, line_no, at(file_index // 2), line)
            for line_no, line in enumerate(lines, 1)
        ]
    return rows


def _generate_load_requests(intervals: tuple[str | None, ...]) -> list[tuple]:
    symbol_lists = (
        None,
        " , ,",
        f"{SYMBOL},\tAB\r\n,,ab, AB ,ELEVENCHARS",
        "AB,SILENT",
        ",".join(f"S{n}" for n in range(30)),
    )
    return [
        (10 * run + n, at(run), symbols, "180d", intervals[n])
        for run in (0, 1)
        for n, symbols in enumerate(symbol_lists)
    ]


def _generate_vendor_frame(
    rng: Random, symbol: str, index: list[str]
) -> tuple[list | None, list | None]:
    tickers = rng.choice(
        ([None], [symbol], [symbol], ["OTHER", symbol], [None, symbol], ["OTHER"])
    )
    fields = rng.sample((*FIELDS, "Adj Close"), rng.choice((5, 6, 6, 6)))
    header = [(ticker, field) for ticker in tickers for field in fields] + rng.choice(
        ([], [None])
    )
    index_labels = [*index, index[-1], None, "NaT", "2025-13-01"]
    rows = []
    for label, close in zip(
        index_labels, _generate_random_walk(rng, len(index_labels)), strict=True
    ):
        cells = _corrupt_values(
            rng, [close] * (len(header) + rng.choice((0, 0, 0, 0, 0, 1, -3))), 0.01
        )
        rows.append((label, cells))
    return rng.choice(
        [(header, [*rows, None, ("2025-03-03", None)])] * 8
        + [(header, []), (None, rows), ([], None)]
    )


def _generate_vendor_replies(rng: Random, index: list[str]) -> list[tuple]:
    rows = []
    bulk_symbols = [f"S{n}" for n in range(30)]
    symbols_by_request = {
        2: (SYMBOL, "AB", "ab", "ELEVENCHARS", "UNASKED"),
        3: ("AB",),
        4: bulk_symbols,
        99: ("AB",),
    }
    for base_request_id, symbols in symbols_by_request.items():
        for request_id in (base_request_id, base_request_id + 10):
            for symbol in symbols:
                for attempt in rng.choice(
                    ((1,), (1, 1), (1, 2), (2, 1, 3), (3,), (0, 2))
                ):
                    failed = rng.random() < 0.25
                    payload = (
                        ("timed out", None, None)
                        if failed
                        else (None, *_generate_vendor_frame(rng, symbol, index))
                    )
                    rows.append((request_id, symbol, attempt, at(0), *payload))
    return [
        (reply_id, *row)
        for reply_id, row in zip(
            rng.sample(range(10_000), len(rows)), rows, strict=True
        )
    ]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    raw_prices = _generate_raw_prices(rng)
    trading_days = [
        (day(n), at(n, 9, 30), at(n, 16, 0))
        for n in range(-160, 190)
        if n % 7 < 5 and n % 45
    ]
    tables = {
        "raw_prices": raw_prices,
        "price_loads": _generate_price_loads(rng),
        "price_versions": _generate_price_versions(rng, raw_prices),
        "trades": _generate_trades(rng),
        "minute_bars": _generate_minute_bars(rng),
        "landing_lines": _generate_landing_lines(rng),
        "load_requests": _generate_load_requests((None,) * 5),
        "vendor_replies": _generate_vendor_replies(
            rng, [f"{day(n)}{' 00:00:00-04:00' * (n % 2)}" for n in range(18)]
        ),
        "intraday_requests": _generate_load_requests(("1m", None, "1h", "5m", "1m")),
        "intraday_replies": _generate_vendor_replies(
            rng, [f"{at(61, 3 * n)}{_OFFSETS[n % 5]}" for n in range(25)]
        ),
        "signal_versions": _generate_signal_versions(rng),
        "trading_days": trading_days,
    }
    return write_tables(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
