"""Small synthetic test tables covering the edge cases their schemas allow."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables

NAN, INF = float("nan"), float("inf")
# A Friday; DST starts on the following Sunday in the test session's time zone.
START = datetime(2024, 3, 8)
HALF_HOUR = timedelta(minutes=30)
HOT_CUSTOMER = 1

IDS = [
    "A",
    "a",
    " A\t",
    "007",
    "7",
    "é",
    "",
    "  ",
    None,
    'say "hi"',
    "x,y",
    "two\nlines",
]
TIMES = [
    "2024-03-10T02:30:00",
    "2024-03-10 02:30",
    "2024-03-10T02:30:00Z",
    "2024-10-27T02:30:00+02:00",
    "2024-10-27T02:30+01:00",
    "2024-12-31T23:59:59.1234567-00:30",
    "2024-01-01T00:00:00.5+23:59",
    " 2024-02-29\r\n",
    "2024-11-2",
    "2024-11-0",
    "2024-11-2T10:00",
    "2024-1-02",
    "2023-02-29",
    "0000-01-01",
    "2024-03-10T24:00",
    "2024-03-10T10:00:60",
    "2024-03-10T10",
    "2024-03-10T10:00.5",
    "2024-03-10Z",
    "2024-03-10+01:00",
    "2024-03-10T10:00+0100",
    "2024-03-10\N{LINE SEPARATOR}",
    "10/03/2024 10:00",
    "２０２４-03-10",
    "2024",
    "",
    None,
]
POWERS = [
    *("1.5", " 2 ", "+.5", "-3.", "1e-3", "2E+2", "0", "-0.0", "\v4\f"),
    *(
        "1e999",
        "NaN",
        "Infinity",
        "1,5",
        "1d",
        "1f",
        "0x10",
        "1_0",
        "０.５",
        ".",
        "e5",
        "",
        None,
    ),
]
UPLOADS = [
    None,
    "",
    "\N{BYTE ORDER MARK}\r\n\n",
    "timestamp,kw",
    "only\n1\n2\n",
    "ds,y\n2024-01-01,1\n",
    "time,comment\n2024-01-01,fine\n",
    "id;time;kw\n1;2024-01-01;2\n",
    '\N{BYTE ORDER MARK}"ID"," Time ","KW"\r\n\r\n"007","2024-01-01T00:30+01:00","1.5"\r\n',
    'id,note,time,kw\n1,"a, ""b""\n\nc",2024-01-01,2\n"x""y",,2024-01-02,3,surplus\n,,2024-01-03,4',
    "date,id,POWER,pdl,datetime,power\n2024-01-01,1,9,P,2024-01-01 10:00,0.25\n",
    "id,time,kw\n1,2024-01-2,1\n1,2024-01-03,oops\n1,2024-01-04\n1\n \n1,2024-01-05,5\n",
    "id,time,kw,energy_kwh\n1,2024-01-01,x,1\n1,2024-01-02,2,-1\n",
    'id,time,kw\n5" dial,2024-01-01,1\n6,2024-01-02,2\n',
    "time,Total Consumption,kw\n2024-01-01,7,1\n2024-01-01,7,1\n",
    ",,\n,,\n",
    "id,time,kw\n" + "".join(f'"a\nb",2024-01-01,{power}\n' for power in range(40)),
    "id,time,kw\n" + "".join(f"c,2024-01-{day},1\n" for day in range(41)),
]


def write_edge_case_tables(data_dir: Path) -> Path:
    rng = random.Random(7)
    residence_types = ["RP", "RS", "rs", "RP ", None, "all", "RP", "RP"]
    return write_tables(
        data_dir,
        meter_readings=meter_readings(rng),
        meter_export=meter_export(rng),
        upload_files=[
            (file_id, "upload.csv", START, text)
            for file_id, text in enumerate(UPLOADS * 2)
        ],
        known_residences=[*enumerate(residence_types, 1), (999, "RS")],
        training_samples=training_samples(rng),
        load_series=_load_series(rng),
        class_predictions=_class_predictions(rng),
        issued_forecasts=issued_forecasts(rng),
        trial_profiles=_trial_profiles(rng),
        scorecards=SCORECARDS,
    )


def _maybe_corrupt(rng: random.Random, value, probability: float = 0.1):
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < probability else value


def _half_hourly_timestamps(n: int, start: datetime = START) -> list[datetime]:
    return [start + step * HALF_HOUR for step in range(n)]


def meter_readings(rng: random.Random) -> list[tuple]:
    timestamps_by_customer = {
        HOT_CUSTOMER: _half_hourly_timestamps(150) * 4,
        2: _half_hourly_timestamps(22),
        3: _half_hourly_timestamps(23),
        4: _half_hourly_timestamps(24),
        5: _half_hourly_timestamps(1),
        6: _half_hourly_timestamps(3),
        7: _half_hourly_timestamps(4),
        8: _half_hourly_timestamps(120),
        9: _half_hourly_timestamps(96, START + timedelta(days=1)),
        10: [
            time + timedelta(microseconds=rng.randrange(10**8))
            for time in rng.sample(_half_hourly_timestamps(400), 90)
        ],
        11: [START] * 30,
        12: _half_hourly_timestamps(60, datetime(1969, 12, 31)),
        None: _half_hourly_timestamps(10),
    }
    rows = [
        (
            customer,
            time,
            _maybe_corrupt(
                rng, round(rng.uniform(-0.2, 3.0), 1), 0.15 * (len(series) > 80)
            ),
        )
        for customer, series in timestamps_by_customer.items()
        for time in series
    ]
    rows += [(13, time, 0.25) for time in _half_hourly_timestamps(52)]
    rows += [(14, time, 0.0) for time in _half_hourly_timestamps(60)]
    rows += [
        (15, time, rng.choice([None, NAN])) for time in _half_hourly_timestamps(40)
    ]
    rows += [(16, None, 1.0), (8, None, 2.0)]
    rows += [
        (HOT_CUSTOMER, time, None)
        for time in _half_hourly_timestamps(200, START + timedelta(days=4))
    ]
    rows += [(HOT_CUSTOMER, START + timedelta(days=9), 5.0)]
    rng.shuffle(rows)
    messages = [
        (row_id, *row, START + timedelta(days=rng.randrange(20)))
        for row_id, row in enumerate(rows)
    ]
    duplicate_message = (len(rows), HOT_CUSTOMER, START + 9 * HALF_HOUR, 1.1, START)
    return (
        messages
        + rng.sample([row for row in messages if row[1] in (HOT_CUSTOMER, 9)], 40)
        + [duplicate_message] * 300
    )


def meter_export(rng: random.Random) -> list[tuple]:
    records = [("A", time, "1") for time in TIMES]
    records += [("B", TIMES[0], power) for power in POWERS]
    records += [(customer, TIMES[1], "2") for customer in IDS]
    records += [
        (rng.choice(IDS), rng.choice(TIMES), rng.choice(POWERS)) for _ in range(150)
    ]
    rows = [(rng.choice(["north.csv", "North.csv"]), *record) for record in records]
    rows += [
        ("spotless.csv", None, TIMES[0], "1"),
        ("hopeless.csv", "A", "never", "much"),
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def training_samples(rng: random.Random) -> list[tuple]:
    def make_sample(sample_id: int) -> tuple:
        values = [rng.gauss(0, 1) * 10.0 ** (i - 3) for i in range(7)]
        values += [float(rng.randrange(5)), 5e4 + rng.gauss(0, 1), 0.1]
        values[0] *= 30 if rng.random() < 0.03 else 1
        time = (
            None
            if rng.random() < 0.3
            else START + timedelta(hours=rng.randrange(45, 55))
        )
        label = rng.choice(
            ["RP"] * 6
            + ["RS"] * 3
            + ["rs", " RP", "", None, "é", "😀", "ａ", 'a,"b"\nc']
        )
        return (
            sample_id,
            time,
            *(_maybe_corrupt(rng, value, 0.01) for value in values),
            label,
        )

    return [make_sample(sample_id) for sample_id in rng.sample(range(-50, 500), 243)]


def _load_series(rng: random.Random) -> list[tuple]:
    rows = [
        (
            series_id,
            START + timedelta(hours=rng.randrange(length)),
            _maybe_corrupt(rng, rng.uniform(0, 50)),
        )
        for series_id, length in enumerate([1, 2, 30, 45, 200])
        for _ in range(length + 3)
    ]
    return [*rows, (4, None, 1.0), (9, START, NAN)]


def _class_predictions(rng: random.Random) -> list[tuple]:
    def make_rows(
        model: str, n: int, labels: list, predictions: list, digits: int
    ) -> list[tuple]:
        return [
            (
                model,
                rng.choice(labels),
                rng.choice(predictions),
                _maybe_corrupt(rng, round(rng.random(), digits)),
            )
            for _ in range(n)
        ]

    rows = make_rows(
        "net", 400, ["RS", "RP", "RP", "rs", None], ["RS", "RP", "undecided", None], 3
    )
    rows += make_rows("Net", 60, ["RS", "RP"], ["RP"], 1)
    rows += make_rows("one class", 20, ["RS"], ["RS", "all"], 2)
    rows += make_rows("silent", 5, [None], [None], 2)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7]


def issued_forecasts(rng: random.Random) -> list[tuple]:
    rows = [
        (
            customer,
            model,
            START + timedelta(hours=issue_hour),
            START + timedelta(hours=issue_hour + step, minutes=offset_minutes),
            value,
        )
        for customer in (HOT_CUSTOMER, 8, 10, 13, 14, 15, 999)
        for issue_hour, offset_minutes in ((0, 0), (12, 20), (40, 0))
        for step in range(20)
        for value, models in (
            (_maybe_corrupt(rng, rng.uniform(-1, 3)), ("copy", "Copy")),
            (0.25, ("flat",)),
        )
        for model in models
    ]
    rows += [(5, "once", START, START, 1.0), (5, "never", START, START, None)]
    rows += [(8, "flat", START + timedelta(days=30), START + timedelta(days=31), 1.0)]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _trial_profiles(rng: random.Random) -> list[tuple]:
    samplers = {
        "tied": lambda: round(rng.uniform(-0.2, 3.0), 1),
        "Tied": lambda: rng.gauss(1, 4),
        "real": lambda: rng.choice([0.0, -0.0, 5.0]),
        "above": lambda: rng.uniform(50, 60),
        "below": lambda: -9.0,
        "void": lambda: NAN,
    }
    return [
        (step, name, START + timedelta(hours=step % 20), _maybe_corrupt(rng, sampler()))
        for name, sampler in samplers.items()
        for step in range(90)
    ]


_WEIGHTS = [40.0, -9.0, 2.0, 0.5, 0.03, -0.004, 0.0, 0.1, 0.0, 1.0]
SCORECARDS = [
    ("plain", -0.3, _WEIGHTS, None, None),
    (
        "patchy",
        0.2,
        _WEIGHTS,
        [0.001, None, NAN, INF, 2.0],
        [0.0, 2.0, None, NAN, -INF, -4.0],
    ),
    ("certain", 0.0, [1e6] * 10, [], []),
    ("undecided", 0.0, [0.0] * 10, None, None),
    ("short", 0.0, _WEIGHTS[:9], None, None),
    ("holey", 0.0, [None, *_WEIGHTS[1:]], None, None),
    ("unbounded", NAN, _WEIGHTS, None, None),
    ("draft", None, None, None, None),
]
