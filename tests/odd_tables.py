"""Generate small versions of all input tables that cover edge cases. All rows, names and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

COUNTRY_CODES = ["uk", "fr", "de", "es", "it", "us"]
EDGE_CASE_COUNTRIES = [
    None,
    "",
    "UK",
    "uk ",
    " Fr ",
    "zz",
    "?",
    "ünï",
    "\U0001f30d",
    "￥",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2017-02-30",
    "05/01/2017",
    " 2017-01-05",
    "2017-01-05\n",
    "2017",
    "0000-01-01",
    "２０１７-01-05",
]
OUTLIER_DATES = ["1500-3-1", "2016-06-20", "2031-1-1"]
NAMES = [
    "Ann",
    "Anna",
    "ann ",
    "Zoë",
    "Zoë",
    "ZOË",
    "İz",
    "ΟΔΥΣ",
    "A  B",
    "a\tb",
    "x" * 5000,
    "x" * 4999,
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NULL",
    'say "hi"; ok',
    '"',
    "a,b",
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "\ufeffmark",
]
BUSY_ACCOUNT, FULL_FLIGHT = 500, 2**40
PASSENGER_IDS = [*range(45), -7, 2**62]
LEG_HEADER = "passengerId,flightId,from,to,date"


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    legs = _generate_legs(rng)
    return write_tables(
        data_dir,
        flight_legs=legs,
        passengers=[
            (rng.choice([*PASSENGER_IDS, None, 900, 901]), *_name(rng))
            for _ in range(70)
        ]
        + [(3, "A", "B")] * 2,
        leg_file_lines=_number_lines(_make_leg_files(legs)),
        passenger_file_lines=_number_lines(_make_passenger_files()),
        leg_updates=_generate_leg_updates(rng, legs),
        passenger_updates=_generate_passenger_updates(rng),
        watched_passengers=[
            (None, date(2017, 1, 1)),
            (4, None),
            (777, date(2017, 1, 1)),
        ]
        + [(1, date(2017, 1, day)) for day in (1, 1, 9)]
        + [(20, date(2016, 12, 25)), (BUSY_ACCOUNT, date(2017, 6, 25))],
        countries=[
            (code, code.upper(), "West" if code < "g" else "East")
            for code in [*COUNTRY_CODES, "nz"]
        ],
        pair_requests=[
            (9, None, None, None),
            (4, 5, None, None),
            (5, 2, date(2017, 1, 1), date(2017, 1, 20)),
            (6, 3, date(2017, 1, 1), date(2017, 1, 20)),
            (7, 0, date(2017, 1, 10), date(2017, 1, 12)),
            (8, 1, date(2017, 2, 1), date(2017, 1, 1)),
            (2, 2**31 - 1, None, date(2018, 1, 1)),
        ],
        lineitem=[
            (rng.choice([0, *range(40)]), rng.choice([None, *range(25)]))
            for _ in range(200)
        ],
        orders=[
            (key, rng.choice([None, datetime(1995, 1, 1 + key, 23)]))
            for key in range(30)
        ],
        events=_generate_events(rng),
    )


def _generate_legs(rng: random.Random) -> list[tuple]:
    """Generate legs for overlapping travel groups, with one skewed passenger ID, one skewed flight ID and about 10% corrupted rows."""
    legs, flight_id = [], 0
    for start in (
        [date(2016, 12, 28)] * 8 + [date(2017, 6, 20)] * 4 + [date(2017, 12, 20)] * 2
    ):
        group, day, country = (
            rng.sample(PASSENGER_IDS, rng.randint(2, 6)),
            start,
            rng.choice(COUNTRY_CODES[:2]),
        )
        for _ in range(rng.randint(4, 12)):
            flight_id, day = flight_id + 1, day + timedelta(
                rng.choice([0, 1, 1, 2, 3, 14, 15])
            )
            origin, country = country, rng.choice(COUNTRY_CODES)
            passenger_ids = [
                member for member in group if rng.random() < 0.9
            ] + rng.sample(PASSENGER_IDS, 1)
            passenger_ids += [BUSY_ACCOUNT] * rng.choice([0, 1, 5])
            date_str = rng.choice(
                [day.isoformat(), f"{day.year}-{day.month}-{day.day}"]
            )
            legs += [
                (passenger_id, flight_id, origin, country, date_str)
                for passenger_id in passenger_ids
            ]
    legs += [
        (passenger_id, FULL_FLIGHT, "fr", "de", "2017-01-11")
        for passenger_id in [*PASSENGER_IDS[5:], BUSY_ACCOUNT]
    ]
    legs = [_damaged(rng, leg) if rng.random() < 0.1 else leg for leg in legs]
    legs += [
        (passenger_id, shared_flight_id, "uk", "uk", "2017-03-01")
        for passenger_id in (100, 101, 102)
        for shared_flight_id in (-1, -2)
    ]
    legs += [
        (103, None, "fr", None, "2017-03-01"),
        (104, 1, None, None, "2017-03-01"),
        (None,) * 5,
    ] * 2
    rng.shuffle(legs)
    return legs


def _damaged(rng: random.Random, leg: tuple) -> tuple:
    column_index = rng.randrange(len(leg))
    value = rng.choice(
        [
            [None],
            [None],
            EDGE_CASE_COUNTRIES,
            EDGE_CASE_COUNTRIES,
            EDGE_CASE_DATES + OUTLIER_DATES * 3,
        ][column_index]
    )
    return (*leg[:column_index], value, *leg[column_index + 1 :])


def _name(rng: random.Random) -> tuple:
    return rng.choice(NAMES * 2 + EDGE_CASE_NAMES), rng.choice(
        ["Lee", " LEE"] * 12 + EDGE_CASE_NAMES
    )


def _generate_leg_updates(rng: random.Random, legs: list[tuple]) -> list[tuple]:
    target_legs = rng.sample(legs, 70) + [
        (rng.choice(PASSENGER_IDS), *leg[1:]) for leg in rng.sample(legs, 90)
    ]
    updates = []
    for update_id in rng.sample(range(-50, 1000), 300):
        operation, leg = rng.choice(["put"] * 6 + ["cancel"] * 3 + ["PUT"]), rng.choice(
            target_legs
        )
        leg = (
            (*leg[:2], None, None, None)
            if operation == "cancel"
            else rng.choice([leg, leg, _damaged(rng, leg)])
        )
        updates.append(
            (
                update_id,
                datetime(2017, 3, 26) + timedelta(minutes=30 * rng.randrange(8)),
                operation,
                *leg,
            )
        )
    return updates + rng.sample(updates, 60)


def _generate_passenger_updates(rng: random.Random) -> list[tuple]:
    updates = []
    for update_id in rng.sample(range(-50, 1000), 200):
        timestamp = datetime(2016, 12, 30) + timedelta(hours=12 * rng.randrange(60))
        operation = rng.choice(["put"] * 4 + ["erase", ""])
        passenger_id = rng.choice([*PASSENGER_IDS, None, 950] + [1] * 30)
        updates.append((update_id, timestamp, operation, passenger_id, *_name(rng)))
    return updates + rng.sample(updates, 20)


def _generate_events(rng: random.Random) -> list[tuple]:
    timestamps = [None, *[datetime(2024, 1, 1, hour) for hour in range(20)]]
    event_types = [None, "error", "ERROR", "click", "view", ""]
    user_ids = [None, 1, 1, 1, 2, 3]
    events = [
        (
            rng.randrange(9),
            rng.choice(timestamps),
            rng.choice(user_ids),
            rng.choice(event_types),
        )
        for _ in range(300)
    ]
    return (
        events
        + events[:30]
        + [(1, timestamps[1], 8, "error"), (1, timestamps[1], 9, None)]
    )


def _make_leg_files(legs: list[tuple]) -> dict[str, list[str]]:
    csv_lines = [
        ",".join("" if value is None else str(value).rstrip("\n") for value in leg)
        for leg in legs
    ]
    return {
        "plain.csv": [LEG_HEADER, *csv_lines],
        "in/a folder/ü*?.csv": [
            'date,"to",from,,flightId,passengerId,"x""y",to',
            '2017-1-5,"",uk,,7,"8",,fr',
            '"2017-01-05","a,""b""", uk ,,007,999999999999999999,x,',
        ],
        "_damaged.csv": [
            LEG_HEADER,
            LEG_HEADER,
            "",
            "1,2,uk,fr",
            "1,2,uk,fr,2017-01-05,",
            '1,2,"uk,fr,2017-01-05',
            '1,2,u"k,fr,2017-01-05',
            '1,2,"uk" ,fr,2017-01-05',
            " 1,2,uk,fr,2017-01-05",
            "1,-2,uk,fr,2017-01-05",
            "١,2,uk,fr,2017-01-05",
            "1,1234567890123456789,uk,fr,2017-01-05",
            "1,2,uk,fr,2017-02-29",
        ],
        "lower.csv": [LEG_HEADER.lower(), "1,2,uk,fr,2017-01-05"],
        "broken.csv": [f'"{LEG_HEADER}', "1,2,uk,fr,2017-01-05"],
        "blank first.csv": ["", LEG_HEADER, "1,2,uk,fr,2017-01-05"],
        "header only.csv.gz": [LEG_HEADER],
    }


def _make_passenger_files() -> dict[str, list[str]]:
    return {
        "people.csv": [
            "passengerId,firstName,lastName",
            "1,Ann,Lee",
            "1,Ann,Lee",
            '2," padded ",NULL',
            '3,"","a;b,""c"""',
            "4,back\\,Zoë",
            "x,No,Id",
            '5,"cut',
        ],
        "turned.csv": ["lastName,age,passengerId,firstName", "Account,1,500,Block"],
        "short.csv": ["passengerId,lastName", "6,Lee"],
    }


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    """Return (file name, line number, line) rows. Line numbers start at an arbitrary offset and have gaps."""
    return [
        (name, len(name) - 12 + 2 * index, line)
        for name in files
        for index, line in enumerate(files[name])
    ][::-1]
