"""Small synthetic test tables in which nearly every row is an edge case."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bandfunnel.domain import STANDARD_WINDOW
from bandfunnel.sources.tables import SCHEMAS

START = STANDARD_WINDOW.start
END = STANDARD_WINDOW.end
ONE_MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_IDS = [
    "",
    " ",
    "c1",
    "C1",
    " C1",
    "C1 ",
    "a,b",
    'q"q',
    '""',
    "back\\slash",
    "two\nlines",
    "#x",
    "null",
    "\\N",
]
CAMPAIGNS = [
    None,
    "",
    "A",
    "a",
    "A ",
    "x,y",
    'say "hi"',
    "end\\",
    "é",
    "é",
    "～",
    "\U0001f381",
    "n" * 5000,
]
EDGE_CASE_KPIS = [
    *(None, nan, inf, -inf, 0.0, -0.0, -3.5),
    *(2.0, 9.999999, 10.0, 20.0, 30.0, 50.0, 50.000001, 52.0, 100.0, 200.0, 1e9),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    START,
    START - ONE_MICROSECOND,
    END,
    END + ONE_MICROSECOND,
    datetime(2014, 12, 1),
    datetime(2014, 12, 16) - ONE_MICROSECOND,
    datetime(2014, 12, 16),
    datetime(2014, 11, 2, 1, 30),
    datetime(2015, 3, 8, 2, 30),
]
DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 1, 1, 24, 48, 49, 168, 500, -3, -100)
]

# Raw field values for export lines, many of them deliberately malformed.
NUMBER_STRINGS = [
    *(
        "10",
        "50.0",
        "2",
        "52",
        "30.5",
        " 12.5 ",
        "+.5e2",
        "1.e1",
        "5E1",
        "-0",
        "9.99",
        "50.01",
        "1e400",
    ),
    *(
        "NaN",
        "nan",
        "-nan",
        "inf",
        "-Infinity",
        "",
        " ",
        "N/A",
        "\\N",
        "12.5d",
        "12f",
        "0x1p4",
        "1_0",
        "12,50",
    ),
    *(".", "1e", "\t12", "١٢", "12\u0085"),
]
TIMESTAMP_STRINGS = [
    *(
        "2014-12-01 05:36:54",
        "2014-12-01 05:36:55",
        "2014-12-15 05:36:55",
        "2014-12-15 05:36:56",
    ),
    *(
        "2014-12-5 1:2:3",
        "2014-12-1 9:0:0",
        "2015-03-08 02:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
    ),
    *(
        "1969-12-31 23:59:59",
        "0000-01-01 00:00:00",
        "2014-02-30 00:00:00",
        "2014-12-05 24:00:00",
    ),
    *(
        "2014-12-05 10:00:60",
        "2014-12-05",
        "2014",
        "2014-12-05T10:00:00",
        "05/12/2014 10:00:00",
    ),
    *(" 2014-12-05 10:00:00", "2014-12-05 10:00:00 ", "2014-12-05 10:00:00.5", ""),
]
CODE_STRINGS = [
    "05",
    "+5",
    " 15 ",
    "-5",
    "99",
    "5.0",
    "",
    "2147483647",
    "2147483648",
    "1e1",
    "five",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet and return the directory. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, deterministically for a given seed."""
    rng = _RandomDataGenerator(seed)
    consumers = [(rng.consumer(), *rng.kpis()) for _ in range(260)]
    events = [rng.event() for _ in range(3500)]
    updates = [
        (
            update_id,
            rng.consumer(),
            rng.moment() or START,
            rng.random() < 0.2,
            *rng.kpis(),
        )
        for update_id in range(300)
    ]
    bands = [
        (10.0, 50.0),
        (50.0, 10.0),
        (30.0, 30.0),
        (-inf, inf),
        (nan, 50.0),
        (10.0, nan),
        (0.0, 0.0),
    ]
    slabs = [(kpi, *band) for kpi in ("kpi1", "kpi6", "KPI1", "kpi9") for band in bands]
    windows = [
        (START, END),
        (END, START),
        (END, END - ONE_MICROSECOND),
        (None, END),
        (datetime(1900, 1, 1), datetime(2100, 1, 1)),
    ]
    requests = [
        (report_type, 10.0, 50.0, *window)
        for report_type in ("by_time", "by_day", "unique")
        for window in windows
    ]
    requests += [("unique", *band, START, END) for band in [*bands, (None, 50.0)]]
    requests += [
        (report_type, 10.0, 50.0, START, END) for report_type in (None, "BY_DAY")
    ]
    return {
        "consumers": consumers + consumers[:20],
        "campaign_events": events
        + events[:150]
        + [(*row[:4], row[4] + timedelta(days=40)) for row in events[:150]],
        "kpi_updates": updates + updates[:30],
        "kpi_slabs": [(slab_id, *slab) for slab_id, slab in enumerate(slabs)],
        "report_requests": [
            (request_id, *request)
            for request_id, request in enumerate(requests, start=-1)
        ],
        "kpi_lines": rng.lines(lambda: [rng.number_text() for _ in range(2)], 400),
        "wide_kpi_lines": rng.lines(
            lambda: [rng.number_text(0.1) for _ in range(12)], 400, " remark, 7"
        ),
        "event_lines": rng.lines(rng.event_fields, 1200),
    }


class _RandomDataGenerator(random.Random):
    def sometimes(self, edge_cases, default, probability=0.25):
        return self.choice(edge_cases) if self.random() < probability else default

    def consumer(self):
        return (
            "house"
            if self.random() < 0.3
            else self.sometimes(EDGE_CASE_IDS, f"c{self.randrange(110)}", 0.12)
        )

    def kpis(self):
        return [
            self.sometimes(EDGE_CASE_KPIS, self.randrange(140) / 2, p)
            for p in (0.3, 0.2, 0.05, 0.05, 0, 0.05)
        ]

    def moment(self):
        base_ts = START + timedelta(
            days=self.randrange(-3, 18), hours=self.randrange(4)
        )
        return self.sometimes(
            EDGE_CASE_TIMESTAMPS,
            base_ts + self.choice([0, 0, 0, 1]) * ONE_MICROSECOND,
            0.1,
        )

    def event(self):
        event_ts = self.moment()
        code = self.choice([5] * 9 + [15] * 3 + [30] * 3 + [32, 32, 7, None])
        campaign = self.sometimes(CAMPAIGNS, self.choice(["A", "B", "C", "D"]), 0.3)
        return (
            self.consumer(),
            campaign,
            event_ts,
            code,
            (event_ts or START) + self.choice(DELAYS),
        )

    def number_text(self, edge_case_probability=0.4):
        return self.sometimes(
            NUMBER_STRINGS, str(self.randrange(600) / 10), edge_case_probability
        )

    def event_fields(self):
        event_ts = self.sometimes(
            TIMESTAMP_STRINGS, str(START + timedelta(days=self.randrange(-2, 17)))
        )
        code = self.sometimes(CODE_STRINGS, self.choice(["5", "15", "30", "32"]))
        return [self.choice(CAMPAIGNS[1:]), event_ts, code]

    def lines(self, make_fields, count, suffix=""):
        texts = [
            "",
            "",
            ",",
            ",,,",
            '"',
            '""',
            "id,kpi1,kpi2,code",
            "c1,1,2,3,,,,,,,,,",
        ]
        texts.append('c1,10,20,"' + '""x' * 4000 + '"')
        while len(texts) < count:
            fields = [self.consumer().replace("\n", ""), *make_fields()]
            if self.random() < 0.5:
                fields = ['"' + field.replace('"', '""') + '"' for field in fields]
            text = ",".join(fields) + self.sometimes(
                [",extra", ',"open', ",", suffix, suffix], ""
            )
            pos = self.randrange(len(text) + 1)
            texts.append(
                self.sometimes(
                    [text[:pos], f'{text[:pos]}"{text[pos:]}', self.choice(texts)],
                    text,
                    0.15,
                )
            )
        return [
            (i, "blank.csv" if i == 0 else f"{i % 3}.csv", text)
            for i, text in enumerate(texts)
        ]
