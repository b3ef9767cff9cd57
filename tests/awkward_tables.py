"""Generate a small synthetic test dataset of edge-case values."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "null",
    "a,b",
    '"',
    'say ""twice""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds\n",
    "#comment",
    "tab\there",
    "nul\0byte",
    "\ufeffmark",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f4e6",
    'long, "text" ' * 1600,
]
COUNTRY_CODES = [
    "HUB",
    "AAA",
    "AUS",
    "ESP",
    "esp",
    " ESP ",
    "Twinland",
    "",
    'a,"b',
    "x\ny",
    "\uff5e",
    "\U0001f4e6",
]

_PRICES = (
    "0 -3.5 1 1 2.5 7 12.75 40 107 333.33 262144.01 262144.02 98765432109.87".split()
)
_QUANTITIES = [0, -4, 1, 1, 2, 8, 40, 201, 9000, 3_000_000_000]
_DATES = [
    "0001-01-01",
    "1582-10-10",
    "1899-12-31",
    "1900-01-01",
    "2100-12-31",
    "2101-01-01",
    "9999-12-31",
]
_DATES += 3 * [
    "2015-12-31",
    "2016-01-01",
    "2016-02-29",
    "2016-12-31",
    "2022-12-31",
    "2023-01-01",
    "2024-06-15",
]
_CATEGORIES = ["1201", "1201", "1201", "1201 ", "0101000000", "0101000100", "9", ""]
_BAD_NUMBERS = [
    "",
    " 5",
    "5 ",
    *"+5 1e3 1. .5 1.234 NaN 1,5 \u0663".split(),
    "9" * 17,
    "9" * 30,
    "-",
    "00",
    "-0",
]
_BAD_DATES = [
    "",
    "2023-02-29",
    "2024-1-5",
    "05/10/2024",
    "2024-10-01 ",
    "2024-10-01T00",
    "0000-01-01",
    "12024-01-01",
]
_MALFORMED_LINES = [
    "",
    " ",
    "short,line",
    "," * 12,
    't,"unclosed,B,,1,1,2020-01-01',
    't,"A"x,B,,1,1,2020-01-01',
]
_TRANSACTION_HEADER = [
    "tid",
    "origin",
    "destination",
    "description",
    "price",
    "quantity",
    "transaction_date",
]
_EDGE_HEADERS = [
    ["origin", "destination", "price", "quantity"],
    ["quantity", "note", "destination", "price", "origin"],
    ["price", "origin", "destination"],
    ["Origin", "destination", "price", "quantity"],
]
_COLUMN_TYPES = {"price": pa.decimal128(18, 2), "load_no": pa.int32()}


def write_edge_case_tables(output_dir):
    rng = _RandomValueGenerator(7)
    trades = _generate_trades(rng)
    tables = {
        "trades": trades,
        "graph_trades": _generate_graph_trades(rng, trades),
        "trade_csv": _generate_csv_lines(rng, [_TRANSACTION_HEADER] * 3),
        "edge_csv": _generate_csv_lines(rng, _EDGE_HEADERS),
        "trade_feed": _generate_trade_feed(rng),
        "edge_list": [rng.edge() for _ in range(150)] * 120,
        "priced_edges": _generate_priced_edges(rng),
        "countries": [
            {"code": "AAA", "name": "Twinland", "region": None},
            {"code": "AUS", "name": " TWINLAND", "region": "South"},
            {"code": "ESP", "name": "hub", "region": "North"},
            {"code": "aus", "name": None, "region": "all"},
            {"code": "", "name": "ESP", "region": "unknown"},
        ],
        "sites": [
            {
                "code": code,
                "name": rng.maybe(EDGE_CASE_TEXTS),
                "country": rng.maybe(COUNTRY_CODES),
            }
            for code in COUNTRY_CODES[::2]
        ],
        **_generate_order_tables(rng),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        type_overrides = {} if name == "trade_feed" else _COLUMN_TYPES
        schema = pa.schema(
            (field.name, type_overrides.get(field.name, field.type))
            for field in table.schema
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")


class _RandomValueGenerator(random.Random):
    def maybe(self, values, convert=lambda value: value):
        return None if self.random() < 0.06 else convert(self.choice(values))

    def route(self):
        """Return a skewed route: a third of origins are forced to HUB, and the first few codes are oversampled."""
        weighted_codes = COUNTRY_CODES + COUNTRY_CODES[:4] * 2
        return {
            "origin": "HUB" if self.random() < 1 / 3 else self.maybe(weighted_codes),
            "destination": self.maybe(weighted_codes),
        }

    def edge(self):
        return {
            **self.route(),
            "price": self.maybe(_PRICES, Decimal),
            "quantity": self.maybe(_QUANTITIES),
        }

    def text(self, valid_values, invalid_values):
        return (
            self.choice(invalid_values)
            if self.random() < 0.25
            else str(self.choice(valid_values))
        )


def _generate_trades(rng):
    trades = [
        {
            "id": f"t{index}",
            **rng.route(),
            "description": rng.maybe(EDGE_CASE_TEXTS),
            "price": rng.maybe(_PRICES, Decimal),
            "quantity": rng.maybe(_QUANTITIES),
            "unit": rng.maybe(["kg", "kg", "KG", ""]),
            "transaction_date": rng.maybe(_DATES, date.fromisoformat),
            "product_category": rng.maybe(_CATEGORIES),
        }
        for index in range(300)
    ]
    duplicates_with_new_ids = [
        {**trades[index % 5], "id": f"again{index}"} for index in range(70)
    ]
    return trades + duplicates_with_new_ids + trades[:40] + [trades[50]] * 60


def _generate_graph_trades(rng, trades):
    loaded_edges = [
        {name: value for name, value in trade.items() if name != "product_category"}
        for trade in trades[20:140]
        if None not in (trade["origin"], trade["destination"])
    ]
    stale_edges = [
        {**edge, "description": rng.maybe(EDGE_CASE_TEXTS)}
        for edge in loaded_edges[:10]
    ]
    same_id_edges = [{**edge, "id": "gone"} for edge in loaded_edges[:50]]
    return loaded_edges + stale_edges + loaded_edges[30:40] + same_id_edges


def _generate_csv_lines(rng, headers):
    """Generate lines for one partly malformed CSV file per header, plus a headerless file and a header-only file."""

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def generate_record(header):
        values = {
            "tid": f"t{rng.randrange(1000)}",
            **rng.route(),
            "price": rng.text(_PRICES, _BAD_NUMBERS),
            "quantity": rng.text(_QUANTITIES, _BAD_NUMBERS),
            "transaction_date": rng.text(_DATES, _BAD_DATES),
        }
        return to_csv_line(
            [values.get(name, rng.choice(EDGE_CASE_TEXTS)) for name in header]
        )

    files = {
        "headless.csv": [(2, generate_record(headers[0]))],
        "bare.csv": [(1, to_csv_line(headers[0]))],
    }
    for index, header in enumerate(headers):
        records = [generate_record(header) for _ in range(110 // (index + 1))]
        content = [
            to_csv_line(header),
            *records,
            *_MALFORMED_LINES,
            to_csv_line(header),
            *records[:5],
        ]
        files[f"file {index}.csv"] = enumerate(content, 1)
    numbered_lines = ((name, *line) for name, lines in files.items() for line in lines)
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line": line}
        for line_id, (name, line_no, line) in enumerate(numbered_lines)
    ]


def _generate_trade_feed(rng):
    midnights = [
        datetime(2024, 11, 3, tzinfo=UTC),
        datetime(2024, 11, 9, tzinfo=UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    offsets_us = [-600_000_000, -1, 0, 0, 1, 599_999_999, 600_000_000, 600_000_001]
    messages = [
        {
            "tid": f"t{rng.randrange(150)}" if index % 3 else "corrected often",
            **rng.route(),
            "description": rng.maybe(["", "null"]),
            "price": rng.maybe([0, -5, 1, 1, 107, 500, 10**15]),
            "quantity": rng.maybe(_QUANTITIES),
            "transaction_date": rng.maybe([rng.text(_DATES, _BAD_DATES)]),
            "sent_at": rng.choice(midnights)
            + timedelta(microseconds=rng.choice(offsets_us)),
        }
        for index in range(300)
    ]
    resent_messages = [
        {**message, "sent_at": message["sent_at"] + timedelta(microseconds=2)}
        for message in messages[:5]
    ]
    delivered_messages = (
        messages + resent_messages + messages[:30] + [messages[40]] * 60
    )
    rng.shuffle(delivered_messages)
    return [
        {"message_id": message_id, **message}
        for message_id, message in enumerate(delivered_messages, -20)
    ]


def _generate_priced_edges(rng):
    edges = [rng.edge() for _ in range(110)]
    loaded_edges = [
        {**edge, "load_no": rng.choice([-3, 1, 2, 2, 9])} for edge in edges + edges[:12]
    ]
    new_origin_edges = [
        {**edges[0], "origin": code, "load_no": 9}
        for code in ("\uff5enew", "\U0001f4e6new", "0")
    ]
    return [
        {"edge_id": edge_id, **edge}
        for edge_id, edge in enumerate(loaded_edges + new_origin_edges, -5)
    ]


def _generate_order_tables(rng):
    edge_case_floats = [math.nan, math.inf, -math.inf, 1e300, 0.0, 0.4, -2.5]
    line_items = [
        {
            "l_orderkey": rng.randrange(12),
            "l_partkey": rng.maybe([1, 1, 2, 3]),
            "l_suppkey": rng.maybe(range(7)),
            "l_quantity": rng.maybe(edge_case_floats + [1.0, 2.9, 8.0, 40.0] * 6),
            "l_extendedprice": rng.maybe(
                edge_case_floats + [1.0, 19.999, 107.0, 250.5] * 6
            ),
        }
        for _ in range(250)
    ]
    return {
        "lineitem": line_items + line_items[:10],
        "orders": [
            {"o_orderkey": key, "o_custkey": rng.maybe(range(7))} for key in range(11)
        ],
        "customer": [{"c_custkey": key, "c_nationkey": key % 5} for key in range(6)],
        "supplier": [{"s_suppkey": key, "s_nationkey": key % 5} for key in range(6)],
        "nation": [{"n_nationkey": key, "n_name": f"NATION_{key}"} for key in range(4)],
    }
