"""Small shop datasets for tests. All rows, including the malformed pages, are synthetic."""

import json
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trug.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]

START = datetime(2024, 1, 1)
BOX_COLUMNS = (
    "purchase",
    "customer",
    "charge_date",
    "variety",
    "total_items",
    "current_percentage",
)


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def write_shop(data_dir: Path, tables: Tables) -> str:
    """Write each table as a single-file Parquet directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append a part file, advancing its mtime so that streams read it after earlier files."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path = table_dir / f"part-{part_index:03d}.parquet"
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    os.utime(path, (path.stat().st_mtime + part_index,) * 2)


def tables_from_boxes(boxes: list[tuple]) -> Tables:
    """Build tables from ``(purchase, customer, charge_date, keys)`` tuples. Box IDs start at 1.

    Each key produces a line item with that key as both its variety and its product group,
    labelled ``<key> x``.
    """
    lines = [
        (box_id, key) for box_id, (*_, keys) in enumerate(boxes, 1) for key in keys
    ]
    return {
        "variety": [(key, key, "x") for key in sorted({key for _, key in lines})],
        "cart_box": [
            (n, *box[:3], None, None, None, START) for n, box in enumerate(boxes, 1)
        ],
        "cart_box_item": [
            (n, box_id, key, key, START) for n, (box_id, key) in enumerate(lines, 1)
        ],
    }


def worked_example() -> Tables:
    """Return a six-purchase dataset small enough to verify by hand."""
    catalogue = [
        ("v1", "rose", "red"),
        ("v2", "rose", "red"),
        ("v3", "rose", "white"),
        ("v4", "lily", "white"),
        ("v5", "tulip", "yellow"),
        ("v6", "fern", "green"),
        ("v7", "lily", "red"),
        ("v8", "rose", None),
        ("v9", "tulip", "red"),
    ]
    boxes = [
        (1, 1, 1, 20180105, "SB", 5, 40),
        (2, 1, 1, 20180105, "SB", 10, 50),
        (3, 2, 1, 20180210, "SB", 15, 60),
        (4, 3, 2, 20180101, "SB", 20, 100),
        (5, 4, 2, 20180301, "SB", None, 100),
        (6, 5, 3, 20180402, "SB", 30, 75),
        (7, None, 3, 20180403, "SB", 99, 99),
        (8, 6, 4, 20180101, None, 7, 10),
    ]
    lines_by_box = {
        1: [("v1", "rose"), ("v2", "rose"), ("v4", "lily")],
        2: [("v6", "fern")],
        3: [("v1", "rose"), ("v4", "lily")],
        4: [("v1", "rose"), ("v6", "fern")],
        5: [("v2", "rose"), ("v4", "lily"), ("v5", "tulip"), ("v6", "fern")],
        6: [("v4", "lily"), ("v5", "tulip"), ("v8", "rose"), ("v99", "fern")],
        7: [("v1", "rose")],
        8: [("v3", "rose"), ("v7", None)],
        99: [("v1", "rose")],
    }
    lines = [
        (box_id, *line)
        for box_id, box_lines in lines_by_box.items()
        for line in box_lines
    ]
    return {
        "variety": catalogue,
        "cart_box": [(*box, START) for box in boxes],
        "cart_box_item": [
            (item_id, *line, START) for item_id, line in enumerate(lines, 1)
        ],
        "replacement": [
            ("v1", "v3"),
            ("v7", "v4"),
            ("v1", "v2"),
            ("v3", "v9"),
            ("v6", None),
        ],
        "customer_list": [("everyone", customer) for customer in (1, 2, 3, 4)],
    }


class EdgeCaseShop:
    """Random shop data with frequent nulls, duplicates, ties, orphaned keys and edge-case text."""

    # "ｚ" sorts before "🌹" by code point, but after it by UTF-16 code unit.
    GROUPS = (
        "rose",
        "spray rose",
        "spray",
        "Rose",
        "rose ",
        " lily",
        "",
        "ｚ",
        "🌹",
        "é",
        "é",
    )
    COLORS = ("red", "rose red", "red ", "", "crème")
    DATES = (
        20220505,
        20230101,
        20230102,
        20230231,
        20231231,
        20240101,
        20240102,
        20240909,
    )
    WORDS = ("a", "A", "", "b\tc", "d\ne", "f g", "ｚ", "🌹", "h", "i", "j", "k", "l")
    LISTS = ("a/b=c", "", "007", "Zürich", "nobody")

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.keys = [f"v{i}" for i in range(40)] + ["", " v1", "V1"]
        self.catalogue = {
            key: (self.maybe(self.GROUPS), self.maybe(self.COLORS)) for key in self.keys
        }
        self.customers = [-1, 0, 2**62, *range(1, 60)]

    def maybe(self, choices, null_probability: float = 0.06):
        return (
            None
            if self.random.random() < null_probability
            else self.random.choice(choices)
        )

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def moment(self) -> datetime:
        return at(days=91 * self.random.randrange(5))

    def box(self) -> tuple:
        purchase = self.maybe(range(700), 0.15)
        default_customer = self.customers[(purchase or 0) % len(self.customers)]
        return (
            purchase,
            self.maybe(
                [default_customer] * 8 + [0, self.random.choice(self.customers)]
            ),
            self.maybe([*self.DATES * 4, 0, -5, 230514]),
            self.maybe(
                ["box-assorted", "box-assorted", "BOX-ASSORTED", "box-full", ""], 0.3
            ),
            self.maybe([0.0, 0.5, 12.0, 80.0, 1e6], 0.3),
            self.maybe([0.1, 33.3, 100.0, -4.0], 0.3),
        )

    def line(self) -> tuple:
        # Skew sales toward the first keys; the last keys are never sold.
        variety = self.maybe([*self.keys[:3] * 5, *self.keys[3:28], "", "ghost"], 0.03)
        catalogue_group = self.catalogue.get(variety, ("fern",))[0]
        group = self.maybe(
            [catalogue_group] * 9 + [self.random.choice(self.GROUPS)], 0.03
        )
        return self.maybe(range(920), 0.02), variety, group

    def fields(self, names, values) -> dict:
        """Build a record, omitting each null field with 50% probability."""
        pairs = zip(names, values)
        return {
            name: value
            for name, value in pairs
            if value is not None or self.maybe([1], 0.5)
        }

    def line_page(self) -> dict:
        lines = [
            (self.maybe(range(30)), *self.line()[1:])
            for _ in range(self.random.randrange(40))
        ]
        names = ("_KEY", "cart_box", "variety", "product_group")
        results = [
            self.fields(names, (self.maybe(range(-40, 120)), *line)) for line in lines
        ]
        boxes = {
            key: self.fields(BOX_COLUMNS, self.box())
            for key in self.random.sample(range(35), 28)
        }
        for box in boxes.values():
            box["purchase"] = self.maybe(range(40))
        varieties = {
            key: self.fields(
                ("product_group", "color"),
                self.catalogue.get(self.maybe([key], 0.3), ("new", None)),
            )
            for key in self.random.sample([*self.keys[:30], "ghost"], 26)
        }
        fetched_results = self.maybe(
            [{"cart_box": boxes, "variety": varieties}] * 9 + [{"cart_box": boxes}]
        )
        return self.fields(("fetched_results", "results"), (fetched_results, results))

    def box_page(self) -> dict:
        extra_fields = {
            "mixed": [1, "1", True],
            "Mixed": [1, 1.0],
            "a.b `c`": [[1], []],
            "cart_box": [{"x": {"y": 1}}],
            "never": [None],
        }
        return {
            "results": [
                self.fields(
                    ("_KEY", *BOX_COLUMNS, *extra_fields),
                    (
                        self.maybe(range(150)),
                        *self.box(),
                        *map(self.maybe, extra_fields.values()),
                    ),
                )
                for _ in range(self.random.randrange(20))
            ]
        }

    def page(self, page_id: int) -> tuple:
        model = self.random.choice(["cart_box_item"] * 5 + ["cart_box"] * 3)
        payload = self.line_page() if model == "cart_box_item" else self.box_page()
        body = json.dumps(
            payload, indent=self.maybe([1], 0.7), ensure_ascii=page_id % 2 == 0
        )
        malformed = [
            None,
            "",
            " ",
            "null",
            "<html></html>",
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
            '{"error": "busy"}',
            '{"results": null}',
            '{"results": {}}',
            '{"results": [{}]}',
        ]
        return (
            page_id,
            model,
            self.moment(),
            malformed[page_id] if page_id < len(malformed) else body,
        )

    def message(self) -> tuple:
        text = " ".join(self.random.choices(self.WORDS, k=self.random.randrange(8)))
        sent_at = at(seconds=self.random.choice([0, 59.999999, 60, 61, 200, -1]))
        return self.maybe(["k", ""], 0.3), self.maybe([text]), self.maybe([sent_at])

    def tables(self) -> Tables:
        choices = self.random.choices
        randrange = self.random.randrange
        labels = [f"{group} {color}" for group, color in self.catalogue.values()] + [
            None,
            "",
            "?",
        ]
        all_keys = [*self.keys, "ghost", "other ghost"]
        chain = [(self.keys[n], self.keys[n + 1]) for n in range(27, 37)]
        edges = [
            (self.maybe(all_keys[:28]), self.maybe(all_keys[:28] + all_keys[38:]))
            for _ in range(25)
        ]
        members = [
            (name, self.maybe(self.customers))
            for name in self.LISTS[:-1]
            for _ in range(45)
        ]
        return {
            "variety": [(key, *entry) for key, entry in self.catalogue.items()],
            "cart_box": [(key, *self.box(), self.moment()) for key in range(900)],
            "cart_box_item": self.repeated(
                [(key, *self.line(), self.moment()) for key in range(4000)]
            ),
            "replacement": self.repeated(
                [*chain, *edges, ("v1", "v1"), ("loop", "loop")]
            ),
            "result_page": [self.page(key) for key in range(70)],
            "box_update": self.repeated(
                [
                    (
                        key,
                        randrange(850, 950),
                        *self.box(),
                        self.moment(),
                        self.moment(),
                    )
                    for key in range(300)
                ]
            ),
            "customer_list": [*members, (self.LISTS[-1], 999)],
            "suggestion_request": self.repeated(
                [
                    (
                        key,
                        self.maybe([*self.customers, 999], 0.5),
                        self.maybe([",".join(choices(all_keys, k=randrange(12)))], 0.3),
                        self.moment(),
                    )
                    for key in range(80)
                ]
            ),
            "draft_basket": [
                (key, self.maybe([choices(labels, k=randrange(12))]))
                for key in range(60)
            ],
            "topic_message": [
                (
                    key,
                    *message,
                    at(seconds=self.random.choice([-0.5, 0, 1.999999, 2, 3, 61])),
                )
                for key, message in enumerate(
                    self.repeated([self.message() for _ in range(200)])
                )
            ],
        }
