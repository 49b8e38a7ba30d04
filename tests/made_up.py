"""Synthetic test data, much of it deliberately malformed."""

import random
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_local_frame
from tallyhouse.sources.schemas import FEEDBACK, INVENTORY, SALES, TABLE_SCHEMAS, Source

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}

MISSING_VALUES = [None, None, "", "N/A", "nan", "NULL"]
INVALID_NUMBERS = [
    "12,5",
    "$9",
    "7d",
    "1f",
    "0x1p3",
    "Infinity",
    " ",
    "-",
    "1e",
    "٣",
    "1 2",
    " nan",
]
INVALID_DATES = [
    "31/02/2025",
    "2025-2-3",
    "2025-02-30",
    "1/1/25",
    "45123",
    "2025-03-01T00",
    "1/1/0000",
]

SKUS = [f"K-{number}{letter}" for number in range(10, 22) for letter in "AB"] + [
    "Ñ📦",
    "X",
]
UNMATCHED_SKUS = [
    "k-10a",
    " K-11B",
    "K-12",
    "K-1A",
    "K-113A",
    "K-41A",
    "ñ📦📦",
    "Y",
    " ",
    "OTHER",
]
SALE_IDS = [f"T{number}" for number in range(260)]

FILTERS = [
    (1, "everything", None, None, [], None),
    (2, "winter", date(2025, 12, 1), date(2026, 1, 15), None, []),
    (3, "half a period", date(2026, 1, 1), None, ["Laptops", "Laptops", "Nan"], None),
    (4, "reversed", date(2026, 1, 15), date(2025, 12, 1), None, None),
    (5, None, None, None, None, ["SUR", None, "unknown"]),
    (6, "only null", None, None, [None], None),
    (2**40, "winter again", date(2025, 12, 1), date(2026, 1, 15), None, []),
]

RAW_COLUMN_VALUES = {
    "category": [
        *("laptop", "LAPTOPS\t", " smart-phone", "Tablet\xa0", "Monitor"),
        *("???", "audio_hogar 3d"),
    ],
    "stock": ["0", "-4", "10", "10.5", " 30 ", "2e1", "+7", "7."],
    "unit_cost": [
        "0.1",
        "0.2",
        "10.10",
        "10.1",
        "20",
        "30.3",
        "0",
        "-1",
        "9000",
        "1.5e1",
        ".5",
    ],
    "reorder_point": ["5", "5.0", "12", "5.5", "3000000000", "1e2"],
    "lead_time_days": [
        *("5", "7 días", "4 - 9 DÍAS", "Inmediato "),
        *("12 dias", "-4", "3-", "2--1", "1e-1"),
    ],
    "warehouse": ["norte", " Norte", "SUR", "\xa0páramo", "na", "  "],
    "last_review": [
        *("2021-07-04", "2025-01-10", "12/1/2025", " 2/3/2026 "),
        *("2026-03-01", "2026-05-01"),
    ],
    "sale_date": [
        *(f"{day}/{month}/2025" for day in (1, 28) for month in (3, 8, 9, 11, 12)),
        *(
            "15/01/2026",
            "2026-01-15",
            "01/03/2026",
            "02/03/2026",
            " 5/4/2027\t",
            "29/02/2024",
        ),
    ],
    "quantity": ["1", "1", "2", "3", "3.0", " 4 ", "0", "-2", "2.5"],
    "unit_price": ["0.3", "0.2", "10.2", "10.1", "20.1", "45", "0", "5", "-1"],
    "shipping_cost": ["0", "0.1", "0.2", "0.3", "4.75"],
    "delivery_days": ["1", "3", "5", "5.0", "7", "9", "777", "-1"],
    "shipping_status": ["Recibido", "RECIBIDO ", "con_demora", " en reparto", " "],
    "city": [
        *(
            "BOG",
            "\tbog",
            "Bog",
            "Bogotá",
            "bogota",
            "med ",
            "Medelli\N{COMBINING ACUTE ACCENT}n",
        ),
        *("paso d'arenal", 'a,"b"\nc\\'),
    ],
    "channel": ["Online", "Online", "online", "Online ", "Tienda"],
    "product_rating": ["1", "2", "4.5", "5", "0", "99"],
    "logistics_rating": ["1", "3", "5.0", "9"],
    "comment_text": [
        "muy caro, no vale",
        'llegó "tarde"\r\nSaludos',
        "  bien 📦 ",
        "a\\",
        "...",
    ],
    "recommends": ["S", "tal vez"],
    "ticket_text": [
        *("Sí", "SI", "yEs", "1"),
        *("1.0", "true", " si", "si\N{COMBINING ACUTE ACCENT}", "no"),
    ],
    "age": ["17", "18", "35", "100", "101"],
    "nps": ["0.1", "0.2", "-0.3", "-100", "150", "-150", "40", "0"],
}


def create_raw_df(
    spark: SparkSession, source: Source, *rows: Mapping[str, str | None]
) -> DataFrame:
    """Create a raw DataFrame from partial rows; ``ingest_seq`` defaults to the 1-based index."""
    return create_local_frame(spark, build_raw_rows(source, rows), source.schema)


def build_raw_rows(source: Source, rows: Sequence[Mapping]) -> list[tuple]:
    """Expand partial rows to the source's raw schema, filling missing columns with nulls."""
    return [
        (row.get("ingest_seq", row_number), *map(row.get, source.columns))
        for row_number, row in enumerate(rows, 1)
    ]


def write_table(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table to a data directory; omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables from low-cardinality values, so keys repeat and amounts tie or cancel."""
    rng = random.Random(seed)

    def sample_value(column: str, choices: Sequence[str]) -> str | None:
        rand = rng.random()
        if rand < 0.07:
            return rng.choice(MISSING_VALUES)
        if rand < 0.12 and not column.endswith("_id"):
            return rng.choice(
                INVALID_DATES
                if column in ("sale_date", "last_review")
                else INVALID_NUMBERS
            )
        return rng.choice(choices)

    def generate_rows(
        source: Source, num_rows: int, **key_values: Sequence[str]
    ) -> list[tuple]:
        choices = RAW_COLUMN_VALUES | key_values
        rows = [
            [sample_value(column, choices[column]) for column in source.columns]
            for _ in range(num_rows)
        ]
        rows += rng.sample(rows, num_rows // 10)
        ingest_seqs = rng.sample(range(1, 5000), len(rows))
        return [
            (ingest_seq, *row)
            for ingest_seq, row in zip(ingest_seqs, rows, strict=True)
        ]

    sale_skus = SKUS + UNMATCHED_SKUS + SKUS[:1] * 15
    feedback_ids = (
        [f"F{number}" for number in range(400)] + ["stuck"] * 150 + ["f1", "F1 "]
    )
    return {
        "raw_inventory": generate_rows(INVENTORY, 40, sku_id=SKUS),
        "raw_transactions": generate_rows(
            SALES, 400, sku_id=sale_skus, transaction_id=SALE_IDS
        ),
        "raw_feedback": generate_rows(
            FEEDBACK,
            350,
            feedback_id=feedback_ids,
            transaction_id=[*SALE_IDS, " T1", "T999"],
        ),
        "inventory_updates": generate_rows(
            INVENTORY, 40, sku_id=SKUS[::2] + UNMATCHED_SKUS[::2]
        ),
        "transaction_updates": generate_rows(
            SALES,
            60,
            sku_id=sale_skus,
            transaction_id=[*SALE_IDS[:30], "N1", "N2", "N3"],
        ),
        "export_lines": _generate_pos_lines(rng),
        "saved_filters": FILTERS,
    }


def _generate_pos_lines(rng: random.Random) -> list[tuple]:
    columns = list(SALES.headers)
    headers = {
        "plain": ",".join(columns),
        "marked": "\N{BYTE ORDER MARK}"
        + ",".join(f'"{column}"' for column in reversed(columns)),
        "wider": ",".join(["Nota", *columns, "Nota", ""]),
        "lacking": ",".join(columns[1:]),
        "repeating": ",".join([*columns, columns[0]]),
        "misquoted": ",".join([*columns, 'No"ta']),
        "padded": ", ".join(columns),
    }
    fields = [
        "a",
        "1",
        " b ",
        "",
        "N/A",
        '"c,d"',
        '"e""f"',
        '""',
        '"NA"',
        "g\\",
        '"h\\"',
        "ñ📦",
    ] * 4
    fields += ['"open', 'in"side', '"i" ']
    lines = [(file_name, "") for file_name in ("plain", "blank")] + [
        ("no records", headers["plain"])
    ]
    lines += headers.items()
    for _ in range(150):
        record = ",".join(
            rng.choices(fields, k=rng.choice([0, 1, 9, 10, 10, 10, 11, 14]))
        )
        lines.append((rng.choice([*headers, "plain", "marked", "wider"]), record))
    multiline_csv = [
        "",
        '"No',
        f'ta",{headers["plain"]}',
        "",
        'a,"b',
        "",
        'c""',
        '",d',
        "e",
    ]
    lines += [
        (file_name, line)
        for file_name in ("spanning", "unclosed")
        for line in multiline_csv
    ]
    lines += [
        ("unclosed", '"f'),
        ("unclosed", "g"),
        ("only a mark", "\N{BYTE ORDER MARK}"),
    ]
    numbered_lines = [(3 * index, *line) for index, line in enumerate(lines, 1)]
    return rng.sample(numbered_lines, len(numbered_lines))
