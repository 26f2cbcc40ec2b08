"""Generate a small dataset with many edge cases. All values, including the corrupt ones, are synthetic.

IDs, amounts and timestamps are drawn from small pools, so ties, duplicates and key conflicts are common.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from tillflow.functions.csv_text import BYTE_ORDER_MARK
from tillflow.sources.landing import DEFAULT_CSV_HEADER

_EXTREME_IDS = [-(2**63), -7, 0, 2**53 + 1, 2**63 - 1]
_AMOUNTS = [10.0, 10.0, 12.5, 19.9, 19.9, 25.25, 33.1, 48.0, 0.0, -19.9]
_INVALID_AMOUNTS = [None, float("nan"), float("inf"), float("-inf")]
_DATE_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.987654321",
    "%Y/%m/%d %H:%M:%SZ",
    "%Y.%m.%dT%H:%M-05:00",
    "\t%Y%m%d %H:%M:%S\xa0",
    "%Y-%m-%d",
    "%m/%d/%Y %H:%M:%S",
]
_INVALID_DATES = [
    None,
    "",
    "NA",
    " ",
    "2024-02-30",
    "9999-12-31",
    "202403",
    '3, "4"\r\n5\\',
]
_EDGE_CASE_DATES = [*_INVALID_DATES, "27/3/2024", "2024-03-31 02:30"]
_START_TIMES = [
    datetime(2024, 1, 31, 23, 59, 30),
    datetime(2024, 3, 31, 1, 59, 40),
    datetime(2024, 5, 6, 12),
]
_STORES = [
    (1, "Alder"),
    (1, "Alder"),
    (2, "Birch"),
    (2, "Cedar"),
    (3, "Birch"),
    (4, None),
    (5, ""),
    (7, "birch "),
    (8, "No amounts"),
    (99, "No sales"),
    (None, "Unassigned"),
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of each table, keyed by table name."""
    rng = Random(seed)
    headers = [
        _generate_header(rng, transaction_id)
        for transaction_id in [*range(1, 400), *_EXTREME_IDS]
    ]
    transaction_ids = [
        *(header[0] for header in headers[:330]),
        *_EXTREME_IDS,
        None,
        900,
    ]
    details = [
        _generate_detail(rng, detail_id, rng.choice(transaction_ids))
        for detail_id in [*range(1, 1300), *_EXTREME_IDS]
    ]
    staged_headers, staged_details = _generate_staged_batch(rng, headers, details)
    return {
        "stored_transactions": headers,
        "stored_details": details,
        "staged_transactions": staged_headers,
        "staged_details": staged_details,
        "transaction_feed": generate_feed(rng),
        "landed_files": _files(rng),
        "stores": _STORES,
    }


def generate_feed(rng: Random, deliveries: int = 14) -> list[tuple]:
    """Generate deliveries with overlapping IDs starting at 390, each with up to two injected errors."""
    day_offsets = sorted(rng.sample(range(2 * deliveries), deliveries))
    return [
        (*row, date(2024, 5, 1) + timedelta(day_offset))
        for i, day_offset in enumerate(day_offsets)
        for row in _generate_export_rows(rng, range(390 + 4 * i, 404 + 4 * i))
    ]


def _random_date_string(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_EDGE_CASE_DATES)
    timestamp = rng.choice(_START_TIMES) + timedelta(
        days=rng.choice([0, 0, 0, 1, 4, 9]), seconds=rng.randrange(90)
    )
    return timestamp.strftime(rng.choice(_DATE_FORMATS))


def _random_amount(rng: Random, key: int) -> float | None:
    """Return a random amount. The invalid value is fixed per key because deduplication may keep either NaN or null."""
    common = rng.choice(_AMOUNTS)
    rare = round(rng.paretovariate(0.8) * 20, 2)
    return rng.choices([common, rare, _INVALID_AMOUNTS[key % 4]], [7, 2, 1])[0]


def _generate_header(rng: Random, transaction_id: int) -> tuple:
    store_id = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, None])
    customer_id = rng.choice([1, 1, 1, None, rng.randrange(40)])
    return (
        transaction_id,
        store_id,
        customer_id,
        _random_date_string(rng),
        (
            _INVALID_AMOUNTS[transaction_id % 4]
            if store_id == 8
            else _random_amount(rng, transaction_id)
        ),
    )


def _generate_detail(
    rng: Random, detail_id: int | None, transaction_id: int | None
) -> tuple:
    rare_product_id = rng.randrange(20, 60)
    chained_product_id = 100 + (transaction_id or 0) % 9 + rng.randrange(2)
    product_id = rng.choice(
        [1, 2, 3, 10, -5, None, rare_product_id, chained_product_id]
    )
    quantity = rng.choice([1, 1, 2, 3, 0, -1, None])
    price = _random_amount(rng, detail_id or 0)
    total = rng.choice([price, price, _random_amount(rng, detail_id or 0)])
    return (
        detail_id,
        transaction_id,
        product_id,
        rng.choice([None, None, None, 1, 2]),
        quantity,
        total,
        price,
    )


def _generate_staged_batch(
    rng: Random, headers: list[tuple], details: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    transaction_ids = [*range(370, 470), *_EXTREME_IDS, 900]
    staged_headers = rng.sample(headers, 40) + [
        _generate_header(rng, rng.choice(transaction_ids)) for _ in range(120)
    ]
    detail_ids = [*range(1250, 1500), None, None, None]
    staged_details = rng.sample(details, 80)
    staged_details += [
        _generate_detail(rng, rng.choice(detail_ids), rng.choice(transaction_ids))
        for _ in range(200)
    ]
    staged_details = [detail for detail in staged_details if detail[1] is not None]
    return staged_headers + rng.sample(staged_headers, 20), staged_details + rng.sample(
        staged_details, 30
    )


def _generate_purchase_rows(
    transaction_id: int, edition: int, line_count: int
) -> list[list]:
    """Generate the raw string rows of one purchase. The output is deterministic for the given arguments."""
    header_rng = Random(f"{transaction_id} {edition}")
    raw_id = header_rng.choice(
        [
            f"{transaction_id}",
            f"{transaction_id}",
            f"0{transaction_id}",
            f"{transaction_id}.0",
            f" +{transaction_id}",
        ]
    )
    store_id = header_rng.choice(["1", "01", "2", "3.00", "6", "NA"])
    customer_id = header_rng.choice(["5", "", None, "9007199254740993"])
    header = [
        raw_id,
        store_id,
        customer_id,
        _random_date_string(header_rng),
        header_rng.choice(["19.9", "1e2", "-.5", "300", "nan", "7."]),
    ]
    detail_rng = Random(transaction_id)
    return [
        [
            *header,
            f"{transaction_id * 10 + i}",
            raw_id,
            detail_rng.choice(["1", "2"]),
            detail_rng.choice(["", "4"]),
            "2",
            "5",
            "2.5",
        ]
        for i in range(line_count)
    ]


def _generate_export_rows(rng: Random, transaction_ids: range) -> list[list]:
    rows = [
        row
        for transaction_id in transaction_ids
        if rng.random() < 0.9
        for row in _generate_purchase_rows(
            transaction_id,
            edition=int(rng.random() < 0.15),
            line_count=rng.choice([2, 2, 2, 3]),
        )
    ]
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        row = rng.choice(rows)
        column_index, value = rng.choice(
            [
                (None, None),
                (3, "2024-05-06 12:00:00.5"),
                (4, "300.0"),
                (5, rng.choice(rows)[5]),
                (5, f"{rng.choice(transaction_ids) * 10 - 100}"),
                (5, "17"),
                rng.choice([(0, "T-1"), (0, None), (6, "NA"), (6, f"{row[0]} ")]),
                rng.choice(
                    [
                        (5, "null"),
                        (9, "1.5"),
                        (10, "12,50"),
                        (11, "inf"),
                        (1, "9223372036854775808"),
                    ]
                ),
            ]
        )
        if column_index is None:
            rows.append(list(row))
        else:
            row[column_index] = value
    return rows


def _files(rng: Random) -> list[tuple]:
    texts = [
        _render_csv(rng, _generate_export_rows(rng, range(2 * i, 2 * i + 4)))
        for i in range(10, 90)
    ]
    duplicates = rng.sample(texts, 5)
    texts += [
        "",
        "\n\r\n",
        BYTE_ORDER_MARK,
        ",".join(DEFAULT_CSV_HEADER),
        "a,a,a.1,,a,NA,\n1",
        *duplicates,
    ]
    return [
        (file_id, "export.csv", datetime(2024, 5, rng.randrange(1, 6)), text)
        for file_id, text in enumerate(texts)
    ]


def _render_csv(rng: Random, rows: list[list]) -> str:
    table = [list(DEFAULT_CSV_HEADER), *rows]
    if rng.random() < 0.3:
        table[0][6] = "TransactionID.1"
    for column_name in rng.sample(["Note", "Note", "", 'a,"b"\nc'], rng.randrange(4)):
        notes = [
            column_name,
            *(rng.choice(["", 'say "hi",\r\n\nthen \\', "é" * 3000]) for _ in rows),
        ]
        table = [[*row, note] for row, note in zip(table, notes)]
    column_order = rng.sample(
        range(len(table[0])), len(table[0]) - (rng.random() < 0.1)
    )
    table = [[row[i] for i in column_order] for row in table]
    table[-1] = rng.choices([table[-1], table[-1][:-1], [*table[-1], ""]], [8, 1, 1])[0]

    buffer = io.StringIO(newline="")
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
    ).writerows(table)
    return rng.choice(["", BYTE_ORDER_MARK, "\n"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )
