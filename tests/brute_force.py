"""Brute-force Python reference implementations of the jobs that can't be expressed in SQL."""

import csv
import io
from collections import Counter

from tillflow.functions.values import MISSING_MARKERS
from tillflow.schemas import CSV_COLUMN_NAMES, DETAILS_SCHEMA, HEADERS_SCHEMA


def parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    lines = [
        fields
        for fields in csv.reader(
            io.StringIO(text.encode().decode("utf-8-sig"), newline="")
        )
        if fields
    ]
    return (lines[0], lines[1:]) if lines else ([], [])


def deduplicate_column_names(names: list[str]) -> list[str]:
    unique_names = []
    for index, name in enumerate(names):
        if name == "":
            unique_names.append(f"Unnamed: {index}")
        elif name not in names[:index]:
            unique_names.append(name)
        else:
            candidates = (f"{name}.{suffix}" for suffix in range(1, 2 * len(names)))
            unique_names.append(
                next(
                    candidate
                    for candidate in candidates
                    if candidate not in names + unique_names
                )
            )
    return unique_names


def check_file_structure(text: str) -> tuple:
    names, records = parse_csv(text)
    missing = [
        name
        for name in CSV_COLUMN_NAMES.values()
        if name not in deduplicate_column_names(names)
    ]
    n_short = sum(len(r) < len(names) for r in records)
    n_long = sum(len(r) > len(names) for r in records)
    checks = {
        "empty": not names,
        "missing_columns": missing,
        "long_records": n_long,
        "no_records": not records,
    }
    status = next((status for status, failed in checks.items() if failed), "ok")
    return status, len(records), n_short, n_long, ",".join(missing)


def parse_file_rows(text: str) -> list[tuple]:
    if check_file_structure(text)[0] != "ok":
        return []
    names, records = parse_csv(text)
    rows = [dict(zip(deduplicate_column_names(names), record)) for record in records]
    return [
        tuple(
            None if row.get(name) in MISSING_MARKERS else row.get(name)
            for name in CSV_COLUMN_NAMES.values()
        )
        for row in rows
    ]


def expected_initial_load(files_in_order: list[list[dict]]) -> list[tuple]:
    """Return the header and detail records the initial load should store, given each file's parsed rows."""
    transactions = {}
    for rows in files_in_order:
        headers = {
            (
                r["id_text"],
                r["store_text"],
                r["customer_text"],
                r["sold_at"],
                r["amount_text"],
            )
            for r in rows
        }
        txn_ids = {row["transaction_id"] for row in rows}
        detail_ids = {row["transaction_detail_id"] for row in rows}
        if (
            len(headers) == len(txn_ids)
            and len(detail_ids) == len(rows)
            and not any(row["broken"] for row in rows)
        ):
            for txn_id in txn_ids:
                transactions.setdefault(
                    txn_id, [row for row in rows if row["transaction_id"] == txn_id]
                )

    detail_id_counts = Counter(
        row["transaction_detail_id"] for rows in transactions.values() for row in rows
    )
    records = []
    for txn_id, rows in transactions.items():
        if all(detail_id_counts[row["transaction_detail_id"]] == 1 for row in rows):
            header = [rows[0][name] for name in list(HEADERS_SCHEMA)[1:]]
            records.append(("header", txn_id, txn_id, *header, *[None] * 5))
            for row in rows:
                detail = [row[name] for name in list(DETAILS_SCHEMA)[2:]]
                records.append(
                    (
                        "detail",
                        row["transaction_detail_id"],
                        txn_id,
                        *[None] * 4,
                        *detail,
                    )
                )
    return records


def components(edges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
