"""Reports worked out in plain Python, row by row, for the tests to compare with."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from ordermill.schema import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS


def _rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _by(rows: list[dict], column: str) -> dict:
    found = defaultdict(list)
    for r in rows:
        found[r[column]].append(r)
    return found


def _total(values: list) -> object:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _money(lines: list[dict]) -> Decimal | None:
    total = _total([None if None in (x["quantity"], x["unit_price"]) else x["quantity"] * x["unit_price"] for x in lines])
    return None if total is None else total.quantize(Decimal("0.01"), ROUND_HALF_UP)


def _last(value) -> tuple:
    """Sort key: largest first, null last."""
    return (value is None, 0 if value is None else -value)


def pending_orders(root: str) -> list[tuple]:
    customers, new = _by(_rows(root, CUSTOMERS), "id"), {s["id"] for s in _rows(root, ORDER_STATUSES) if s["name"] == "new"}
    found = [(o["id"], c["name"], c["email"], c["city"], o["order_date"], "new")
             for o in _rows(root, ORDERS) if o["status_id"] in new and o["customer_id"] is not None for c in customers[o["customer_id"]]]
    return sorted(found, key=lambda r: (r[4] or datetime.date.min, r[0]))


def _sold(root: str) -> dict:
    """Lines of each product that is in the catalogue: (id, name, category id) to lines."""
    lines = _by(_rows(root, ORDER_ITEMS), "product_id")
    return {(p["id"], p["name"], p["category_id"]): lines[p["id"]] for p in _rows(root, PRODUCTS) if lines[p["id"]]}


def category_revenue(root: str) -> list[tuple]:
    names, lines = {c["id"]: c["name"] for c in _rows(root, CATEGORIES)}, defaultdict(list)
    for (_, _, category), sold in _sold(root).items():
        if category in names:
            lines[names[category]] += sold
    found = [(name, len({x["order_id"] for x in sold} - {None}), _total([x["quantity"] for x in sold]), _money(sold)) for name, sold in lines.items()]
    return sorted(found, key=lambda r: (_last(r[3]), r[0].encode()))


def top_products(root: str, n: int = 10) -> list[tuple]:
    names = {c["id"]: c["name"] for c in _rows(root, CATEGORIES)}
    found = [(product, name, names[category], _total([x["quantity"] for x in sold]), _money(sold))
             for (product, name, category), sold in _sold(root).items() if category in names]
    return [r[1:] for r in sorted(found, key=lambda r: (_last(r[3]), r[0]))[:n]]


def best_sellers(root: str, n: int = 5) -> list[tuple]:
    found = [(product, name, _total([x["quantity"] for x in sold])) for (product, name, _), sold in _sold(root).items()]
    return [r[1:] for r in sorted(found, key=lambda r: (_last(r[2]), r[0]))[:n]]


def loyal_customers(root: str, min_orders: int = 10, n: int = 20) -> list[tuple]:
    kept = {s["id"] for s in _rows(root, ORDER_STATUSES) if s["name"] != "cancelled"}
    lines, orders, groups = _by(_rows(root, ORDER_ITEMS), "order_id"), _by(_rows(root, ORDERS), "customer_id"), defaultdict(list)
    for c in _rows(root, CUSTOMERS):
        groups[c["id"], c["name"], c["email"], c["city"]] += [x for o in orders[c["id"]] if o["status_id"] in kept for x in lines[o["id"]]]
    found = [(*who, len({x["order_id"] for x in bought}), _money(bought)) for who, bought in groups.items()]
    found = [r for r in found if r[4] >= min_orders]
    return sorted(found, key=lambda r: (_last(r[5]), [(v is not None, v) for v in r[:4]]))[:n]


def _hundredths(part: Decimal | int, whole: int) -> Decimal:
    return (Decimal(part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)


def monthly_cancellation_rate(root: str) -> list[tuple]:
    names, months = _by(_rows(root, ORDER_STATUSES), "id"), defaultdict(list)
    for order in _rows(root, ORDERS):
        day = order["order_date"]
        months[day and f"{day.year}-{day.month:02d}"] += [s["name"] == "cancelled" for s in names[order["status_id"]]]
    found = [(month, len(flags), sum(flags), _hundredths(100 * sum(flags), len(flags))) for month, flags in months.items() if flags]
    return sorted(found, key=lambda r: r[0] or "")


def country_order_value(root: str) -> list[tuple]:
    """Buyers live in the country of each stored row of theirs; a row stored twice weighs twice in the mean."""
    lines, orders = _by(_rows(root, ORDER_ITEMS), "order_id"), _by(_rows(root, ORDERS), "customer_id")
    buyers, numbers, totals = defaultdict(set), defaultdict(set), defaultdict(list)
    for customer in _rows(root, CUSTOMERS):
        for order in orders[customer["id"]]:
            if lines[order["id"]]:
                buyers[customer["country"]].add(customer["id"])
                numbers[customer["country"]].add(order["id"])
                totals[customer["country"]].append(_money(lines[order["id"]]))
    known = {country: [t for t in found if t is not None] for country, found in totals.items()}
    found = [(c, len(buyers[c]), len(numbers[c]), _hundredths(sum(known[c]), len(known[c])) if known[c] else None) for c in buyers]
    return sorted(found, key=lambda r: (-r[2], (r[0] or "").encode()))
