"""Generation queries against a plain-Python version of every rule, row by row."""

from __future__ import annotations

import datetime as dt
import struct
from decimal import Decimal

import pytest
import xxhash

from ordermill.functions import vocab
from ordermill.operators import generate as gen
from ordermill.plans import generation, storage
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.sources.tables import load_shop, scan_table
from tests.conftest import data_dir
from tests.test_functions import python_draw

SEED = gen.SEED
SPAN = 2**60
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def draw(tag, key):
    return python_draw(SEED, tag, key)


def pick(tag, key, words):
    return words[draw(tag, key) % len(words)]


def uniform(tag, key, lo, hi):
    return lo + draw(tag, key) % (hi - lo + 1)


def instant(tag, key):
    start = int((gen.SPAN_START - EPOCH).total_seconds() * 1000)
    end = int((gen.SPAN_END - EPOCH).total_seconds() * 1000)
    ms = start + draw(tag, key) % (end - start)
    return EPOCH + dt.timedelta(milliseconds=ms)


def status(key):
    u = draw("status", key) / SPAN
    running = 0.0
    for i, w in enumerate(gen.STATUS_WEIGHTS, start=1):
        running += w
        if u < running:
            return i
    return len(gen.STATUS_WEIGHTS)


def price(key):
    a, b = draw("price_a", key) % 10**6, draw("price_b", key) % 10**6
    cents = 99 + (2 * 199000 * a * b + 10**12) // (2 * 10**12)
    return Decimal(cents) / 100


def home(key):
    is_home = draw("home", key) / SPAN < gen.HOME_SHARE
    if is_home:
        return True, pick("home_town", key, vocab.HOME_TOWNS), vocab.HOME_COUNTRY
    country, town = vocab.ABROAD_PLACES[draw("home_abroad", key) % len(vocab.ABROAD_PLACES)]
    return False, town, country


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def ids(spark, root, table):
    return sorted({r.id for r in scan_table(spark, root, table, ["id"]).collect()})


def as_dict(df, key="id"):
    return {r[key]: tuple(r) for r in df.collect()}


def test_seeded_draw(spark, root):
    got = as_dict(generation.seeded_draw(spark, root))
    assert got == {k: (k, draw("draw", k)) for k in ids(spark, root, ORDERS)}


def test_uniform_int(spark, root):
    got = as_dict(generation.uniform_int(spark, root))
    assert got == {k: (k, uniform("quantity", k, 1, 5)) for k in ids(spark, root, ORDER_ITEMS)}


def test_weighted_choice(spark, root):
    got = as_dict(generation.weighted_choice(spark, root))
    assert got == {k: (k, status(k)) for k in ids(spark, root, ORDERS)}


def test_pick_vocabulary(spark, root):
    got = as_dict(generation.pick_vocabulary(spark, root))
    assert got == {k: (k, pick("word", k, generation.TEST_WORDS)) for k in ids(spark, root, PRODUCTS)}


def test_uniform_timestamp(spark, root):
    got = {k: v[1].astimezone(dt.timezone.utc) for k, v in as_dict(generation.uniform_timestamp(spark, root)).items()}
    assert got == {k: instant("created", k) for k in ids(spark, root, CUSTOMERS)}


def test_skewed_price(spark, root):
    got = as_dict(generation.skewed_price(spark, root))
    assert got == {k: (k, price(k)) for k in ids(spark, root, PRODUCTS)}


def test_bernoulli_mix(spark, root):
    got = as_dict(generation.bernoulli_mix(spark, root))
    assert got == {k: (k, *home(k)) for k in ids(spark, root, CUSTOMERS)}


def test_generate_customers(spark, root):
    got = {k: (v[1], v[2], v[3], v[4], v[5].astimezone(dt.timezone.utc))
           for k, v in as_dict(generation.generate_customers(spark, root)).items()}
    want = {}
    for k in ids(spark, root, CUSTOMERS):
        first, last = pick("first_name", k, vocab.FIRST_NAMES), pick("last_name", k, vocab.LAST_NAMES)
        domain = pick("domain", k, vocab.EMAIL_DOMAINS)
        _, city, country = home(k)
        want[k] = (f"{first} {last}", f"{first}.{last}.{k}@{domain}".lower(), city, country, instant("created", k))
    assert got == want


def test_generate_products(spark, root):
    got = as_dict(generation.generate_products(spark, root))
    want = {k: (k, " ".join([pick("adjective", k, vocab.PRODUCT_ADJECTIVES), pick("material", k, vocab.PRODUCT_MATERIALS),
                            pick("noun", k, vocab.PRODUCT_NOUNS)]), uniform("category", k, 1, 12), price(k))
            for k in ids(spark, root, PRODUCTS)}
    assert got == want


def test_generate_orders(spark, root):
    got = as_dict(generation.generate_orders(spark, root))
    customers = ids(spark, root, CUSTOMERS)
    start = gen.SPAN_START.date()
    want = {k: (k, customers[uniform("customer", k, 1, len(customers)) - 1], status(k),
                start + dt.timedelta(days=draw("order_date", k) % gen.SPAN_DAYS))
            for k in ids(spark, root, ORDERS)}
    assert got == want


def test_generate_order_items(spark, root):
    got = sorted(tuple(r) for r in generation.generate_order_items(spark, root).collect())
    products = ids(spark, root, PRODUCTS)
    prices = {r.id: r.price for r in scan_table(spark, root, PRODUCTS).collect()}
    want, next_id = [], 1
    for order in ids(spark, root, ORDERS):
        for line in range(1, uniform("line_count", order, 2, 4) + 1):
            product = products[_line_draw("product", order, line) % len(products)]
            quantity = 1 + _line_draw("quantity", order, line) % 5
            want.append((next_id, order, product, quantity, prices[product]))
            next_id += 1
    assert got == want


def _line_draw(tag, order, line):
    h = xxhash.xxh64_intdigest(struct.pack("<q", SEED), 42)
    h = xxhash.xxh64_intdigest(tag.encode(), h)
    h = xxhash.xxh64_intdigest(struct.pack("<q", order), h)
    h = xxhash.xxh64_intdigest(struct.pack("<q", line), h)
    return h & (SPAN - 1)


def test_report_suite_round_trips(spark, root, scratch_dir):
    from ordermill.operators.reports import REPORTS
    from tests.helpers import canonical

    written = {r.report: r.row_count for r in storage.shop_report_suite(spark, root, scratch_dir).collect()}
    db = load_shop(spark, root)
    assert set(written) == set(REPORTS)
    for name, fn in REPORTS.items():
        back = spark.read.parquet(f"{scratch_dir}/{name}")
        assert back.count() == written[name]
        assert canonical(back.collect()) == canonical(fn(db).collect())
