"""A small hand-made card funnel covering nulls, duplicates and period and window edges.

Rows are made up for the tests; the expected marts were worked out by hand from the rules.
"""

from datetime import date, datetime
from decimal import Decimal

from cardflow.model import ACCOUNTS_SCHEMA, PRODUCTS_SCHEMA, PROPOSALS_SCHEMA, PURCHASES_SCHEMA
from cardflow.sources.tables import CardTables

AS_OF = date(2024, 4, 15)
LOADED = datetime(2024, 4, 10)


def ts(text):
    return datetime.fromisoformat(text)


PRODUCTS = [  # display names as in the products table
    (1, "Clássico Brasil"), (2, "Clásica México"), (3, "Garantia Brasil"), (4, "Empresas Brasil"),
    (5, "Básico Brasil"), (6, "Ágil México"), (7, "Básica México"), (8, "Clásica Argentina"),
    (9, "Empresas México"),
]

PROPOSALS = [
    (1, "MLA", 8, "2024-01-05 10:00:00"),
    (1, "MLA", 8, "2024-01-20 00:00:00"),
    (1, "MLA", 7, "2024-02-01 00:00:00"),
    (1, "MLB", 1, "2024-02-10 00:00:00"),
    (2, "MLB", 1, "2019-12-31 23:59:59"),
    (2, "MLB", 5, "2024-02-11 00:00:00"),
    (3, "MLB", 1, "2022-06-01 00:00:00"),
    (3, "MLB", 1, "2024-03-31 23:59:59"),
    (None, "MLM", 2, "2024-03-02 00:00:00"),
    (4, "ZZZ", 99, "2024-01-09 00:00:00"),
    (5, "MLA", 8, "2024-04-01 00:00:00"),
    (6, None, 8, "2024-01-10 00:00:00"),
]

ACCOUNTS = [
    (10, "MLA", 8, "2024-01-10 12:00:00"),
    (11, "MLA", 8, "2024-01-15 00:00:00"),
    (12, "MLB", 1, "2024-02-20 00:00:00"),
    (13, "MLB", 1, "2024-03-31 00:00:00"),
    (14, "MLM", 1, "2024-02-05 00:00:00"),
    (14, "MLM", 1, "2024-02-05 00:00:00"),
    (15, None, 8, "2024-01-11 00:00:00"),
    (16, "MLA", 8, "2023-03-31 00:00:00"),
    (17, "MLB", 1, "2024-02-25 00:00:00"),
]

PURCHASES = [
    (10, "MLA", "virtual", "purchase", "approved", "5.00", "2024-01-09 00:00:00"),
    (10, "MLA", "virtual", "purchase", "approved", "10.00", "2024-01-10 08:00:00"),
    (10, "MLA", "contactless", "purchase", "approved", "20.01", "2024-02-09 23:59:59"),
    (10, "MLA", "virtual", "purchase", "approved", "40.00", "2024-02-10 00:00:00"),
    (11, "MLA", "virtual", "purchase", "rejected", "99.00", "2024-01-16 00:00:00"),
    (11, "MLA", "virtual", "refund", "approved", "99.00", "2024-01-17 00:00:00"),
    (12, "MLB", "virtual", "purchase", "approved", None, "2024-02-21 00:00:00"),
    (13, "MLB", "contactless", "purchase", "approved", "7.50", "2024-04-05 00:00:00"),
    (14, "MLM", "virtual", "purchase", "approved", "12.50", "2024-02-06 00:00:00"),
]


def tables(spark) -> CardTables:
    products = spark.createDataFrame(
        [(i, n, None, None, None) for i, n in PRODUCTS], PRODUCTS_SCHEMA
    )
    proposals = spark.createDataFrame(
        [(k + 1, c, s, p, "app", ts(t), LOADED) for k, (c, s, p, t) in enumerate(PROPOSALS)],
        PROPOSALS_SCHEMA,
    )
    accounts = spark.createDataFrame(
        [(a, 100 + a, s, p, "active", ts(t), LOADED) for a, s, p, t in ACCOUNTS], ACCOUNTS_SCHEMA
    )
    purchases = spark.createDataFrame(
        [
            (1000 + k, a, s, ct, op, st, Decimal(amt) if amt else None, 1, 7, "SHOP", "5411",
             ts(t), ts(t), LOADED)
            for k, (a, s, ct, op, st, amt, t) in enumerate(PURCHASES)
        ],
        PURCHASES_SCHEMA,
    )
    return CardTables(proposals, accounts, purchases, products)


EXPECTED_M1 = [
    ("2024-01", None, 8, 1, 0, 1),
    ("2024-01", "MLA", 8, 2, 2, 0),
    ("2024-01", "ZZZ", 99, 1, 1, 0),
    ("2024-02", "MLA", 7, 1, 0, 1),
    ("2024-02", "MLB", 1, 1, 1, 0),
    ("2024-02", "MLB", 5, 1, 1, 0),
    ("2024-03", "MLB", 1, 1, 0, 1),
    ("2024-03", "MLM", 2, 1, 0, 1),
]
EXPECTED_M2 = [
    ("2024-01", None, 8, 1),
    ("2024-01", "MLA", 8, 2),
    ("2024-02", "MLB", 1, 2),
    ("2024-02", "MLM", 1, 2),
    ("2024-03", "MLB", 1, 1),
]
EXPECTED_M3 = [
    ("2024-01", "MLA", "virtual", 15.00, 2),
    ("2024-02", "MLA", "contactless", 20.01, 1),
    ("2024-02", "MLA", "virtual", 40.00, 1),
    ("2024-02", "MLB", "virtual", None, 1),
    ("2024-02", "MLM", "virtual", 12.50, 1),
]
EXPECTED_M4 = [
    ("2024-01", None, 8, 1, 0.00),
    ("2024-01", "MLA", 8, 2, 15.01),
    ("2024-02", "MLB", 1, 2, 0.00),
    ("2024-02", "MLM", 1, 1, 25.00),
    ("2024-03", "MLB", 1, 1, 7.50),
]
EXPECTED_M5 = [
    ("2024-01", None, 0, 1, 0.00),
    ("2024-01", None, 1, 0, None),
    ("2024-01", "MLA", 2, 1, 200.00),
    ("2024-01", "ZZZ", 0, 1, 0.00),
    ("2024-02", "MLB", 2, 2, 100.00),
    ("2024-02", "MLM", 2, 0, None),
    ("2024-03", "MLB", 1, 0, None),
    ("2024-03", "MLM", 0, 1, 0.00),
]
