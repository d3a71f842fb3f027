"""Small input tables for tests. All users, devices and IP addresses are synthetic."""

import math
import random
from datetime import datetime, timedelta
from ipaddress import IPv4Address
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.settings import CARD_FEATURES
from riskloom.sources.schemas import INPUT_SCHEMAS

# Synthetic values that are deliberately malformed or exercise boundary conditions.
EDGE_CASE_TIMESTAMPS = (
    *(None, "", "soon", "2024-03-10", "10/03/2024 12:00", "2024-03-10T12:00:00"),
    *("2024-3-10 12:00:00", "2024-03-10 12:00:00Z", "２０２４-03-10 12:00:00"),
    *(
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 12:00:60",
        "0000-01-01 00:00:00",
    ),
    *(" 2024-03-10 12:00:00", "2024-03-10 12:00:00\n", "2024-03-10 12:00:00.0"),
    *(
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59",
        "1582-10-10 12:00:00",
        "0001-01-01 00:00:00",
    ),
)
EDGE_CASE_IP_ADDRESSES = (
    *(
        None,
        "",
        "hidden",
        "::1",
        "1.2.3",
        "1.2.3.4.5",
        "1..2.3",
        "10.0.0.1\n",
        "١.٢.٣.٤",
        "-5",
    ),
    *(
        "1.2.3.256",
        "0010.0.0.1",
        " -1. +2 .3.4",
        "999999999.0.0.0",
        "4294967296",
        "9" * 30,
        "12.",
    ),
    *(
        " 10.0.0.1 ",
        "010.000.000.001",
        "0.0.0.0",
        "255.255.255.255",
        "167772161.7",
        "4294967295.9",
    ),
)
EDGE_CASE_LABELS = (
    None,
    "",
    " ",
    "ads",
    "Ads ",
    "Éclair",
    "Éclair",
    "\U0001f600",
    "￮",
)
EDGE_CASE_NUMBERS = (
    "35.0",
    "5.12e+02",
    "-0",
    "+7",
    ".5",
    "5.",
    "1e999",
    "3e9",
    " 4",
    "1.5d",
    "NA",
    "x",
)

FIRST_IP_ADDRESS = 10 * 2**24


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each named input table to Parquet, filling omitted columns with null."""
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables with hot keys, many duplicates, ties, nulls and malformed values."""
    rng = random.Random(7)
    return {
        "purchases": _add_duplicates(
            rng, [_make_purchase(rng, 3 * n) for n in range(700)]
        ),
        "new_purchases": _add_duplicates(
            rng, [_make_purchase(rng, 2040 + n, True) for n in range(150)]
        ),
        "ip_ranges": _make_ip_ranges(rng),
        "card_payments": _add_duplicates(
            rng, [_make_payment(rng, 5 * n - 40) for n in range(240)]
        ),
        "score_log": _add_duplicates(rng, _make_scores(rng)),
        "saved_trees": _make_saved_trees(rng),
        "export_lines": _make_export_lines(rng),
        "purchase_feed": _make_feed(rng),
    }


def make_random_trees(
    rng: random.Random,
    model: str,
    thresholds: dict[str, list],
    num_trees: int,
    max_depth: int,
    first_id=0,
) -> list[dict]:
    """Generate node rows for random trees, sampling splits from the per-feature thresholds."""
    nodes = []

    def build_subtree(tree_no: int, depth: int, cover: float) -> int:
        node_id = first_id + len(nodes)
        node = {
            "node_id": node_id,
            "model": model,
            "tree_no": tree_no,
            "node_depth": depth,
        }
        node |= {
            "is_leaf": True,
            "feature": "",
            "threshold": 0.0,
            "gain": 0.0,
            "cover": cover,
        }
        node |= dict.fromkeys(("yes_id", "no_id", "missing_id"), node_id)
        nodes.append(node)
        if depth == max_depth or tree_no == 0 or (depth > 1 and rng.random() < 0.25):
            node["leaf_value"] = rng.uniform(-1, 1)
            return node_id
        feature = rng.choice(sorted(thresholds))
        yes_fraction = rng.uniform(0.1, 0.9)
        yes_id, no_id = (
            build_subtree(tree_no, depth + 1, cover * fraction)
            for fraction in (yes_fraction, 1 - yes_fraction)
        )
        node |= {
            "is_leaf": False,
            "feature": feature,
            "threshold": rng.choice(thresholds[feature]),
        }
        node |= {
            "yes_id": yes_id,
            "no_id": no_id,
            "missing_id": rng.choice([yes_id, no_id]),
        }
        node |= {"leaf_value": 0.0, "gain": rng.uniform(1, 9)}
        return node_id

    for tree_no in range(num_trees):
        build_subtree(tree_no, 0, 1000.0)
    return nodes


def _maybe_edge_case(rng: random.Random, default, edge_cases, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[3]] * (len(rows) // 2)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _make_purchase(rng: random.Random, txn_id: int, is_new: bool = False) -> dict:
    purchase_time = datetime(2024, 3, 9) + timedelta(
        hours=rng.randrange(72), seconds=rng.randrange(2)
    )
    seconds_since_signup = rng.choice(
        [-1, 0, 3600, 14400, 14401, 1_800_000, 3_600_000, rng.randrange(5_000_000)]
    )
    ip_address = (
        FIRST_IP_ADDRESS + rng.randrange(40) * 4096 + rng.choice([-1, 0, 0, 1, 77])
    )
    link_id = rng.randrange(120)
    return {
        "txn_id": txn_id,
        "user_id": _maybe_edge_case(
            rng, rng.choice([link_id, link_id + 1, txn_id + 500]), [None, -1], 0.2
        ),
        "signup_time": _maybe_edge_case(
            rng,
            str(purchase_time - timedelta(seconds=seconds_since_signup)),
            EDGE_CASE_TIMESTAMPS,
        ),
        "purchase_time": _maybe_edge_case(
            rng, str(purchase_time), EDGE_CASE_TIMESTAMPS
        ),
        "purchase_value": _maybe_edge_case(
            rng, rng.choice([9.99, rng.uniform(-5, 90)]), [None, math.nan]
        ),
        "device_id": _maybe_edge_case(
            rng, rng.choice(["HOT", f"D{link_id}", f"own{txn_id}"]), EDGE_CASE_LABELS
        ),
        "ip_address": _maybe_edge_case(
            rng, str(IPv4Address(ip_address)), EDGE_CASE_IP_ADDRESSES, 0.2
        ),
        "source": _maybe_edge_case(
            rng, rng.choice(["Ads", "Mail" if is_new else "Direct"]), EDGE_CASE_LABELS
        ),
        "browser": _maybe_edge_case(
            rng, rng.choice(["Kite", "Moth"]), EDGE_CASE_LABELS
        ),
        "sex": _maybe_edge_case(rng, rng.choice("MF"), [None if is_new else "X"]),
        "age": _maybe_edge_case(rng, rng.randrange(18, 70), [None, -3, 999]),
        "class": int(
            rng.random() < (0.6 if 0 <= seconds_since_signup <= 14400 else 0.1)
        ),
    }


def _make_feed(rng: random.Random) -> list[dict]:
    """Generate out-of-order deliveries with tied arrivals and modified duplicates, some exactly a day later."""
    txn_ids = [*range(150), *rng.choices(range(150), k=120), *[7] * 130]
    arrivals = [
        datetime(2024, 7, 1) + timedelta(rng.randrange(6), rng.randrange(2))
        for _ in txn_ids
    ]
    delivery_ids = rng.sample(range(len(txn_ids)), len(txn_ids))
    return [
        _make_purchase(rng, txn_id)
        | {"delivery_id": delivery_id, "arrival_time": arrival}
        for txn_id, delivery_id, arrival in zip(txn_ids, delivery_ids, arrivals)
    ]


def _make_ip_ranges(rng: random.Random) -> list[dict]:
    def sample_bound() -> int:
        return FIRST_IP_ADDRESS + rng.randrange(36) * 4096

    countries = ["Arland", "Borduria, Rep. of", "Côte d'Or", "Unknown", "", None]
    widths = [0, 1, 4095, 8192, 40_000]
    ranges = [
        (low := sample_bound(), low + rng.choice(widths), rng.choice(countries))
        for _ in range(30)
    ]
    ranges += [(low, high, rng.choice(countries)) for low, high, _ in ranges[:10]]
    ranges += [
        (None, sample_bound(), "Nolow"),
        (sample_bound(), None, "Nohigh"),
        (sample_bound(), 5, "Swapped"),
    ]
    ranges += [
        (-(2**63), 3, "Below"),
        (2**32 - 2, 2**63 - 1, "Beyond"),
        (2**40, 2**41, "Outside"),
    ]
    return [
        dict(zip(INPUT_SCHEMAS["ip_ranges"].names, ip_range)) for ip_range in ranges
    ]


def _make_payment(rng: random.Random, txn_id: int) -> dict:
    is_fraud = rng.random() < 0.25
    if is_fraud and txn_id % 3 == 0:
        rng = random.Random("a retried payment")
    values = {
        name: rng.gauss(2 * is_fraud * (name == "v14"), 1) for name in CARD_FEATURES
    }
    values |= {
        "time": rng.uniform(-4000, 170_000),
        "amount": rng.choice([0.0, 1.0, 1.0, 1e4, 7.5]),
    }
    values |= {"v2": 0.1, "v4": float(rng.random() < 0.5), "v5": 1e4 + rng.random()}
    values = {
        name: _maybe_edge_case(rng, value, [None, math.nan], 0.03)
        for name, value in values.items()
    }
    values |= {"v3": None, "v6": values["v6"] if values["v4"] == 1 else None}
    return {"txn_id": txn_id, **values, "class": int(is_fraud)}


def _make_scores(rng: random.Random) -> list[dict]:
    scorers = {
        "fine": rng.random,
        "coarse": lambda: rng.choice([0.0, 0.25, 0.5, 1.0]),
        "timid": lambda: 0.5,
        "timid twin": lambda: 0.5,
        "broken": lambda: rng.choice([None, math.nan]),
    }
    return [
        {
            "case_id": case_id,
            "dataset": dataset,
            "model": model,
            "score": scorer(),
            "class": label,
        }
        for case_id in range(150)
        for dataset, label in [
            ("shop", int(case_id % 4 == 0)) if case_id < 120 else ("calm", 0)
        ]
        for model, scorer in scorers.items()
    ]


def _make_saved_trees(rng: random.Random) -> list[dict]:
    card_thresholds = {
        "time": [9e4],
        "v1": [-0.5, 0.4],
        "v3": [0.0],
        "v14": [0.0, 1.5],
        "amount": [1.0, 7.5],
    }
    ecommerce_thresholds = {
        "age": [30.0, 50.0],
        "time_since_signup_hours": [0.0, 4.0],
        "source_": [0.5],
    }
    ecommerce_thresholds |= {
        "device_transaction_count": [2.0],
        "sex_M": [0.5],
        "country_Borduria, Rep. of": [0.5],
    }
    return make_random_trees(rng, "card", card_thresholds, 7, 4) + make_random_trees(
        rng, "ecommerce", ecommerce_thresholds, 7, 4, 1000
    )


def _make_export_lines(rng: random.Random) -> list[dict]:
    def make_numeric_lines(num_fields: int, quote: str = "") -> list[str]:
        rows = (
            [
                _maybe_edge_case(rng, "12", EDGE_CASE_NUMBERS, 0.7)
                for _ in range(num_fields)
            ]
            for _ in range(40)
        )
        return [",".join(f"{quote}{field}{quote}" for field in row) for row in rows]

    # Synthetic edge cases, including deliberately malformed lines.
    edge_case_lines = [
        "",
        "1,2",
        "1,2,3,4",
        '"open,2,3',
        '1,"2"x,3',
        '1,a"b,3',
        ",,",
        '"","NA",null',
        " ",
    ]
    text_lines = [
        '1,"say ""hi"", twice",3',
        f'1,"{"x," * 20_000}",3',
        "9223372036854775807.0, pad ,1e1",
    ]
    files = {
        ("p1.csv", "purchases"): [
            "user_id,DEVICE_ID,Age",
            *edge_case_lines,
            *text_lines,
            *make_numeric_lines(3),
        ],
        ("p2.csv", "purchases"): [
            '"class","note, long","purchase_value"',
            *make_numeric_lines(3, '"'),
        ],
        ("p3.csv", "purchases"): ["user_id,source"],
        ("c1.csv", "card"): ["V2,Class,Time", *edge_case_lines, *make_numeric_lines(3)],
        ("c2.csv", "card"): [
            "Amount,V1,V3,Class",
            "1.5,7,,1",
            "1e3,-8,NaN,0",
            "1e3,-8,NaN,0",
        ],
        ("r1.csv", "ip_ranges"): [
            ",".join(INPUT_SCHEMAS["ip_ranges"].names),
            *edge_case_lines,
            *make_numeric_lines(3),
        ],
    }
    return [
        {"file_name": name, "kind": kind, "line_no": line_no, "line_text": text}
        for (name, kind), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
