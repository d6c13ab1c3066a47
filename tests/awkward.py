"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from riskframe.queries.common import CONTRACT
from tests.support import write_tables

LATEST_TIMESTAMP = datetime(2025, 3, 20, 12, 30, 15)

# Strings that look alike, sort differently in UTF-16, or have special meaning in SQL.
EDGE_CASE_STRINGS = [
    "XA",
    "xa",
    "XA ",
    "XÑ",
    "XÑ",
    "ｚ",
    "\U0001f9fa",
    "it's",
    "a\\b",
    "${env:HOME}",
]


def make_payment(key: int, days_back: float, **overrides: object) -> dict:
    """Build a valid payment whose upstream score is correlated with its label."""
    rng = random.Random(key)
    fraud = int(key % 4 == 0)
    numeric_features = {name: rng.randrange(-3, 40) for name in "dfhlm"}
    numeric_features |= {name: round(rng.random(), 3) for name in "bek"}
    return {
        "payment_id": key,
        **numeric_features,
        "a": rng.randint(1, 4),
        "c": round(rng.lognormvariate(5, 3), 2) + 1,
        "g": rng.choice(["XA", "XB", "XC"]),
        "j": f"group {rng.randrange(12)}",
        "n": rng.randint(0, 1),
        "o": rng.choice("YN"),
        "p": rng.choice("YN"),
        "fecha": LATEST_TIMESTAMP - timedelta(seconds=round(days_back * 86400)),
        "monto": rng.choice([0.0, 10.0, 40.0, round(rng.uniform(1, 500), 2)]),
        "score": rng.randrange(60) + 30 * fraud,
        "fraude": fraud,
    } | overrides


def make_payments(count: int = 300) -> list[dict]:
    """Build payments spread evenly over 30 days."""
    return [make_payment(key, days_back=30 * key / count) for key in range(count)]


def payments() -> list[dict]:
    """Build payments with constant and null columns, edge-case values, split-boundary times and duplicates."""
    rows = [row for row in make_payments() if row["fecha"].day not in (1, 2)]
    rows += [
        make_payment(-7, 7),
        make_payment(-8, 14),
        make_payment(-9, 14 + 1 / 86400),
        make_payment(-11, 60),
    ]
    rows.append(make_payment(-12, 0, fecha=datetime(2025, 3, 9, 2, 30)))
    for i, row in enumerate(rows):
        row |= {"e": 0.1, "l": None, "n": int(i % 9 == 0)}
        row |= {"b": None, "o": None, "g": None} if i % 7 == 0 else {}
        row |= {"c": None, "o": "y", "p": "N "} if i % 11 == 0 else {}
        row |= (
            {"g": EDGE_CASE_STRINGS[i % 10], "j": EDGE_CASE_STRINGS[i % 10]}
            if i % 3 == 0
            else {}
        )
        row |= {"g": f"rare {i}", "j": f"single {i}"} if i % 37 == 0 else {}
        row |= (
            {"m": None} if row["fecha"] < LATEST_TIMESTAMP - timedelta(days=13) else {}
        )
    return rows + [rows[200]] * 150 + rows[:20]


def csv_lines(
    rows: list[dict], columns: list[str] = CONTRACT.names, quoting=csv.QUOTE_MINIMAL
) -> list[str]:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [columns, *([row.get(c) for c in columns] for row in rows)]
    )
    return buffer.getvalue().splitlines()


def make_archived_lines(files: dict[str, list[str]]) -> list[dict]:
    """Convert files to archived line records with non-contiguous line numbers starting below zero."""
    return [
        {"file_name": name, "line_no": 3 * i - 4, "line_text": line}
        for name, lines in files.items()
        for i, line in reversed(list(enumerate(lines)))
    ]


def extract_files() -> dict[str, list[str]]:
    rows, columns = make_payments(90), CONTRACT.names
    raw_numbers = [
        " 12 ",
        "12.0",
        "+1.2e1",
        "12.",
        "1,2",
        "1e999",
        "12d",
        "Infinity",
        "0x1F",
        "١",
    ]
    number_format_rows = [
        rows[3] | {"h": text, "e": text, "j": ' say "hi", then '}
        for text in raw_numbers
    ]
    timestamps = [
        "2025-02-30 00:00:00",
        "2025-03-01",
        "2025-03-01T10:00:00",
        " 2025-03-01 10:00:00",
        "NA",
    ]
    return {
        "plain.csv": [*csv_lines(rows[:50] + rows[:3]), ""],
        "shuffled & quoted.csv": csv_lines(
            rows[45:], ["remark", *reversed(columns), "a", ""], csv.QUOTE_ALL
        ),
        "indexed.csv": csv_lines(
            [row | {"": 7} for row in rows[10:14]], ["", *columns[:9], "", *columns[9:]]
        ),
        "007": csv_lines(number_format_rows),
        "surplus.csv": [
            line + ",x,y" * bool(i) for i, line in enumerate(csv_lines(rows[:4]))
        ],
        "at_tolerance.csv": csv_lines(
            [rows[0], *(row | {"o": "N/A"} for row in rows[1:5])]
        ),
        "header_only.csv": csv_lines([]),
        "blank_header.csv": ["", *csv_lines(rows[:2])],
        "header_twice.csv": csv_lines([make_payment(901, -3)]) * 2,
        "spaces_only.csv": [*csv_lines([make_payment(902, -3)]), "  "],
        "renamed.csv": csv_lines(
            rows[:3], [name.replace("score", "Score") for name in columns]
        ),
        "cut.csv": [*csv_lines(rows[:2]), "#4,0.5"],
        "ranges.csv": csv_lines(
            [rows[0] | {"score": 100.5, "k": -0.1, "monto": -1, "fraude": 0.7}]
        ),
        "times.csv": csv_lines([rows[0] | {"fecha": text} for text in timestamps]),
    }


def payload(key: int = 1, without: str = "", **overrides: object) -> str:
    inputs = {
        name: make_payment(key, 0)[name]
        for name in CONTRACT.feature_names
        if name != without
    }
    return json.dumps(
        inputs | {"fecha": str(LATEST_TIMESTAMP - timedelta(hours=key))} | overrides
    )


def requests(payloads: list[str | None]) -> list[dict]:
    return [
        {"request_id": i, "received_at": LATEST_TIMESTAMP, "payload": text}
        for i, text in enumerate(payloads)
    ]


def score_requests() -> list[dict]:
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        f"[{payload()}]",
        payload()[:-9],
        payload() + " x",
    ]
    overrides = [
        {"b": None, "g": None},
        {"a": None},
        {"a": 2.5},
        {"a": True},
        {"c": "1"},
        {"j": 5},
    ]
    overrides += [
        {"g": ["XA"]},
        {"d": {"d": 1}},
        {"k": 1.01, "monto": None},
        {"score": 100},
        {"score": -1},
    ]
    overrides += [
        {"fecha": "2025-02-30 00:00:00"},
        {"fecha": 20250301},
        {"c": 1e300},
        {"l": 10**30},
    ]
    overrides += [{"A": "x", "extra": {"a": None, "deep": [{"monto": -1}]}}]
    payloads = [payload(**override) for override in overrides] + [
        payload(without="o", a=None)
    ]
    payloads += [
        payload(key, g=EDGE_CASE_STRINGS[key % 10], j=EDGE_CASE_STRINGS[key % 7])
        for key in range(20, 60)
    ]
    rows = requests([*malformed, *payloads, "\n " + payload().replace(", ", ",\n")])
    rows[-1]["received_at"] += timedelta(days=3)
    return rows + rows[5:15] + [rows[30]] * 30


def bundle_tables() -> dict[str, list[dict]]:
    feature_specs = [
        ("b_0", "b", "scaled"),
        ("b_1", "b", "missing"),
        ("monto", "monto", "log_scaled"),
    ]
    feature_specs += [
        ("g__XA", "g", "coded"),
        ("g__xa", "g", "coded"),
        ("j's code", "j", "coded"),
    ]
    calendar_kinds = (
        "hour",
        "weekday",
        "weekend",
        "hour_sin",
        "hour_cos",
        "weekday_sin",
        "weekday_cos",
    )
    feature_specs += [(kind, "fecha", kind) for kind in calendar_kinds]
    scaling_params = {
        "fallback": 0.4,
        "low": 0.1,
        "high": 90.0,
        "centre": 0.3,
        "spread": 2.0,
    }
    encodings = [("g__XA", "XA", 1.0), ("g__xa", "xa", 1.0)]
    encodings += [("j's code", text, i / 7) for i, text in enumerate(EDGE_CASE_STRINGS)]
    rng = random.Random(0)
    return {
        "bundle_features": [
            {"feature": name, "input_column": column, "kind": kind, **scaling_params}
            for name, column, kind in feature_specs
        ],
        "bundle_codes": [
            {"feature": name, "category": x, "coded_as": code}
            for name, x, code in encodings
        ],
        "bundle_trees": [
            {
                "tree_id": tree_id,
                "node_features": [rng.choice(feature_specs)[0] for _ in range(7)],
                "node_cuts": [rng.choice([0.4, 0.123, 0.876]) for _ in range(7)],
                "leaf_margins": [rng.uniform(-0.6, 0.7) for _ in range(8)],
            }
            for tree_id in range(12)
        ],
    }


def run(run_id: str, model: str, days_back: int = 0, version: str = "v2") -> dict:
    versions = {
        "model_version": "v1",
        "hyperparameters_version": version,
        "feature_version": "v1",
    }
    return {
        "run_id": run_id,
        "model": model,
        **versions,
        "created_at": LATEST_TIMESTAMP - timedelta(days_back),
    }


def history(precisions: dict[object, object], **extra: object) -> str:
    return json.dumps(
        {
            epoch: {"valid": {"average_precision": x}, **extra}
            for epoch, x in precisions.items()
        }
    )


def run_tables() -> dict[str, list[dict]]:
    nested_metrics = {
        "by_threshold": {"0.5": {"recall": 0.7, "note": "x"}, "0.9": 3},
        "by_top_k": {"1": {"lift": 4}},
    }
    rich_metrics = {
        "train": {"average_precision": 0.9, "by_threshold": {"0.5": {"recall": 1}}},
        "valid": {
            "average_precision": 0.5,
            "roc_auc": math.nan,
            "ks": "0.3",
            "list": [1],
            **nested_metrics,
        },
        "voting_weights": {"Member": 0.25, "member": -math.inf},
        'a: NaN, "b"': 1e-9,
        "flag": True,
        "gpu_memory_mb": None,
    }
    late_peak = {epoch: 0.45 if epoch in (2, 10) else 0.1 for epoch in range(1, 14)} | {
        14: 0.48
    }
    histories = {
        "rich": json.dumps({"final": rich_metrics, "1": 5}),
        "net": history(late_peak, cumulative_seconds=9.5),
        "net-tied": history({10: 0.5, 9: 0.5, "final": 0.5, 3: None, 30: math.inf}),
        "old": history({"final": 0.5}),
        "other-version": history({"final": 0.2}),
        "cut": history({1: 0.9, 2: 0.9})[:-5],
        "tail": history({1: 0.9}) + "}",
        "empty": "{}",
        "array": "[1]",
        "quoted": history({"final": "0.99"}),
        "unlisted": history({1: 0.99, 11: 0.99}),
    }
    runs = [
        run("rich", "voting"),
        run("net", "mlp"),
        run("net-tied", "mlp"),
        run("old", "trees", 5),
    ]
    runs += [
        run(name, "trees")
        for name in ("cut", "tail", "empty", "array", "quoted", "undocumented")
    ]
    features = [
        "b_0",
        "b_1",
        "b",
        "g__XA",
        "g____other__",
        "x_1_2",
        "_3",
        *EDGE_CASE_STRINGS,
        *"qrstuvwxyz",
    ]
    weight_specs = [
        ("a", "coefficient", 0.1, 0.5),
        ("b", "native", 0.3, 0),
        ("c", "native", 0.0, 0),
    ]
    weights = [
        {
            "run_id": run_id,
            "feature": name,
            "weight_kind": kind,
            "weight": scale * ((i % 5) - shift),
        }
        for run_id, kind, scale, shift in weight_specs
        for i, name in enumerate(features)
    ]
    return {
        "runs": [*runs, run("other-version", "dummy", version="v1")],
        "run_histories": [
            {"run_id": key, "history_json": text} for key, text in histories.items()
        ],
        "run_weights": weights,
    }


def make_score_rows(
    run_id: str, epoch: str, split: str, keys: range, score_fn
) -> list[dict]:
    """Build score log rows for valid payments; ``score_fn`` maps a payment to its score."""
    group = {"run_id": run_id, "epoch": epoch, "split": split}
    rows = [make_payment(key, 0) for key in keys]
    return [
        group
        | {"payment_id": r["payment_id"], "y_true": r["fraude"], "y_score": score_fn(r)}
        for r in rows
    ]


def run_scores() -> list[dict]:
    """Build scores with bin-edge ties, exact 0 and 1, constants, single-class splits and unmatched keys."""
    rows = make_score_rows(
        "old", "final", "valid", range(1, 40, 4), lambda row: row["k"]
    )
    rows += make_score_rows("old", "final", "train", range(0, 20, 4), lambda row: 0.95)
    rows += make_score_rows(
        "orphan", "1", "valid", range(1000, 1010), lambda row: row["k"]
    )
    rows += make_score_rows("sparse", "1", "valid", range(0, 300, 299), lambda row: 1.0)
    for split, keys in {
        "train": range(0, 250),
        "valid": range(0, 310, 2),
        "test": range(1, 100, 2),
    }.items():
        rows += make_score_rows(
            "rich", "final", split, keys, lambda row: min(row["score"] // 8, 10) / 10
        )
        rows += make_score_rows(
            "net-tied", "9", split, keys, lambda row: (row["score"] + row["k"]) / 91
        )
        rows += make_score_rows("net-tied", "10", split, keys, lambda row: 0.2)
    for row in rows[::3]:
        row["export_score"] = row["y_score"] + (row["payment_id"] % 5) * 2e-4
    return rows


def make_tables() -> dict[str, list[dict]]:
    return {
        "payments": payments(),
        "extract_lines": make_archived_lines(extract_files()),
        "score_requests": score_requests(),
        "run_scores": run_scores(),
        **run_tables(),
        **bundle_tables(),
    }


def write_all(folder: Path) -> str:
    return write_tables(folder, **make_tables())
