"""Plain-Python restatements of the detection rules, row by row, for tests."""

from __future__ import annotations

import decimal
import json
import re

import pyarrow.parquet as pq

POSIX = {"digit": r"\d", "alpha": "a-zA-Z", "alnum": "a-zA-Z0-9", "space": r"\s",
         "upper": "A-Z", "lower": "a-z"}


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def first_product(respond):
    if respond is None:
        return None
    try:
        doc = json.loads(respond)
    except ValueError:
        return None
    if not isinstance(doc, dict) or "Products" not in doc:
        return None
    prods = doc["Products"]
    if isinstance(prods, str):
        try:
            prods = json.loads(prods)
        except ValueError:
            return None
    if not isinstance(prods, list) or not prods or not isinstance(prods[0], dict):
        return None
    p = prods[0]
    return _text(p.get("Name")), _text(p.get("Parents")), _text(p.get("Confidence"))


def confidence(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    return decimal.Decimal(text)


def compiled(pattern):
    if pattern is None:
        return None
    py = pattern
    for name, cls in POSIX.items():
        py = py.replace(f"[:{name}:]", cls)
    try:
        return re.compile(py)
    except re.error:
        return None


def labels(tables_dir: str):
    """(object_key, respond, cid, product, parents, confidence) for every labelling pair."""
    rules = [(r["cid"], r["product"], compiled(r["class_name"]))
             for r in table(tables_dir, "product_class")
             if r["product"] is not None and r["class_name"] is not None]
    out = []
    for d in table(tables_dir, "detections"):
        fp = first_product(d["respond"])
        if fp is None:
            continue
        name, parents, conf = fp
        for cid, product, rx in rules:
            if rx is not None and name == product and parents is not None and rx.search(parents):
                out.append((d["object_key"], d["respond"], cid, product, parents, confidence(conf)))
    return out


def ranked(tables_dir: str, threshold: int = 90):
    """(cid, seq, object_key, confidence, respond, parents, product) numbered per class."""
    rows = [r for r in labels(tables_dir) if r[5] is not None and r[5] > threshold]
    by_cid: dict = {}
    for r in rows:
        by_cid.setdefault(r[2], []).append(r)
    out = []
    for cid, group in by_cid.items():
        group.sort(key=lambda r: (-r[5], r[0] is None, r[0] or "", r[1] is not None, r[1] or ""))
        for i, r in enumerate(group, 1):
            out.append((cid, i, r[0], r[5], r[1], r[4], r[3]))
    return out


def stem(key):
    if key is None:
        return None
    return key.rsplit("/", 1)[-1].split(".", 1)[0]
