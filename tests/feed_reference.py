"""A plain-Python reading of landed feed payloads, used as the expected result."""

from __future__ import annotations

import json

FIELDS = ["id", "title", "price", "description", "category", "image", "rating_rate", "rating_count"]


def leaf(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return v


def parse(shape, status, body):
    """(valid, products) of one payload row."""
    if status is None or status >= 400 or body is None:
        return False, None
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None
    if shape == "list":
        if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
            return False, None
        out = []
        for e in doc:
            rating = e.get("rating")
            ok = isinstance(rating, dict)
            out.append(tuple(leaf(e.get(f)) for f in FIELDS[:6])
                       + (leaf(rating.get("rate")) if ok else None, leaf(rating.get("count")) if ok else None))
        return True, out
    if shape == "envelope":
        if not isinstance(doc, dict):
            return False, None
        if "products" not in doc:
            return True, []
        items = doc["products"]
        if not isinstance(items, list) or not all(isinstance(e, dict) for e in items):
            return False, None
        return True, [tuple(leaf(e.get(f)) for f in ["id", "title", "price", "description", "category",
                                                      "thumbnail", "rating", "stock"]) for e in items]
    return False, None


def distinct_rows(rows):
    seen, out = set(), []
    for r in rows:
        key = tuple(r.items())
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def shape_products(rows, shape):
    """Rows of parse_list_feed / normalize_envelope_feed."""
    out = []
    for r in distinct_rows(rows):
        if r["shape"] != shape:
            continue
        valid, products = parse(r["shape"], r["http_status"], r["body"])
        if valid:
            out += [(r["batch_id"],) + p for p in products]
    return out


def choices(rows):
    """batch_id -> chosen row (or None) and its products."""
    by_batch = {}
    for r in distinct_rows(rows):
        by_batch.setdefault(r["batch_id"], []).append(r)
    out = {}
    for batch, rs in by_batch.items():
        best = None
        for r in sorted(rs, key=lambda x: x["priority"]):
            valid, products = parse(r["shape"], r["http_status"], r["body"])
            if valid:
                best = (r, products)
                break
        out[batch] = best
    return out


def ingested(rows):
    out = []
    for batch, chosen in choices(rows).items():
        if chosen is None:
            continue
        r, products = chosen
        out += [(batch,) + p + (r["fetched_at"], r["source_name"]) for p in products]
    return out
