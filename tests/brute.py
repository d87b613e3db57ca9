"""Plain-Python statements of the webhook rules, row by row, to check the Spark jobs.

They read the landed tables with pyarrow and fold over the rows in order; they
are slow by design and only meant for small test folders.
"""

from __future__ import annotations

import json
import os
import urllib.parse

import pyarrow.parquet as pq

CATEGORY = [("Challenge", ["CHAL"]),
            ("Originals", ["P28", "P56", "K4", "K8", "W4", "W8", "M4", "M8", "P-", "K-", "W-", "M-"]),
            ("Frisdrank", ["F12", "B12", "C12", "G12", "F-", "B-", "C-", "G-"]),
            ("Starter", ["Starter", "S-"])]
FAMILY = [("K4", ["K4", "K8", "K-"]), ("W4", ["W4", "W8", "W-"]), ("M4", ["M4", "M8", "M-", "MP-XL"]),
          ("P28", ["P28", "P56", "P-", "X2", "C2"]), ("S", ["Starter", "S-", "S-XL", "S-ACTIE_X"]),
          ("F12", ["F12", "F-", "F-X2", "F-XL"]), ("B12", ["B12", "B-"]), ("C12", ["C12", "C-"]),
          ("G12", ["G12", "G-"])]
FIELDS = {"K4": 8, "W4": 9, "M4": 10, "P28": 18, "S": 19, "F12": 17, "B12": 14, "C12": 15, "G12": 20}
DISCOUNT = ["ACTIE", "X2", "XL", "korting", "-A", "-B", "K8", "M8", "W8", "56", "halfjaar", "jaar"]


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def first(rules, value):
    for label, kws in rules:
        if any(k in value for k in kws):
            return label
    return None


def catalogue(folder: str) -> dict[int, dict]:
    """product_id -> class, for the product ids the catalogue names."""
    by_sku = {}
    for p in sorted(rows(folder, "shop_products"), key=lambda r: r["id"]):
        sku = (p["sku"] or "").strip()
        if sku:
            by_sku[sku] = p["id"]
    out = {}
    for sku, pid in by_sku.items():
        fam = first(FAMILY, sku)
        out[pid] = {"sku": sku, "category": first(CATEGORY, sku), "family": fam, "field": FIELDS.get(fam),
                    "discount": any(k in sku for k in DISCOUNT)}
    return out


def decode(req: dict):
    ct = (req["content_type"] or "").split(";")[0].strip().lower()
    body = req["body"]
    if body is None or len(body) == 0:
        return None
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return None
    if ct == "application/json":
        try:
            doc = json.loads(text)
        except ValueError:
            return None
        return ("json", doc) if isinstance(doc, dict) else None
    if ct == "application/x-www-form-urlencoded":
        out = {}
        for pair in text.split("&"):
            if not pair:
                continue
            k, _, v = pair.partition("=")
            k = urllib.parse.unquote_plus(k)
            if k.endswith("]") and "[" in k:
                outer, _, inner = k[:-1].partition("[")
                k = f"{outer}.{inner}"
            out[k] = urllib.parse.unquote_plus(v)
        return ("form", out)
    return None


def contact_index(folder: str) -> dict[str, int]:
    idx = {}
    for c in rows(folder, "crm_contacts"):
        e = (c["email"] or "").strip().lower()
        if e and (e not in idx or c["contact_id"] < idx[e]):
            idx[e] = c["contact_id"]
    return idx


def events(folder: str, routes: list[str]):
    """Valid JSON events of the routes with their contact, in apply order."""
    idx = contact_index(folder)
    out = []
    reqs = sorted(rows(folder, "webhook_requests"), key=lambda r: (r["received_at"], r["request_id"]))
    for r in reqs:
        if r["route"] not in routes:
            continue
        d = decode(r)
        if d is None or d[0] != "json":
            continue
        doc = d[1]
        email = ((doc.get("billing") or {}).get("email") or "").strip().lower()
        cid = idx.get(email) if email else None
        if cid is not None:
            out.append((r, doc, cid))
    return out


def to_int(v):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        try:
            return int(float(str(v).strip()))
        except (TypeError, ValueError):
            return None
