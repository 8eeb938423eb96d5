"""Plain-Python versions of the warehouse load, applied one batch at a time.

They follow the load rules literally (dicts and loops, no Spark) and serve as
the baseline the distributed jobs are tested against.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

OPEN_END = dt.datetime(9999, 12, 31)
TRACKED = ["first_name", "last_name", "email", "country"]


def _v(x):
    """pandas missing values -> None, so that None compares equal only to None."""
    if x is None:
        return None
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x


def _date_key(d):
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


def _desc_key(values):
    """Sort key for 'greatest first, nulls lowest' over several columns."""
    return tuple((v is not None, v) for v in values)


def customer_history(updates: pd.DataFrame, upto: dt.date | None = None):
    """Apply customer batches in order; returns (versions list, applied batches)."""
    versions = []  # dicts with customer_sk, customer_nk, TRACKED, effective_start, effective_end, is_current
    current = {}
    for d, batch in sorted(updates.groupby("batch_date"), key=lambda kv: kv[0]):
        if upto is not None and d > upto:
            break
        as_of = max(batch["staged_at"])
        rows = {}
        for r in batch.itertuples(index=False):
            vals = tuple(_v(getattr(r, t)) for t in TRACKED)
            rows.setdefault(r.customer_nk, set()).add(vals)
        opened = []
        for nk, variants in rows.items():
            if len(variants) != 1:
                continue
            vals = next(iter(variants))
            cur = current.get(nk)
            if cur is not None and tuple(cur[t] for t in TRACKED) == vals:
                continue
            if cur is not None:
                cur["effective_end"] = as_of
                cur["is_current"] = False
            opened.append((nk, vals))
        base = max((v["customer_sk"] for v in versions), default=0)
        for i, (nk, vals) in enumerate(sorted(opened, key=lambda x: x[0].encode())):
            v = {"customer_sk": base + i + 1, "customer_nk": nk, **dict(zip(TRACKED, vals)),
                 "effective_start": as_of, "effective_end": OPEN_END, "is_current": True}
            versions.append(v)
            current[nk] = v
    return versions


def product_dim(feed: pd.DataFrame) -> dict:
    """SKU -> product_sk of the insert-once product dimension over the whole feed."""
    skus = sorted(set(feed["product_sku"]), key=lambda s: s.encode())
    return {s: i + 1 for i, s in enumerate(skus)}


def dedup(rows: pd.DataFrame) -> dict:
    """(order_id, line) -> latest row (as dict)."""
    best = {}
    order = ["loaded_at", "order_date", "customer_nk", "product_sku", "quantity", "unit_price"]
    for r in rows.to_dict("records"):
        r = {k: _v(v) for k, v in r.items()}
        k = (r["order_id"], r["order_line_nbr"])
        key = _desc_key([r[c] for c in order])
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return {k: v[1] for k, v in best.items()}


def replay(stg: pd.DataFrame, updates: pd.DataFrame, feed: pd.DataFrame, start_mark: int = 0, detail=None):
    """Daily loads over every batch in order; returns (facts dict, watermark, per-batch log).

    The log holds (batch, watermark before, after, inserted, updated).  When
    ``detail`` is a dict it also receives ``log`` rows (batch, staged, dedup,
    late, unknown, null measure, gate passed) and ``lost`` corrections
    (key -> (dropped quantity, dropped price, batch)).
    """
    products = product_dim(feed)
    facts = {}
    mark = start_mark
    log, full_log, lost = [], [], {}
    for d, batch in sorted(stg.groupby("batch_date"), key=lambda kv: kv[0]):
        versions = customer_history(updates, upto=d)
        current = {v["customer_nk"]: v["customer_sk"] for v in versions if v["is_current"]}
        ins = upd = late = unknown = nulls = 0
        lines = dedup(batch)
        for k, r in lines.items():
            did = _date_key(r["order_date"])
            if did is not None and did < mark:
                late += 1
                f = facts.get(k)
                complete = current.get(r["customer_nk"]) and products.get(r["product_sku"]) \
                    and r["quantity"] is not None and r["unit_price"] is not None
                if complete and f is not None and (f["quantity"], f["unit_price"]) != (r["quantity"], r["unit_price"]):
                    lost[k] = (r["quantity"], r["unit_price"], d)
                continue
            csk, psk = current.get(r["customer_nk"]), products.get(r["product_sku"])
            if csk is None or psk is None:
                unknown += 1
                continue
            if did is None or r["quantity"] is None or r["unit_price"] is None:
                nulls += 1
                continue
            if k in facts:
                facts[k]["quantity"], facts[k]["unit_price"] = r["quantity"], r["unit_price"]
                upd += 1
            else:
                facts[k] = {"date_id": did, "customer_sk": csk, "product_sk": psk,
                            "quantity": r["quantity"], "unit_price": r["unit_price"]}
                ins += 1
        keys = [_date_key(_v(x)) for x in batch["order_date"]]
        keys = [x for x in keys if x is not None]
        before = mark
        if keys:
            mark = max(mark, max(keys))
        gate = any(f["date_id"] == mark for f in facts.values())
        log.append((d, before, mark, ins, upd))
        full_log.append((d, len(batch), len(lines), late, unknown, nulls, gate))
    if detail is not None:
        detail["log"] = full_log
        detail["lost"] = lost
    return facts, mark, log


def parse_landed_csv(lines: pd.DataFrame, prefix: str):
    """Records of the landed files under ``prefix`` with Python's csv module.

    Returns (file_name, first line_no, fields, raw) per record, header included.
    """
    import csv
    import io
    out = []
    for name, g in lines[lines["file_name"].str.startswith(prefix)].groupby("file_name"):
        g = g.sort_values("line_no")
        texts = []
        for n, text in zip(g["line_no"], g["line"]):
            if text.endswith("\r"):
                text = text[:-1]
            if n == 1 and text.startswith("﻿"):
                text = text[1:]
            texts.append((n, text))
        doc = "\n".join(t for _, t in texts) + "\n"
        reader = csv.reader(io.StringIO(doc, newline=""))
        # Map each record back to its first line by counting physical lines consumed.
        line_idx = 0
        for rec in reader:
            start = texts[line_idx][0]
            consumed = reader.line_num
            raw = "\n".join(t for _, t in texts[line_idx:consumed])
            out.append((name, start, rec, raw))
            line_idx = consumed
    return out


def parse_int(text):
    """Python-side validity rule for integer fields."""
    import re
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None
