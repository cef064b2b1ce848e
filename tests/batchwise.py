"""A literal, batch-by-batch model of the warehouse, in plain Python.

It processes one batch at a time exactly as a nightly job would, with no
Spark and no set-based shortcuts, and serves as the brute-force model
the set-based replay is compared with.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq

FAR_FUTURE = dt.date(9999, 12, 31)
FAR_PAST = dt.date(1900, 1, 1)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def trim(v):
    return None if v is None else v.strip(" ")


def upper(v):
    return None if v is None else v.upper()


def as_text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def nulls_low(values):
    """Sort key where NULL is lowest."""
    return tuple((0,) if v is None else (1, v) for v in values)


def file_date(name: str) -> dt.date | None:
    m = re.search(r"(\d{8})", name)
    return dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None


def utc_date(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def silver_sales(raw: list[dict]) -> list[dict]:
    out = []
    for r in raw:
        out.append(
            dict(
                sales_id=trim(r["sales_id"]), order_date=r["order_date"], customer_id=trim(r["customer_id"]),
                product_id=trim(r["product_id"]), quantity=r["quantity"], net_amount=r["net_amount"],
                currency=upper(trim(r["currency"])), source_system=upper(trim(r["source_system"])),
                batch_id=r["source_file"],
            )
        )
    return out


def silver_customers(raw: list[dict]) -> list[dict]:
    return [
        dict(
            customer_id=trim(r["customer_id"]), customer_name=trim(r["customer_name"]), region=trim(r["region"]),
            channel=trim(r["channel"]), email=trim(r["email"]), last_modified=r["last_modified"],
            batch_id=r["source_file"],
        )
        for r in raw
    ]


def silver_products(raw: list[dict]) -> list[dict]:
    return [
        dict(
            product_id=trim(r["product_id"]), product_name=trim(r["product_name"]), brand=trim(r["brand"]),
            category=trim(r["category"]), status=upper(trim(r["status"])), effective_date=r["effective_date"],
            batch_id=r["source_file"],
        )
        for r in raw
    ]


class Dimension:
    """A type-2 dimension updated one batch at a time."""

    def __init__(self, key: str, surrogate: str, tracked: tuple[str, ...], start_of, tie_break):
        self.key, self.surrogate, self.tracked = key, surrogate, tracked
        self.start_of, self.tie_break = start_of, tie_break
        self.rows: list[dict] = []
        self.rejected: list[dict] = []
        self.status: dict[str, str] = {}
        self.by_key: dict[str, list[dict]] = defaultdict(list)

    def apply(self, batch_id: str, rows: list[dict]) -> None:
        empty = not self.rows
        by_start = {}
        staged = defaultdict(list)
        for r in rows:
            k = r[self.key]
            if k is None:
                self.rejected.append(r)
                continue
            s = self.start_of(r, batch_id)
            h = sha("||".join(as_text(r[c]) for c in self.tracked))
            cand = dict(r, effective_from=s, attribute_hash=h)
            slot = (k, s)
            staged[slot].append(cand)
            if slot not in by_start or nulls_low(self.tie_break(cand)) > nulls_low(self.tie_break(by_start[slot])):
                by_start[slot] = cand
        per_key = defaultdict(list)
        for (k, s), cand in by_start.items():
            per_key[k].append(cand)
        kept = []
        index = {}
        for v in self.rows:
            if v["is_current"] and v[self.surrogate] != -1:
                index[v[self.key]] = v
        for k in per_key:
            cur = index.get(k)
            cur_start = cur["effective_from"] if cur else None
            prev_hash = cur["attribute_hash"] if cur else None
            for cand in sorted(per_key[k], key=lambda c: c["effective_from"]):
                if cur_start is not None and cand["effective_from"] < cur_start:
                    self.rejected.extend(staged[k, cand["effective_from"]])
                    continue
                if prev_hash is not None and cand["attribute_hash"] == prev_hash:
                    continue
                kept.append(cand)
                prev_hash = cand["attribute_hash"]
        top = max([v[self.surrogate] for v in self.rows] + [0])
        kept.sort(key=lambda c: (c[self.key], c["effective_from"]))
        new_versions = []
        for i, cand in enumerate(kept):
            new_versions.append(
                {
                    self.surrogate: top + i + 1,
                    self.key: cand[self.key],
                    **{c: cand[c] for c in self.tracked},
                    "attribute_hash": cand["attribute_hash"],
                    "effective_from": cand["effective_from"],
                    "effective_to": FAR_FUTURE,
                    "is_current": True,
                    "batch_id": batch_id,
                    "loaded_on": file_date(batch_id),
                }
            )
        for v in sorted(new_versions, key=lambda v: v["effective_from"]):
            cur = index.get(v[self.key])
            if cur is not None:
                cur["effective_to"] = v["effective_from"] - dt.timedelta(days=1)
                cur["is_current"] = False
            index[v[self.key]] = v
            self.rows.append(v)
            self.by_key[v[self.key]].append(v)
        if not any(v[self.surrogate] == -1 for v in self.rows):
            self.rows.append(
                {
                    self.surrogate: -1, self.key: "UNKNOWN", **{c: "UNKNOWN" for c in self.tracked},
                    "attribute_hash": "UNKNOWN", "effective_from": FAR_PAST, "effective_to": FAR_FUTURE,
                    "is_current": True, "batch_id": "SYSTEM", "loaded_on": None,
                }
            )
        if not rows:
            self.status[batch_id] = "SKIPPED"
        elif empty:
            self.status[batch_id] = "INITIAL_LOAD"
        else:
            self.status[batch_id] = "OK" if kept else "NO_CHANGES"

    def lookup(self, k, day):
        if k is None or day is None:
            return -1
        for v in self.by_key.get(k, ()):
            if v[self.surrogate] != -1 and v["effective_from"] <= day <= v["effective_to"]:
                return v[self.surrogate]
        return -1


def customer_dimension() -> Dimension:
    def start(r, batch):
        return utc_date(r["last_modified"]) or file_date(batch)

    return Dimension(
        "customer_id", "customer_key", ("customer_name", "region", "channel"), start,
        lambda c: (c["last_modified"], c["attribute_hash"]),
    )


def product_dimension() -> Dimension:
    def start(r, batch):
        return r["effective_date"] or file_date(batch)

    return Dimension(
        "product_id", "product_key", ("product_name", "brand", "category", "status"), start,
        lambda c: (c["attribute_hash"],),
    )


def txn_hash(r) -> str:
    return sha("|".join(as_text(r[c]) for c in ("source_system", "sales_id", "order_date")))


def res_hash(h, dim, nk) -> str:
    parts = [h, dim] + ([] if nk is None else [nk])
    return sha("|".join(parts))


class Warehouse:
    """Dimensions, fact and bridge, driven night by night."""

    DIMS = (("customer", "customer_id", "customer_key"), ("product", "product_id", "product_key"))

    def __init__(self):
        self.customer = customer_dimension()
        self.product = product_dimension()
        self.fact: dict[str, dict] = {}
        self.bridge: dict[str, dict] = {}
        self.by_txn: dict[str, set] = defaultdict(set)
        self.load_summary: dict[str, tuple[int, int]] = {}

    def dim(self, name):
        return self.customer if name == "customer" else self.product

    def load_sales(self, batch_id: str, rows: list[dict]) -> None:
        best = {}
        for r in rows:
            h = txn_hash(r)
            order = (r["net_amount"], r["quantity"], r["customer_id"], r["product_id"], r["currency"])
            rest = (r["sales_id"], r["order_date"], r["source_system"])
            if h not in best or nulls_low(order + rest) > nulls_low(best[h][1]):
                best[h] = (r, order + rest)
        unresolved = 0
        for h, (r, _) in best.items():
            ck = self.customer.lookup(r["customer_id"], r["order_date"])
            pk = self.product.lookup(r["product_id"], r["order_date"])
            d = r["order_date"]
            unresolved += ck == -1 or pk == -1
            self.fact[h] = dict(
                transaction_hash=h, sales_id=r["sales_id"],
                date_key=None if d is None else d.year * 10000 + d.month * 100 + d.day,
                customer_key=ck, product_key=pk, quantity=r["quantity"], net_amount=r["net_amount"],
                currency=r["currency"], source_system=r["source_system"], batch_id=batch_id,
                needs_resolution=(ck == -1 or pk == -1), fact_batch_id=batch_id,
            )
            produced = {}
            for name, nk_col, key_col in self.DIMS:
                key = ck if key_col == "customer_key" else pk
                if key == -1:
                    rh = res_hash(h, name, r[nk_col])
                    produced[rh] = dict(
                        resolution_hash=rh, transaction_hash=h, transaction_id=r["sales_id"], dimension_name=name,
                        natural_key=r[nk_col], transaction_date=r["order_date"], fact_key_column=key_col,
                        fact_table_name="fact_sales", batch_id=batch_id, resolution_status="PENDING",
                        resolved_surrogate_key=None,
                    )
            for rh in list(self.by_txn.get(h, ())):
                if self.bridge[rh]["resolution_status"] == "PENDING" and rh not in produced:
                    del self.bridge[rh]
                    self.by_txn[h].discard(rh)
            for rh, e in produced.items():
                if rh not in self.bridge:
                    self.bridge[rh] = e
                    self.by_txn[h].add(rh)
        self.load_summary[batch_id] = (len(best), unresolved)

    def resolve(self) -> dict[str, tuple[int, int]]:
        """Repair pending entries; returns (pending, resolved) per dimension."""
        counts = {"customer": [0, 0], "product": [0, 0]}
        for e in list(self.bridge.values()):
            if e["resolution_status"] != "PENDING" or e["fact_table_name"] != "fact_sales":
                continue
            counts[e["dimension_name"]][0] += 1
            key = self.dim(e["dimension_name"]).lookup(e["natural_key"], e["transaction_date"])
            if key == -1:
                continue
            counts[e["dimension_name"]][1] += 1
            e["resolution_status"] = "RESOLVED"
            e["resolved_surrogate_key"] = key
            f = self.fact.get(e["transaction_hash"])
            if f is not None and f[e["fact_key_column"]] == -1:
                f[e["fact_key_column"]] = key
        for f in self.fact.values():
            f["needs_resolution"] = f["customer_key"] == -1 or f["product_key"] == -1
        return {k: tuple(v) for k, v in counts.items()}


def by_batch(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["batch_id"]].append(r)
    return out


def replay(folder: str, nightly_resolution: bool) -> Warehouse:
    """Apply every file in date order: masters first, then sales, per night."""
    sales = by_batch(silver_sales(read_rows(folder, "sales_txn_raw")))
    customers = by_batch(silver_customers(read_rows(folder, "customer_master_raw")))
    products = by_batch(silver_products(read_rows(folder, "product_master_raw")))
    nights = sorted({file_date(b) for b in (*sales, *customers, *products)})
    wh = Warehouse()
    for night in nights:
        for b in sorted(b for b in customers if file_date(b) == night):
            wh.customer.apply(b, customers[b])
        for b in sorted(b for b in products if file_date(b) == night):
            wh.product.apply(b, products[b])
        for b in sorted(b for b in sales if file_date(b) == night):
            wh.load_sales(b, sales[b])
        if nightly_resolution:
            wh.resolve()
    return wh
