"""Plain-Python models of the warehouse jobs, written straight from their
definitions, one file and one month at a time.  Tests compare the Spark
operators with them on small inputs."""

from __future__ import annotations

import datetime as dt
import re

from snapshot_warehouse import spec

MONTHS = [m.lower() for m in spec.MONTH_NAMES]
WS = re.compile(r"^\s+|\s+$")


def ustrip(s):
    return None if s is None else WS.sub("", s)


def is_total(p):
    return p is not None and ustrip(p).upper() == "TOTAL"


def csv_files(files):
    return [f for f in files if f["file_name"].endswith(".csv")]


def lines_by_file(rows):
    out = {}
    for r in rows:
        out.setdefault(r["file_id"], {})[r["line_no"]] = r
    return {k: [v[n] for n in sorted(v)] for k, v in out.items()}


def period_month(p):
    if p is None or "-" not in p:
        return None
    rest = p.split("-", 1)[1]
    m = re.fullmatch(r"([A-Za-z]+)-([0-9]{4})", rest)
    if not m or m.group(1).lower() not in MONTHS:
        return None
    return f"{m.group(2)}-{MONTHS.index(m.group(1).lower()) + 1:02d}"


def file_checks(files, rows):
    by_file = lines_by_file(rows)
    known = {h.lower() for h in spec.SOURCE_HEADERS}
    out = {}
    for f in csv_files(files):
        ls = by_file.get(f["file_id"], [])
        totals = sum(1 for r in ls if is_total(r["period"]))
        periods = {r["period"] for r in ls if not is_total(r["period"])}
        period = next(iter(periods)) if len(periods) == 1 else None
        rm = period_month(period) if len(periods) == 1 else None
        claimed = f["file_name"][:-4]
        failed = []
        unknown = sorted({h for h in f["header"] if h.lower() not in known})
        too_long = {}
        for c in spec.COLUMNS:
            n = sum(1 for r in ls if r[c] is not None and len(r[c]) > spec.LENGTH_LIMITS[c])
            if n:
                too_long[c] = n
        if unknown:
            failed.append("unknown column")
        if too_long:
            failed.append("too long")
        if totals != 1:
            failed.append("totals lines")
        if len(periods) != 1:
            failed.append("periods")
        if len(periods) == 1 and rm is None:
            failed.append("report month")
        if rm is not None and rm != claimed:
            failed.append("claimed month")
        out[f["file_id"]] = dict(file=f, lines=ls, totals=totals, periods=len(periods), period=period,
                                 report_month=rm, claimed=claimed, failed=failed, unknown=unknown,
                                 too_long=too_long)
    return out


def staged(files, rows):
    out = []
    for fid, c in file_checks(files, rows).items():
        if c["failed"]:
            continue
        for r in c["lines"]:
            if not is_total(r["period"]):
                out.append(dict(r, feed=c["file"]["feed"], report_month=c["report_month"]))
    return out


# ------------------------------------------------------------------ SCD2

def ckey(v, exact=False):
    if v is None:
        return None
    return v if exact else v.rstrip(" ").lower()


def month_batch(staged_rows, month, exact=False):
    """Accepted lines of one month, one per key."""
    rows = [r for r in staged_rows if r["report_month"] == month]
    counts = {}
    for r in rows:
        k = ckey(r["org_code"], exact)
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    bad = set()
    for r in rows:
        k = ckey(r["org_code"], exact)
        if r["org_code"] is None or r["org_name"] is None or (k is not None and counts[k] > 1):
            bad.add(r["file_id"])
    return [r for r in rows if r["file_id"] not in bad]


def seq(d):
    return d.year * 12 + d.month


def apply_month(dim, batch, month, exact=False, absent=2, ts=None):
    """One monthly load; returns (new dim, counts).  dim rows are dicts."""
    m = dt.date(int(month[:4]), int(month[5:7]), 1)
    dim = [dict(r) for r in dim]
    by_key = {ckey(r["org_code"], exact): r for r in batch}
    cur = {ckey(r["org_code"], exact): r for r in dim if r["is_current"]}
    hist = {ckey(r["org_code"], exact) for r in dim}
    base = max([r["provider_key"] for r in dim], default=0)
    counts = dict(staged=len(batch), changed=0, new=0, reappeared=0, closed_absent=0, touched=0)
    opened = []
    for k, c in cur.items():
        b = by_key.get(k)
        if b is not None:
            if (ckey(c["org_name"], exact) != ckey(b["org_name"], exact)
                    or ckey(c["parent_org"], exact) != ckey(b["parent_org"], exact)):
                c["valid_to"] = m
                c["is_current"] = False
                opened.append((0, b, spec.REASON_CHANGE))
                counts["changed"] += 1
            elif c["last_seen_month"] != m:
                c["last_seen_month"] = m
                counts["touched"] += 1
        elif seq(m) - seq(c["last_seen_month"]) >= absent:
            c["valid_to"] = m
            c["is_current"] = False
            counts["closed_absent"] += 1
    for k, b in by_key.items():
        if k in cur:
            continue
        if k in hist:
            opened.append((2, b, spec.REASON_REAPPEARED))
            counts["reappeared"] += 1
        else:
            opened.append((1, b, spec.REASON_NEW))
            counts["new"] += 1
    opened.sort(key=lambda t: (t[0], t[1]["org_code"]))
    for i, (_, b, reason) in enumerate(opened):
        dim.append(dict(provider_key=base + i + 1, org_code=b["org_code"], parent_org=b["parent_org"],
                        org_name=b["org_name"], valid_from=m, valid_to=dt.date(9999, 12, 31), is_current=True,
                        reason_status=reason, load_timestamp=ts, last_seen_month=m))
    return dim, counts


def history(staged_rows, exact=False, dim=None, months=None):
    dim = list(dim or [])
    months = months or sorted({r["report_month"] for r in staged_rows})
    all_counts = {}
    for month in months:
        dim, counts = apply_month(dim, month_batch(staged_rows, month, exact), month, exact)
        all_counts[month] = counts
    return dim, all_counts


# ----------------------------------------------------------------- audit

ALIASES = spec.ROLE_ALIASES


def resolve(header):
    out = {}
    for role, aliases in ALIASES.items():
        pos = None
        for i, h in enumerate(header):
            if h.strip().lower() in aliases:
                pos = i + 1
                break
        if pos is None:
            sq = {re.sub(r"[^a-z0-9]+", "", a) for a in aliases}
            for i, h in enumerate(header):
                if re.sub(r"[^a-z0-9]+", "", h.strip().lower()) in sq:
                    pos = i + 1
                    break
        out[role] = pos
    return out


def norm(v):
    return "" if v is None else v.strip().lower()


def audit(files, rows):
    """The five audit reports, as lists of dicts with the query's columns."""
    by_file = lines_by_file(rows)
    feeds = {}
    for f in csv_files(files):
        r = resolve(f["header"])
        if r["code"] is None:
            continue
        feeds.setdefault(f["feed"], []).append((f, r))
    rep = {k: [] for k in ("recoded", "renamed", "added", "removed", "reappeared")}
    for feed, snaps in feeds.items():
        snaps.sort(key=lambda t: t[0]["file_name"].encode("utf-8"))
        frames = []
        for f, r in snaps:
            first = {}
            for ln in by_file.get(f["file_id"], []):
                c = ln["org_code"]
                if c is None or c in first:
                    continue
                first[c] = dict(code=c, line_no=ln["line_no"],
                                name=ln["org_name"] if r["name"] else "",
                                parent=ln["parent_org"] if r["parent"] else "")
            frames.append((f["file_name"], first))
        removed_here = []
        for i in range(1, len(frames)):
            pn, prev = frames[i - 1]
            cn, curr = frames[i]
            for c in set(prev) & set(curr):
                a, b = prev[c], curr[c]
                nc = norm(a["name"]) != norm(b["name"])
                pc = norm(a["parent"]) != norm(b["parent"])
                if nc or pc:
                    st = spec.STATUS_BOTH if nc and pc else spec.STATUS_NAME if nc else spec.STATUS_PARENT
                    rep["renamed"].append(dict(status=st, feed=feed, previous_month=pn, current_month=cn,
                                               org_code=c, previous_org_name=a["name"], current_org_name=b["name"],
                                               previous_parent_name=a["parent"], current_parent_name=b["parent"]))
            left = sorted([prev[c] for c in set(prev) - set(curr)], key=lambda x: x["line_no"])
            entered = sorted([curr[c] for c in set(curr) - set(prev)], key=lambda x: x["line_no"])
            gl, ge = {}, {}
            for x in left:
                gl.setdefault((norm(x["name"]), norm(x["parent"])), []).append(x)
            for x in entered:
                ge.setdefault((norm(x["name"]), norm(x["parent"])), []).append(x)
            ml, me = set(), set()
            for key, ls in gl.items():
                if key == ("", "") or key not in ge:
                    continue
                es = ge[key]
                amb = len(ls) != 1 or len(es) != 1
                for j in range(max(len(ls), len(es))):
                    o = ls[j] if j < len(ls) else None
                    n = es[j] if j < len(es) else None
                    src = o if o is not None else n
                    rep["recoded"].append(dict(
                        status=spec.STATUS_AMBIGUOUS if amb else spec.STATUS_RECODED, feed=feed,
                        previous_month=pn, current_month=cn, org_name=src["name"], parent_name=src["parent"],
                        previous_org_code=o["code"] if o else "", current_org_code=n["code"] if n else ""))
                    if o:
                        ml.add(o["code"])
                    if n:
                        me.add(n["code"])
            for x in left:
                if x["code"] not in ml:
                    row = dict(status="Removed", feed=feed, previous_month=pn, current_month=cn,
                               org_code=x["code"], org_name=x["name"], parent_name=x["parent"])
                    rep["removed"].append(row)
                    removed_here.append((i, row))
            for x in entered:
                if x["code"] not in me:
                    rep["added"].append(dict(status="Added", feed=feed, previous_month=pn, current_month=cn,
                                             org_code=x["code"], org_name=x["name"], parent_name=x["parent"]))
        for i, row in removed_here:
            c = row["org_code"]
            back = next((j for j in range(i, len(frames)) if c in frames[j][1]), None)
            if back is None:
                continue
            b = frames[back][1][c]
            same = norm(row["org_name"]) == norm(b["name"]) and norm(row["parent_name"]) == norm(b["parent"])
            rep["reappeared"].append(dict(
                status=spec.STATUS_RETURNED if same else spec.STATUS_REUSED, feed=feed, org_code=c,
                removed_org_name=row["org_name"], removed_parent_name=row["parent_name"],
                reappeared_org_name=b["name"], reappeared_parent_name=b["parent"],
                last_seen_month=row["previous_month"], went_missing_month=row["current_month"],
                reappeared_in_month=frames[back][0], months_missing=back - i))
    return rep
