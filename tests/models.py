"""Plain-Python models of the cleaning rules, written from their definitions.

They run row by row on small inputs and serve as the brute-force side of the
job tests: parse, clean both feeds, enrich and integrate.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime

from orderwash.functions.similarity import lcs_python

WEB_FIELDS = ["ID", "INV", "PCODE", "DATE", "CATALOG", "QTY", "CUSTNUM"]
CAT_FIELDS = ["ID", "INV", "DATE", "CATALOG", "PCODE", "QTY", "CUSTNUM"]
WHITE = set(" \t\n\x0b\x0c\r\x85\xa0     　") | {chr(c) for c in range(0x2000, 0x200B)}
CORRECTIONS = {"PRTS": "PETS", "PATS": "PETS", "PEST": "PETS", "TOSY": "TOYS", "GARDNING": "GARDENING",
               "SOFTWARS": "SOFTWARE"}


def split(line: str, sep: str):
    """Fields of a line, or None when quotes are unbalanced or misplaced."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, ['"']
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('""')
                        j += 2
                        continue
                    buf.append('"')
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and line[j] != sep:
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        if line[i] != sep:
            return None
        i += 1
        if i >= n:
            fields.append("")
            return fields


def unquote(f: str):
    if f.startswith('"'):
        f = f[1:-1].replace('""', '"')
    return f or None


def to_int(t):
    if t is None or not re.fullmatch(r"[0-9]+(\.0+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if v < 2**63 else None


def make_ts(y, m, d, hh=0, mm=0, ss=0):
    try:
        return datetime(y, m, d, hh, mm, ss)
    except ValueError:
        return None


def web_date(t):
    if t is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?", t)
    if not m:
        return None
    d, mo, y = int(m[1]), int(m[2]), int(m[3])
    return make_ts(y, mo, d, int(m[4] or 0), int(m[5] or 0), int(m[6] or 0))


def cat_date(t):
    if t is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{2})/(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})", t)
    if not m:
        return None
    yy = int(m[2])
    return make_ts(yy + (1900 if yy >= 69 else 2000), int(m[1]), int(m[3]), int(m[4]), int(m[5]), int(m[6]))


def parse(lines, feed: str):
    """(records, malformed) of a list of (file_name, line_no, line)."""
    sep, fields = (";", WEB_FIELDS) if feed == "web" else (",", CAT_FIELDS)
    ints = {"ID", "INV", "QTY"} | ({"CUSTNUM"} if feed == "catalog" else set())
    records, bad = [], []
    for file_name, line_no, line in lines:
        if line_no == 1 or line == "":
            continue
        parts = split(line, sep)
        if parts is None or len(parts) != 7 or to_int(unquote(parts[0])) is None:
            bad.append((file_name, line_no, line))
            continue
        texts = [unquote(p) for p in parts]
        rec = {"file_name": file_name, "line_no": line_no, "_text": dict(zip(fields, texts))}
        for name, t in zip(fields, texts):
            if name in ints:
                rec[name] = to_int(t)
            elif name == "DATE":
                rec[name] = web_date(t) if feed == "web" else cat_date(t)
            else:
                rec[name] = t
        records.append(rec)
    return records, bad


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    return 100.0 if total == 0 else 200.0 * lcs_python(a, b) / total


def passes(a: str, b: str, cutoff: float) -> bool:
    total = len(a) + len(b)
    return total == 0 or 200 * lcs_python(a, b) >= cutoff * total


def token_sort(s: str) -> str:
    tokens = re.split(r"[" + re.escape("".join(sorted(WHITE))) + r"]+", s)
    return " ".join(sorted(t for t in tokens if t))


def strip(s):
    if s is None:
        return None
    i, j = 0, len(s)
    while i < j and s[i] in WHITE:
        i += 1
    while j > i and s[j - 1] in WHITE:
        j -= 1
    return s[i:j]


def first_key(r):
    return (r["ID"], r["file_name"], r["line_no"])


def cluster(records, col="CUSTNUM"):
    first = {}
    for r in records:
        v = r[col]
        if v is not None and (v not in first or first_key(r) < first[v]):
            first[v] = first_key(r)
    order = sorted(first, key=lambda v: (-len(v), first[v]))
    ts = {v: token_sort(v) for v in order}
    leader = {}
    for v in order:
        if v in leader:
            continue
        leader[v] = v
        for w in order:
            if w not in leader and passes(ts[v], ts[w], 85):
                leader[w] = v
    return leader


def invoice_renames(records, col="CUSTNUM"):
    by_inv = defaultdict(dict)
    for r in records:
        if r["INV"] is None or r[col] is None:
            continue
        names = by_inv[r["INV"]]
        k = first_key(r)
        if r[col] not in names or k < names[r[col]]:
            names[r[col]] = k
    renames = {}
    for inv in sorted(by_inv):
        names = by_inv[inv]
        if len(names) < 2:
            continue
        winner = min(names, key=lambda n: (-len(n), names[n]))
        for n in names:
            if n != winner:
                renames[n] = (winner, inv)
    return renames


def unify(records):
    leader = cluster(records)
    for r in records:
        r["CUSTNUM"] = leader.get(r["CUSTNUM"], r["CUSTNUM"])
    renames = invoice_renames(records)
    for r in records:
        if r["CUSTNUM"] in renames:
            r["CUSTNUM"] = renames[r["CUSTNUM"]][0]
    return records


def snap_rare_labels(values, min_count, cutoff=60.0):
    counts = Counter(v for v in values if v is not None)
    frequent = [v for v, n in counts.items() if n > min_count]
    out = {}
    for v, n in counts.items():
        if n > min_count:
            continue
        best = None
        for f in frequent:
            s = ratio(token_sort(v), token_sort(f))
            key = (-s, -counts[f], f)
            if best is None or key < best[0]:
                best = (key, f, s)
        out[v] = (n, best[2] if best else None, best[1] if best else None)
    return out


def snap_codes(codes, master_rows, cutoff=60.0):
    mids = {}
    for mid, pcode in master_rows:
        if pcode is None:
            continue
        u = pcode.upper()
        if u not in mids or mid < mids[u]:
            mids[u] = mid
    out = {}
    for c in set(x for x in codes if x is not None):
        if c in mids:
            continue
        best = None
        for m, mid in mids.items():
            s = ratio(c, m)
            if best is None or (-s, mid) < best[0]:
                best = ((-s, mid), m, s)
        out[c] = (best[2], best[1]) if best else (None, None)
    return out


def normalize(c):
    return None if c is None else c.upper().replace("O", "0")


def apply_codes(records, master_rows):
    for r in records:
        r["PCODE"] = normalize(r["PCODE"])
    if master_rows is None:
        return records
    snaps = snap_codes([r["PCODE"] for r in records], master_rows)
    for r in records:
        s = snaps.get(r["PCODE"])
        if s and s[0] is not None and s[0] >= 60:
            r["PCODE"] = s[1]
    return records


def clean_web(lines, master_rows):
    records, _ = parse(lines, "web")
    records = [r for r in records if all(v is not None for v in r["_text"].values())]
    records = unify(records)
    for r in records:
        r["CATALOG"] = strip(r["CATALOG"].upper())
    snaps = snap_rare_labels([r["CATALOG"] for r in records], 50)
    for r in records:
        n, s, best = snaps.get(r["CATALOG"], (None, None, None))
        if s is not None and s >= 60:
            r["CATALOG"] = best
    records = apply_codes(records, master_rows)
    for r in records:
        r["ORIGEN"] = "WEB"
    return records


def clean_catalog(lines, master_rows):
    records, _ = parse(lines, "catalog")
    records = apply_codes(records, master_rows)
    for r in records:
        if r["CATALOG"] is not None:
            c = strip(r["CATALOG"].upper())
            r["CATALOG"] = CORRECTIONS.get(c, c)
    snaps = snap_rare_labels([r["CATALOG"] for r in records], 100)
    for r in records:
        n, s, best = snaps.get(r["CATALOG"], (None, None, None))
        if s is not None and s >= 60:
            r["CATALOG"] = best
    per_code = defaultdict(Counter)
    for r in records:
        if r["PCODE"] is not None and r["CATALOG"] is not None:
            per_code[r["PCODE"]][r["CATALOG"]] += 1
    mode = {k: min(c, key=lambda v: (-c[v], v)) for k, c in per_code.items()}
    for r in records:
        if r["CATALOG"] is None and r["PCODE"] is not None:
            r["CATALOG"] = mode.get(r["PCODE"])
    counts = Counter(r["CUSTNUM"] for r in records if r["CUSTNUM"] is not None)
    singles = {v for v, n in counts.items() if n == 1}
    per_inv = defaultdict(dict)
    for r in records:
        v = r["CUSTNUM"]
        if r["INV"] is None or v is None or v in singles:
            continue
        d = per_inv[r["INV"]]
        n, k = d.get(v, (0, None))
        d[v] = (n + 1, first_key(r) if k is None else min(k, first_key(r)))
    donor = {inv: min(d, key=lambda v: (-d[v][0], d[v][1])) for inv, d in per_inv.items()}
    for r in records:
        if r["CUSTNUM"] in singles and r["INV"] in donor:
            r["CUSTNUM"] = donor[r["INV"]]
    fields = ["INV", "DATE", "CATALOG", "PCODE", "QTY", "CUSTNUM"]
    groups = {}
    for r in records:
        key = tuple(r[f] for f in fields)
        if key not in groups or first_key(r) < first_key(groups[key]):
            groups[key] = r
    out = [r for r in groups.values() if r["ID"] is not None and all(r[f] is not None for f in fields)]
    for r in out:
        r["ORIGEN"] = "CATALOG"
    return out
