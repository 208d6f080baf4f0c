"""Plain sequential folds over collected rows: the record-by-record
definitions the Spark jobs are checked against."""

import math
from collections import defaultdict


def haversine(lat1, lon1, lat2, lon2):
    dlat = math.radians(lat2 - lat1)
    dlon = math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) * math.sin(dlat / 2) + math.cos(math.radians(lat1)) * math.cos(
        math.radians(lat2)) * math.sin(dlon / 2) * math.sin(dlon / 2)
    return 6371.0 * (2 * math.asin(min(1.0, math.sqrt(a))))


def by_card(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["card_id"]].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r["offset"], r["partition"]))
    return groups


def travel(rows):
    """(partition, offset) -> (accepted, prev_ms or None), and the hops."""
    track, hops = {}, []
    for card, g in by_card(rows).items():
        state = None
        for r in g:
            key = (r["partition"], r["offset"])
            if state is None:
                track[key] = (True, None)
                state = r
                continue
            dt = r["ms"] - state["ms"]
            if dt < 0:
                track[key] = (False, state["ms"])
                continue
            d = haversine(state["lat"], state["lon"], r["lat"], r["lon"])
            track[key] = (True, state["ms"])
            hops.append((key, card, state["city"], r["city"], d, dt, d > 500 and dt < 600000))
            state = r
    return track, hops


def amounts(rows):
    out = {}
    for g in by_card(rows).values():
        n, s = 0, 0.0
        for r in g:
            out[(r["partition"], r["offset"])] = (n, s)
            n, s = n + 1, s + r["amount"]
    return out


def dedup(rows, retention=600000):
    pairs = defaultdict(list)
    for r in rows:
        pairs[(r["card_id"], r["tx_id"])].append(r)
    kept = set()
    for g in pairs.values():
        g.sort(key=lambda r: (r["offset"], r["partition"]))
        last = None
        for r in g:
            if last is None or r["rms"] > last + retention:
                kept.add((r["partition"], r["offset"]))
                last = r["rms"]
    return kept


def stream_times(rows):
    out = {}
    parts = defaultdict(list)
    for r in rows:
        parts[r["partition"]].append(r)
    for g in parts.values():
        g.sort(key=lambda r: r["offset"])
        m = None
        for r in g:
            m = r["rms"] if m is None else max(m, r["rms"])
            out[(r["partition"], r["offset"])] = m
    return out


def velocity(dedup_rows, grace=120000, size=60000, threshold=5):
    st = stream_times(dedup_rows)
    horizon = max(r["rms"] for r in dedup_rows)
    counts = defaultdict(int)
    for r in dedup_rows:
        ws = r["rms"] - r["rms"] % size
        if ws + size + grace <= st[(r["partition"], r["offset"])]:
            continue
        counts[(r["card_id"], ws)] += 1
    return {k: c for k, c in counts.items() if c >= threshold and k[1] + size + grace <= horizon}


def sessions(dedup_rows, gap=300000):
    out = []
    for card, g in groupby_card_time(dedup_rows).items():
        cur = None
        for r in g:
            if cur is None or r["rms"] - cur["end"] > gap:
                cur = {"card": card, "start": r["rms"], "end": r["rms"], "n": 0, "declined": 0, "cities": set()}
                out.append(cur)
            cur["end"] = r["rms"]
            cur["n"] += 1
            cur["declined"] += r["status"] == "DECLINED"
            cur["cities"].add(r["city"])
    return {(s["card"], s["start"]): (s["end"], s["n"], s["declined"], len(s["cities"])) for s in out}


def groupby_card_time(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["card_id"]].append(r)
    for g in groups.values():
        g.sort(key=lambda r: r["rms"])
    return groups


def sliding(dedup_rows, span=60000, threshold=5):
    out = {}
    for card, g in groupby_card_time(dedup_rows).items():
        times = [r["rms"] for r in g]
        for r in g:
            n = sum(1 for t in times if r["rms"] <= t < r["rms"] + span)
            if n >= threshold:
                out[(r["partition"], r["offset"])] = n
    return out


def late(rows, size, grace=120000):
    st = stream_times(rows)
    return {(r["partition"], r["offset"]) for r in rows
            if (r["rms"] - r["rms"] % size) + size + grace <= st[(r["partition"], r["offset"])]}


def merchant_windows(valid_rows, size=300000, grace=120000):
    """(merchant, ws) -> (volume, declined, amount sum) for closed windows of non-late rows."""
    lt = late(valid_rows, size, grace)
    horizon = max(r["rms"] for r in valid_rows)
    agg = defaultdict(lambda: [0, 0, 0.0])
    for r in valid_rows:
        if (r["partition"], r["offset"]) in lt:
            continue
        ws = r["rms"] - r["rms"] % size
        a = agg[(r["merchant_id"], ws)]
        a[0] += 1
        a[1] += r["status"] == "DECLINED"
        a[2] += r["amount"]
    return {k: tuple(v) for k, v in agg.items() if k[1] + size + grace <= horizon}


def catalog_at(records, key, t):
    """Entry of key as of time t: highest offset among readable records and
    deletions with record time <= t."""
    cands = [r for r in records if r["key"] == key and r["status"] != "unreadable" and r["t"] <= t]
    if not cands:
        return None
    best = max(cands, key=lambda r: (r["offset"], r["partition"]))
    return None if best["status"] == "deleted" else (best["name"], best["category"], best["city"])
