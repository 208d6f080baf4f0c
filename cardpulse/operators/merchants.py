"""Merchant catalogue and merchant monitoring.

The catalogue topic is compacted: the latest record of a key is the current
entry and a null value deletes the key. Records that are not readable JSON
objects are skipped. Payments are aggregated per merchant and five-minute
window before they meet the catalogue, so the join sees one row per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.functions import json_text as J
from cardpulse.functions.mathx import round_half_up
from cardpulse.functions.timefmt import instant_text
from cardpulse.operators.amount import MONEY, exact_money
from cardpulse.operators.scan import Running, running
from cardpulse.operators.windows import window_start_ms, with_lateness
from cardpulse.session import materialize

CATALOG_FIELDS = ["merchant_id", "name", "category", "city"]
ENTRY_FIELDS = ["name", "category", "city"]


def merchant_record_decode(records: DataFrame, strict: bool = False) -> DataFrame:
    """Each catalogue record as status ('ok', 'deleted', 'unreadable') and
    the text of its four members. With ``strict``, an unreadable record
    fails the job instead of being marked."""
    parsed = records.select(
        "partition", "offset", "key", "record_ts", "value",
        F.explode(F.array(J.parse(F.col("value")))).alias("v"),
    )
    readable = F.coalesce(J.is_object(F.col("v")), F.lit(False))
    status = (
        F.when(F.col("value").isNull(), F.lit("deleted"))
        .when(~readable, F.lit("unreadable"))
        .otherwise(F.lit("ok"))
    )
    if strict:
        status = F.when(
            status == "unreadable",
            F.raise_error(F.concat(F.lit("unreadable merchant record at offset "), F.col("offset").cast("string"))),
        ).otherwise(status)
    members = {f: J.member(F.col("v"), f) for f in CATALOG_FIELDS}
    return parsed.select(
        "partition", "offset", "key", "record_ts", status.alias("status"),
        *[F.when(status == "ok", J.text(members[f])).alias(f) for f in CATALOG_FIELDS],
    )


def merchant_catalog(decoded: DataFrame, as_of=None) -> DataFrame:
    """Current catalogue: per key the highest-offset readable record or
    deletion (optionally among records with record_ts <= as_of), deletions
    dropped. One grouped aggregate, combined map-side."""
    d = decoded.where(F.col("status") != "unreadable")
    if as_of is not None:
        d = d.where(F.col("record_ts") <= F.lit(as_of).cast("timestamp"))
    latest = F.max(F.struct(
        F.col("offset").alias("o"), F.col("partition").alias("p"), F.col("status").alias("status"),
        *[F.col(f).alias(f) for f in ENTRY_FIELDS],
    ))
    return (
        d.groupBy("key").agg(latest.alias("e"))
        .where(F.col("e.status") == "ok")
        .select(F.col("key").alias("merchant_id"), *[F.col(f"e.{f}").alias(f) for f in ENTRY_FIELDS])
    )


def merchant_catalog_history(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validity intervals of each key's entry: consecutive records (offset
    order) with the same status and fields form one version.

    The previous record of a key is the running maximum of (offset, entry)
    over earlier records, and the next version's start the same scan over
    negated offsets, so a key with very many records is still split over
    tasks."""
    d = decoded.where(F.col("status") != "unreadable")
    sig = F.struct(F.col("status"), *[F.col(f) for f in ENTRY_FIELDS])
    prev = running(
        d, ["key"], "offset", [Running("_prev", "max", F.struct(F.col("offset"), F.col("partition"), sig.alias("sig")))],
        inclusive=False, chunk_rows=rules.scan_chunk_rows, tiebreak=["partition"],
    )
    versions = prev.where(F.col("_prev").isNull() | ~F.col("_prev.sig").eqNullSafe(sig)).withColumn("_neg", -F.col("offset"))
    nxt = running(
        versions, ["key"], "_neg", [Running("_next", "max", F.struct(F.col("_neg"), F.col("record_ts").alias("ts")))],
        inclusive=False, chunk_rows=rules.scan_chunk_rows,
    )
    return nxt.select(
        F.col("key").alias("merchant_id"),
        *[F.when(F.col("status") == "ok", F.col(f)).alias(f) for f in ENTRY_FIELDS],
        (F.col("status") == "deleted").alias("deleted"),
        F.col("record_ts").alias("valid_from"),
        F.col("_next.ts").alias("valid_to"),
    )


def catalog_changes(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The entry in force from each record time of a key at which it
    changes: the highest-offset record among those at or before that time.
    Columns: key, from_ms, entry (offset, status and fields). Times at which
    the entry's content stays the same (a republished catalogue) are left
    out, so lookups carry only real changes."""
    d = decoded.where(F.col("status") != "unreadable").withColumn("_t", F.unix_millis("record_ts"))
    entry = F.struct(
        F.col("offset").alias("o"), F.col("partition").alias("p"), F.col("status").alias("status"),
        *[F.col(f).alias(f) for f in ENTRY_FIELDS],
    )
    per_time = d.groupBy("key", "_t").agg(F.max(entry).alias("e"))
    # one row per distinct time of a key, so a chunk of times bounds its rows
    scanned = running(per_time, ["key"], "_t", [Running("entry", "max", F.col("e"))],
                      inclusive=True, chunk_rows=rules.scan_chunk_rows)
    content = F.struct(F.col("entry.status"), *[F.col(f"entry.{f}") for f in ENTRY_FIELDS])
    with_prev = running(
        scanned.withColumn("_content", content), ["key"], "_t",
        [Running("_before", "max", F.struct(F.col("_t"), F.col("_content").alias("c")))],
        inclusive=False, chunk_rows=rules.scan_chunk_rows,
    )
    changed = with_prev.where(F.col("_before").isNull() | ~F.col("_before.c").eqNullSafe(F.col("_content")))
    return changed.select("key", F.col("_t").alias("from_ms"), "entry")


def catalog_as_of(left: DataFrame, key: str, time_ms: str, changes: DataFrame, bucket_ms: int = 3_600_000,
                  *, materialize_left: bool = True) -> DataFrame:
    """Add ``_entry`` to each left row: the catalogue entry of ``key`` in force
    at ``time_ms`` (null if the key had no record yet).

    The lookup is an equi-join on (key, time bucket). Changes that fall inside
    a bucket travel as a small sorted array; the entry in force at the start
    of each needed bucket comes from a window over the key's buckets only, so
    no key's full history meets every left row.

    The left side and the per-bucket changes are each read twice, so they
    are written once first; a left side that is a cheap projection of a
    written table can skip that (``materialize_left=False``).
    """
    b = F.floor(F.col(time_ms) / bucket_ms)
    lb = left.withColumn("_b", b)
    if materialize_left:
        lb = materialize(lb)
    inside = materialize(changes.groupBy(F.col("key").alias("_k"), F.floor(F.col("from_ms") / bucket_ms).alias("_b")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("from_ms").alias("t"), F.col("entry").alias("e")))).alias("_inside")
    ))
    need = lb.select(F.col(key).alias("_k"), "_b").distinct()
    marks = need.select("_k", "_b", F.lit(0).alias("_kind"), F.lit(None).cast(inside.schema["_inside"].dataType.elementType).alias("_last")).unionByName(
        inside.select("_k", "_b", F.lit(1).alias("_kind"), F.element_at("_inside", -1).alias("_last"))
    )
    wk = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_change = F.when(F.col("_kind") == 1, F.struct(F.col("_b"), F.col("_last")))
    carried = marks.withColumn("_carry", F.max(last_change).over(wk)).where(F.col("_kind") == 0)
    per_bucket = carried.select("_k", "_b", F.col("_carry._last").alias("_carry")).join(inside, on=["_k", "_b"], how="left")
    joined = lb.join(per_bucket, on=[lb[key] == per_bucket["_k"], lb["_b"] == per_bucket["_b"]], how="left")
    hits = F.filter(F.coalesce(F.col("_inside"), F.array()), lambda x: x["t"] <= F.col(time_ms))
    chosen = F.when(F.size(hits) > 0, F.element_at(hits, -1)).otherwise(F.col("_carry"))
    return joined.select(lb["*"], chosen["e"].alias("_entry")).drop("_b")


def merchant_window_stats(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw five-minute activity per merchant, no lateness rule."""
    size = rules.merchant_window_ms
    ws = window_start_ms(F.unix_millis("record_ts"), size)
    return (
        valid.groupBy("merchant_id", ws.alias("_ws"))
        .agg(
            F.count(F.lit(1)).alias("volume"),
            F.try_sum(exact_money(F.col("amount"))).alias("_sum_dec"),
            F.sum("amount").alias("_sum_dbl"),
            F.count(exact_money(F.col("amount"))).alias("_n_dec"),
            F.count_if(F.col("status") == "DECLINED").alias("declined"),
        )
        .select(
            "merchant_id",
            F.timestamp_millis("_ws").alias("window_start"),
            F.timestamp_millis(F.col("_ws") + size).alias("window_end"),
            "volume",
            F.when((F.col("_n_dec") == F.col("volume")) & F.col("_sum_dec").isNotNull(), F.col("_sum_dec").cast("double"))
            .otherwise(F.col("_sum_dbl")).alias("total_amount"),
            "declined",
        )
    )


def window_parts(rows: DataFrame) -> DataFrame:
    """Sums over the rows of each merchant and window (``_ws``, ``_we``)."""
    dec = exact_money(F.col("amount"))
    return rows.groupBy("merchant_id", "_ws", "_we").agg(
        F.count(F.lit(1)).alias("volume"),
        F.try_sum(dec).alias("_sum_dec"),
        F.count(dec).alias("_n_dec"),
        F.sum("amount").alias("_sum_dbl"),
        F.count_if(F.col("status") == "DECLINED").alias("declined"),
    )


def merged_parts(parts: DataFrame) -> DataFrame:
    """Parts of the same windows added up. A part without an exact sum leaves
    fewer exact amounts than payments."""
    return parts.groupBy("merchant_id", "_ws", "_we").agg(
        F.sum("volume").alias("volume"),
        F.try_sum("_sum_dec").alias("_sum_dec"),
        F.sum(F.when(F.col("_sum_dec").isNotNull(), F.col("_n_dec")).otherwise(0)).alias("_n_dec"),
        F.sum("_sum_dbl").alias("_sum_dbl"),
        F.sum("declined").alias("declined"),
    )


def window_totals(parts: DataFrame) -> DataFrame:
    """Columns merchant_id, _ws, _we, volume, declined and total_amount, from
    the exact sum where there is one."""
    exact = (F.col("_n_dec") == F.col("volume")) & F.col("_sum_dec").isNotNull()
    return parts.select(
        "merchant_id", "_ws", "_we", "volume", "declined",
        F.when(exact, F.round(F.col("_sum_dec"), 2).cast("double"))
        .otherwise(round_half_up(F.col("_sum_dbl"), 2)).alias("total_amount"),
    )


def closed_merchant_windows(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Totals of the non-late rows per merchant and closed window."""
    counted = with_lateness(valid, rules.merchant_window_ms, rules).where(~F.col("_late"))
    horizon = valid.select(F.max(F.unix_millis("record_ts"))).scalar()
    return window_totals(window_parts(counted).where(F.col("_we") + rules.grace_ms <= horizon))


def merchant_stats(valid: DataFrame, decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Closed five-minute merchant windows, enriched from the catalogue as it
    stood at window end plus grace, flagged suspect above the decline rate."""
    return stats_from_windows(closed_merchant_windows(valid, rules), catalog_changes(decoded), rules)


def stats_from_windows(windows: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Output rows from closed windows (merchant_id, _ws, _we, volume,
    declined, total_amount) and the catalogue's changes."""
    w = windows.withColumn("_t", F.col("_we") + rules.grace_ms)
    enriched = catalog_as_of(w, "merchant_id", "_t", changes)
    live = F.col("_entry.status") == "ok"
    rate = F.col("declined") / F.col("volume")
    suspect = rate > rules.merchant_declined_rate
    return enriched.select(
        F.when(suspect, F.lit("merchant_outage")).otherwise(F.lit("merchant_stats")).alias("type"),
        "merchant_id",
        *[F.when(live, F.col(f"_entry.{f}")).alias(f) for f in ENTRY_FIELDS],
        F.col("volume").cast("long").alias("volume"),
        "total_amount",
        round_half_up(rate, 3).alias("declined_rate"),
        suspect.alias("suspect"),
        instant_text(F.col("_ws")).alias("window_start"),
        instant_text(F.col("_we")).alias("window_end"),
    )


def merchant_unknown_ids(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merchant ids used by valid payments but absent from the catalogue."""
    used = valid.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    )
    return used.join(catalog.select("merchant_id"), on="merchant_id", how="left_anti")


def merchant_profile_mismatch(valid: DataFrame, decoded: DataFrame) -> DataFrame:
    """Payments whose merchant name or category differs from the catalogue
    entry in force at the payment's record time."""
    left = valid.select(
        "partition", "offset", "merchant_id", "merchant_name", "category",
        F.unix_millis("record_ts").alias("_t"),
    )
    enriched = catalog_as_of(left, "merchant_id", "_t", catalog_changes(decoded), materialize_left=False)
    live = enriched.where(F.col("_entry.status") == "ok")
    differs = ~F.col("merchant_name").eqNullSafe(F.col("_entry.name")) | ~F.col("category").eqNullSafe(F.col("_entry.category"))
    return live.where(differs).select(
        "partition", "offset", "merchant_id",
        F.col("merchant_name").alias("tx_name"),
        F.col("_entry.name").alias("catalog_name"),
        F.col("category").alias("tx_category"),
        F.col("_entry.category").alias("catalog_category"),
    )


def merchant_outage_episodes(stats: DataFrame) -> DataFrame:
    """Back-to-back suspect windows of a merchant merged into episodes."""
    s = stats.where("suspect").select(
        "merchant_id", "volume",
        F.to_timestamp("window_start").alias("ws"), F.to_timestamp("window_end").alias("we"),
    )
    w = Window.partitionBy("merchant_id").orderBy("ws")
    marked = s.withColumn("_new", F.lag("we").over(w).isNull() | (F.lag("we").over(w) != F.col("ws")))
    grouped = marked.withColumn("_ep", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("merchant_id", "_ep").agg(
        F.min("ws").alias("episode_start"), F.max("we").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"), F.sum("volume").cast("long").alias("volume"),
    ).drop("_ep")


def merchant_risk_profile(window_stats: DataFrame, stats: DataFrame, catalog: DataFrame) -> DataFrame:
    base = window_stats.groupBy("merchant_id").agg(
        F.sum("volume").cast("long").alias("volume"), F.sum("declined").cast("long").alias("declined")
    )
    emitted = stats.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if("suspect").alias("suspect_windows")
    )
    out = base.join(emitted, on="merchant_id", how="left")
    out = out.join(catalog.select("merchant_id", "name"), on="merchant_id", how="left")
    return out.select(
        "merchant_id", "name", "volume", "declined",
        (F.col("declined") / F.col("volume")).alias("decline_rate"),
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.coalesce("suspect_windows", F.lit(0)).cast("long").alias("suspect_windows"),
    )
