"""Streams equal their batch forms across restarts; forecast and retrieval
laws; jobs survive the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import datetime as dt
import math
import re
import shutil
import tempfile
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shelfwise.operators import  sales
from shelfwise.plans import stream_jobs, upload_jobs
from shelfwise.sources import read_table
from shelfwise.streaming import jobs


def _split_into_files(spark, df, key: str, n: int, folder: str, name: str) -> None:
    """Write ``df`` as ``n`` files ordered by ``key`` (one landing file each)."""
    ordered = df.withColumn("_b", F.ntile(n).over(Window.orderBy(key)))
    for b in range(1, n + 1):
        part = ordered.where(F.col("_b") == b).drop("_b").coalesce(1)
        out = f"{folder}/_tmp{b}"
        part.write.parquet(out)
        src = next(Path(out).glob("*.parquet"))
        shutil.copy(src, f"{folder}/{name}-{b:03d}.parquet")


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def _same(a, b) -> None:
    cols = a.columns
    left = Counter(tuple(_hashable(r[c]) for c in cols) for r in a.collect())
    right = Counter(tuple(_hashable(r[c]) for c in cols) for r in b.select(*cols).collect())
    assert left == right


def test_sales_upsert_stream_equals_batch_across_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    Path(landing).mkdir()
    history = read_table(spark, sf0001, "sales_history")
    _split_into_files(spark, history, "loaded_at", 4, landing, "sales")
    files = sorted(Path(landing).glob("sales-*.parquet"))
    # First run sees two files, the restart sees all four.
    hold = f"{work}/hold"
    Path(hold).mkdir()
    for f in files[2:]:
        shutil.move(str(f), hold)
    stream = jobs.read_stream(spark, landing, "sales_history", files="sales-*.parquet", max_files=1)
    jobs.upsert_sales(spark, stream, f"{work}/out")
    for f in Path(hold).glob("*.parquet"):
        shutil.move(str(f), landing)
    stream = jobs.read_stream(spark, landing, "sales_history", files="sales-*.parquet", max_files=1)
    result = jobs.upsert_sales(spark, stream, f"{work}/out")
    _same(sales.latest_sales_rows(history), result)
    # Replaying the same files changes nothing.
    again = jobs.upsert_sales(spark, jobs.read_stream(spark, landing, "sales_history",
                                                      files="sales-*.parquet"), f"{work}/out")
    assert again.count() == result.count()


def test_scan_dedupe_counts_each_scan_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="scans-")
    landing = f"{work}/landing"
    Path(landing).mkdir()
    scans = read_table(spark, sf0001, "scans")
    _split_into_files(spark, scans, "received_at", 3, landing, "scans")
    stream = jobs.read_stream(spark, landing, "scans", files="scans-*.parquet", max_files=1)
    out = jobs.dedupe_scans(spark, stream, f"{work}/out")
    expect = scans.groupBy("scan_id").agg(F.count(F.lit(1)).alias("copies"),
                                          F.min("received_at").alias("first_received_at"))
    _same(out.select("scan_id", "copies", "first_received_at"), expect)


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    scans = read_table(spark, sf0001, "scans")
    scans.repartition(3).write.parquet(f"{tmp_path}/scans.parquet")
    _same(stream_jobs.scan_dedupe(spark, str(tmp_path)), stream_jobs.scan_dedupe(spark, sf0001))


def test_late_scans_are_kept(spark, tmp_path):
    for day in ("2024-03-01", "2024-04-01", "2024-01-05"):
        row = (int(day[5:7]), "S", 1, None, None, "ST", dt.datetime.fromisoformat(day))
        (spark.createDataFrame([row], "scan_id long, sku_code string, qty_received int, "
                               "batch_expiry date, scanned_at timestamp, store_id string, "
                               "received_at timestamp")
         .coalesce(1).write.mode("append").parquet(f"{tmp_path}/in"))
    scans = jobs.read_stream(spark, f"{tmp_path}/in", "scans", max_files=1)
    found = jobs.dedupe_scans(spark, scans, f"{tmp_path}/work").collect()
    assert sorted(r.scan_id for r in found) == [1, 3, 4]


def test_upload_stream_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="uploads-")
    landing = f"{work}/landing"
    Path(landing).mkdir()
    rows = read_table(spark, sf0001, "upload_rows")
    ids = [r[0] for r in rows.select("upload_id").distinct().orderBy("upload_id").collect()]
    for i, uid in enumerate(ids):
        out = f"{landing}/_tmp{i}"
        rows.where(F.col("upload_id") == uid).coalesce(1).write.parquet(out)
        shutil.copy(next(Path(out).glob("*.parquet")), f"{landing}/upload-{i:03d}.parquet")
    stream = jobs.read_stream(spark, landing, "upload_rows", files="upload-*.parquet", max_files=1)
    got = jobs.validate_upload_stream(spark, stream, read_table(spark, sf0001, "sku_master"),
                                      read_table(spark, sf0001, "outlet_master"), f"{work}/out")
    _same(got, upload_jobs.sales_upload_validation(spark, sf0001))


def _series_frame(spark, units):
    start = dt.date(2022, 1, 3)
    rows = [("S1", start + dt.timedelta(weeks=i), i + 1, int(u), 0, 0) for i, u in enumerate(units)]
    return spark.createDataFrame(rows, "sku_id string, week_start_date date, week_num int, "
                                       "units bigint, returns bigint, promotional_flag int")


def _brute_force_scores(docs: dict[int, str | None], query: str) -> dict[int, float]:
    def terms(text):
        toks = re.findall(r"[^\W]{2,}", text.lower())
        return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
    n = len(docs)
    tf = {d: Counter(terms(t)) for d, t in docs.items() if t is not None}
    df = Counter(t for c in tf.values() for t in c)
    idf = {t: math.log((1 + n) / (1 + k)) + 1 for t, k in df.items()}
    vec = {}
    for d, c in tf.items():
        w = {t: k * idf[t] for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in w.values())) or 1.0
        vec[d] = {t: v / norm for t, v in w.items()}
    q = Counter(t for t in terms(query) if t in idf)
    qw = {t: k * idf[t] for t, k in q.items()}
    qn = math.sqrt(sum(v * v for v in qw.values())) or 1.0
    return {d: sum(qw[t] / qn * v.get(t, 0.0) for t in qw) for d, v in vec.items()}
