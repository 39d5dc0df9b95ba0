"""Streams: stop and restart lose or repeat nothing, and streams agree with batch runs."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.receipts import PROFILES, R1, R2, R3, ts
from tillbook import schemas as S
from tillbook.plans import jobs
from tillbook.streaming import daily, documents

LANDING = pa.schema([("file_id", pa.int64()), ("file_path", pa.string()), ("mime_type", pa.string()),
                     ("received_at", pa.timestamp("us", tz="UTC")), ("payload", pa.string())])


def _drop(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, LANDING)], schema=LANDING)
    pq.write_table(table, os.path.join(folder, name))


# Made-up landing deliveries: the r1 path arrives twice, the second copy must add nothing.
BATCHES = [
    [(1, "in/r1.json", None, ts(2026, 1, 3, 8), json.dumps(R1)), (2, "in/bad.json", None, ts(2026, 1, 3, 8), "{")],
    [(3, "in/r3.csv", None, ts(2026, 1, 4, 8), R3), (4, "in/r1.json", None, ts(2026, 1, 4, 9), json.dumps(R2))],
    [(5, "in/r2.json", None, ts(2026, 1, 5, 8), json.dumps(R2))],
]


def _all_landing(spark):
    rows = [(fid, path, mime, at, payload) for b in BATCHES for fid, path, mime, at, payload in b]
    return spark.createDataFrame(rows, S.LANDING_FILES)


def test_stream_jobs_agree_with_batch(spark, sf001):
    inc = jobs.incremental_ingest(spark, sf001)
    bat = jobs.batch_ledger_run(spark, sf001)
    assert inc.count() == bat.count() and inc.exceptAll(bat).count() == 0

    daily_stream = jobs.streaming_daily_spend(spark, sf001)
    ledger_rows = jobs.json_ledger(spark, sf001)
    daily_batch = (ledger_rows.groupBy(F.to_date("purchased_at").alias("day"), "place")
                   .agg(F.sum("cost").cast("decimal(28,2)").alias("spend"), F.count("*").alias("lines"),
                        F.count_distinct("source_file", "doc_index").alias("receipts")))
    assert daily_stream.exceptAll(daily_batch).count() == 0 and daily_batch.exceptAll(daily_stream).count() == 0

    latest = jobs.stream_latest_documents(spark, sf001).select("source_file", "doc_index", "received_at")
    report = jobs.latest_deliveries(spark, sf001).where("fmt = 'json'").select("source_file", "doc_index", "received_at")
    assert latest.exceptAll(report).count() == 0 and report.exceptAll(latest).count() == 0

    monitor = jobs.stream_quarantine_monitor(spark, sf001).agg(F.sum("rejected")).first()[0]
    assert monitor == jobs.quarantine_bad_input(spark, sf001).count()


def test_daily_spend_replaces_redelivered_documents(spark, tmp_path):
    # Made-up receipt delivered twice; the second delivery has one line fewer.
    v1 = {"header": [{"headerData": {"date": "2025-01-02T10:00:00.000Z"}}],
          "body": [{"sellLine": {"name": "a", "quantity": "1", "total": 100}},
                   {"sellLine": {"name": "b", "quantity": "1", "total": 250}}]}
    v2 = {"header": v1["header"], "body": v1["body"][:1]}
    late = {"header": [{"headerData": {"date": "2024-06-01T10:00:00.000Z"}}],
            "body": [{"sellLine": {"name": "c", "quantity": "1", "total": 75}}]}
    schema = pa.schema([("source_file", pa.string()), ("doc_index", pa.int32()),
                        ("received_at", pa.timestamp("us", tz="UTC")), ("t", pa.string())])
    src = tmp_path / "src"
    src.mkdir()
    for i, rows in enumerate([[("r.json", 0, ts(2025, 1, 3), json.dumps(v1))],
                              [("r.json", 0, ts(2025, 1, 9), json.dumps(v2)),
                               ("old.json", 0, ts(2025, 1, 9), json.dumps(late))]]):
        texts = spark.createDataFrame([(a, b, c, d) for a, b, c, d in rows],
                                      "source_file string, doc_index int, received_at timestamp, t string")
        parsed = texts.select("source_file", "doc_index", "received_at",
                              F.from_json("t", S.RECEIPT_DOCUMENT).alias("d")).select(
            "source_file", "doc_index", "received_at", "d.header", "d.body")
        parsed.coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        part = [f for f in os.listdir(tmp_path / f"stage{i}") if f.endswith(".parquet")][0]
        os.link(tmp_path / f"stage{i}" / part, src / f"part{i}.parquet")
    stream = documents.receipt_stream(spark, str(src), files_per_batch=1)
    target, ckpt = daily.latest_contributions(spark, str(tmp_path / "contributions")), str(tmp_path / "ckpt")
    contributions = daily.document_contributions(stream, PROFILES["json"])
    import decimal
    for _ in range(2):  # the second run repeats the last batch
        documents.run_foreach(contributions, target, ckpt)
        got = {(str(r.day), r.spend, r.lines, r.receipts) for r in daily.daily_spend(target.table()).collect()}
        assert got == {("2025-01-02", decimal.Decimal("1.00"), 1, 1), ("2024-06-01", decimal.Decimal("0.75"), 1, 1)}
        _forget_last_commit(ckpt)


def _forget_last_commit(ckpt):
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)


def test_streams_read_a_table_of_many_files_whole(spark, sf0001, tmp_path):
    """The same rows stored as one file and as a folder of parts give the same stream results."""
    for name in ("landing_files", "json_receipts", "keyword_rules", "store_profiles"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.incremental_ingest, jobs.stream_quarantine_monitor, jobs.stream_latest_documents, jobs.streaming_daily_spend):
        one, many = job(spark, sf0001), job(spark, str(tmp_path))
        assert one.count() > 0 and sorted(map(str, one.collect())) == sorted(map(str, many.collect())), job.__name__
