"""Jobs that write their outputs: every row lands in exactly one place."""

import os

from fakes import FolderClient, read_calls
from pyspark.sql import functions as F

from tidemark.plans import delivery as D
from tidemark.plans import events as E
from tidemark.sources.lines import read_lines_stream
from tidemark.streaming import stateful as SS
from tidemark.streaming.runner import run_available


def test_event_line_outputs(spark, sf_small, tmp_path):
    out = str(tmp_path / "parsed")
    E.parse_event_lines_outputs(spark, sf_small, out)
    lines = spark.read.parquet(os.path.join(sf_small, "event_lines.parquet"))
    events = spark.read.parquet(f"{out}/output=events")
    rejects = spark.read.parquet(f"{out}/output=rejects")
    assert events.count() + rejects.count() == lines.count()
    assert rejects.where(F.col("accepted")).count() == 0

    split = str(tmp_path / "split")
    E.late_row_split_outputs(spark, sf_small, split)
    late = spark.read.parquet(f"{split}/output=late")
    assert late.count() == E.late_row_split(spark, sf_small).where("is_late").count()

    redirect = str(tmp_path / "redirect")
    E.late_window_redirect_outputs(spark, sf_small, redirect)
    counted = spark.read.parquet(f"{redirect}/counts").agg(F.sum("count")).first()[0]
    redirected = spark.read.parquet(f"{redirect}/late").count()
    assert counted + redirected == events.count()


def test_delivery_outputs(spark, sf_small, tmp_path):
    lines = D.readings_text_export(spark, sf_small)
    folder = str(tmp_path / "text")
    D.export_text(lines, folder)
    written = spark.read.text(folder)
    assert sorted(r.value for r in written.collect()) == sorted(r.line for r in lines.collect())

    docs = D.index_readings(spark, sf_small)
    store = str(tmp_path / "index")
    D.deliver_documents(docs, lambda: FolderClient(store))
    D.deliver_documents(docs, lambda: FolderClient(store))  # a retried batch
    ids = {c[2] for c in read_calls(store)}
    assert ids == {r.doc_id for r in docs.collect()}


def test_text_line_stream(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "one.txt").write_text("a 1\nb 2\n")
    sink = str(tmp_path / "sink")
    run_available(read_lines_stream(spark, str(folder)), str(tmp_path / "ckpt"), sink=sink)
    assert sorted(r.line for r in spark.read.parquet(sink).collect()) == ["a 1", "b 2"]


def test_long_running_report_query(spark, sf_small, tmp_path):
    location = str(tmp_path / "report")
    query = SS.start_periodic_count_report(spark, sf_small, location, trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{location}/output").count() > 0
