"""Streaming merge with a restart, CSV and JDBC round trips, approximate reports."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from flockstar.jobs import measures, relations
from flockstar.session import scratch_dir
from flockstar.sources.csv import read_csv_text, write_csv
from flockstar.sources.tables import read_source
from flockstar.sources.warehouse import Warehouse
from flockstar.streaming.revisions import read_current, start_revision_stream, worth_compacting
from tests.compare import duck, same_multiset, spark_rows


def test_revision_stream_resumes_after_a_stop(spark, small, tmp_path):
    revisions = read_source(spark, small, "person_revision")
    person = read_source(spark, small, "person")
    # Split the extracts into files that arrive out of time order, in two waves.
    parts = revisions.withColumn("__f", F.pmod(F.xxhash64("id", "extracted_at"), F.lit(4)))
    incoming = tmp_path / "incoming"
    for i in range(4):
        parts.where(F.col("__f") == i).drop("__f").coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
    incoming.mkdir()

    def arrive(i):
        src = tmp_path / f"part{i}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(src / name, incoming / f"{i}-{name}")

    warehouse = Warehouse(spark, scratch_dir(spark, f"test-stream-{uuid.uuid4().hex[:6]}"))
    checkpoint = str(tmp_path / "checkpoint")
    for i in (3, 1):
        arrive(i)
    start_revision_stream(spark, person, str(incoming), warehouse, checkpoint, compact_every=2).awaitTermination()
    for i in (0, 2):
        arrive(i)
    start_revision_stream(spark, person, str(incoming), warehouse, checkpoint, compact_every=2).awaitTermination()
    assert any(c.get("op") == "compact" for c in warehouse.commits("person_current"))
    got = read_current(warehouse)
    want = relations.person_current(spark, small)
    ok, why = same_multiset(spark_rows(got), spark_rows(want))
    assert ok, why
    # Rerunning with nothing new leaves the table as it is.
    version = warehouse.latest("person_current")["version"]
    start_revision_stream(spark, person, str(incoming), warehouse, checkpoint, compact_every=2).awaitTermination()
    assert warehouse.latest("person_current")["version"] == version


def test_person_current_keeps_latest_revision(spark, odd):
    current = relations.person_current(spark, odd)
    got = dict(current.select("id", F.unix_micros("extracted_at")).collect())
    con = duck(odd)
    latest = dict(con.execute("SELECT id, epoch_us(max(extracted_at)) FROM person_revision GROUP BY id").fetchall())
    people = {r[0] for r in con.execute("SELECT id FROM person").fetchall()}
    assert current.count() == len(got) == len(people | set(latest))
    for pid, micros in got.items():
        assert micros == latest.get(pid)


def _as_text(df):
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def test_csv_quoting_of_awkward_text(spark, tmp_path):
    # Made-up awkward values for the test: delimiters, quotes, line breaks, blanks, accents.
    rows = [("1", None), ("2", ""), ("3", 'say "hi"'), ("4", "a,b"), ("5", "line1\nline2"),
            ("6", "  padded  "), ("7", "Zoë Ñúñez"), ("8", "\\back\\slash")]
    df = spark.createDataFrame(rows, "id string, v string")
    path = str(tmp_path / "awkward")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith("id,v\n") or "id,v\n" in text
    assert '""' in text and '"say ""hi"""' in text and '"a,b"' in text
    back = sorted(tuple(r) for r in read_csv_text(spark, path, ["id", "v"]).collect())
    assert back == sorted(rows)


def test_followup_time_quantiles_meet_rank_bounds(spark, small):
    row = measures.followup_time_quantiles(spark, small).first()
    con = duck(small)
    durations = [r[0] for r in con.execute("""
        SELECT any_value((epoch_us(t.task_actual_enddate) - epoch_us(t.task_actual_startdate)) / 3.6e9)
        FROM task_assignee a JOIN task t ON a.task_id = t.id JOIN process p ON t.process_id = p.id
        WHERE t.task_status = 'Completed' AND t.task_actual_enddate IS NOT NULL
          AND t.task_actual_startdate IS NOT NULL
        GROUP BY t.id""").fetchall()]
    n = len(durations)
    for q, v in ((0.5, row.p50_followup_time), (0.9, row.p90_followup_time)):
        assert any(abs(v - d) < 1e-9 for d in durations)
        assert sum(d <= v + 1e-9 for d in durations) >= (q - 0.01) * n
        assert sum(d >= v - 1e-9 for d in durations) >= (1 - q - 0.01) * n


def test_followed_up_people_approx(spark, small):
    got = {r.process_type: r.people for r in measures.followed_up_people_approx(spark, small).collect()}
    exact = dict(duck(small).execute(
        "SELECT process_type, count(DISTINCT person_id) FROM process GROUP BY process_type").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_long_streams_are_compacted_less_and_less_often(spark):
    warehouse = Warehouse(spark, scratch_dir(spark, "test-compacting"))
    warehouse.overwrite("t", spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id")))
    compacted = []
    for batch in range(24):
        warehouse.append("t", spark.range(1).select(F.lit("new").alias("id")))
        if worth_compacting(warehouse, "t", batch, 2):
            compacted.append(batch)
            warehouse.overwrite("t", warehouse.read("t").coalesce(1))
    assert compacted == [1, 3, 7, 15]
