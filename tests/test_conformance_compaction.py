"""Declared columns against their topics' messages, and compaction of archives."""

import csv
import io
from collections import Counter

import pytest

from eventide.plans import compaction
from eventide.plans.declarations import conformance, declared_topic_conformance
from eventide.session import fresh_path
from tests.helpers import feed


def declaration(name, columns, **properties):
    pairs = [p for i, (c, t) in enumerate(columns) for p in ((f"schema.{i}.name", c), (f"schema.{i}.type", t))]
    return [(name, i, k, v) for i, (k, v) in enumerate(pairs + [(k.replace("__", "."), v) for k, v in properties.items()])]


def test_conformance_of_made_up_topics(spark):
    decls = declaration("a", [("s", "STRING"), ("n", "int"), ("at", "TIMESTAMP"), ("ok", "boolean")], format__type="csv", connector__topic="t")
    decls += [("a", 90, "schema.4.name", "proc"), ("a", 91, "schema.4.type", "TIMESTAMP"), ("a", 92, "schema.4.proctime", "true")]
    decls += declaration("b", [("x", "DOUBLE"), ("y", "BIGINT")], format__type="csv", connector__topic="t2") + [("b", 93, "format.field-delimiter", ";")]
    decls += declaration("empty", [("x", "INT")], format__type="csv", connector__topic="nobody")
    decls += declaration("unknown type", [("x", "VARCHAR2")], format__type="csv", connector__topic="t") + declaration("json", [("x", "INT")], format__type="json", connector__topic="t")
    d = spark.createDataFrame(decls, "decl_name string, prop_seq int, prop_key string, prop_value string")
    one = feed(spark, ['"a,b",1,2026-03-02 00:00:00,TRUE', ',x,2026-02-30 00:00:00,yes\r', 'a', '"",3000000000,,false,extra', "", "\r", None], topic="t")
    f = one.unionByName(one).unionByName(feed(spark, ["1.5;2", "NaN;2.0", "1,5"], topic="t2"))
    got = {(r.decl_name, r.col_index): (r.col_name, r.messages, r.missing, r.bad) for r in conformance(d, f).collect()}
    assert got == {("a", 0): ("s", 4, 2, 0), ("a", 1): ("n", 4, 1, 2), ("a", 2): ("at", 4, 2, 1), ("a", 3): ("ok", 4, 1, 1),
                   ("b", 0): ("x", 3, 0, 1), ("b", 1): ("y", 3, 1, 1), ("empty", 0): ("x", 0, 0, 0)}
    assert conformance(d.where("decl_name = 'json'"), f).count() == 0


def test_missing_fields_equal_a_plain_count(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    values = [r.value.removesuffix("\r") for r in spark.read.parquet(f"{root}/cell_feed.parquet").where("topic = 'cells' AND value IS NOT NULL")
              .dropDuplicates(["kpartition", "koffset"]).collect()]
    fields = [next(csv.reader(io.StringIO(v))) for v in values if v]
    rows = declared_topic_conformance(spark, root).where("decl_name = 'cells_src'").collect()
    assert [(r.messages, r.missing, r.bad) for r in sorted(rows, key=lambda r: r.col_index)] == [
        (len(fields), sum(len(f) <= i or f[i] == "" for f in fields), 0) for i in range(3)]


@pytest.fixture
def archive(spark):
    """Made-up lines in 20 small files: non-ASCII text, carriage returns, repeats and an empty line."""
    path = fresh_path(spark, "small_files")

    def add(hours, n):
        rows = [(f"2026-03-02--{h:02}", x) for h in hours for i in range(n) for x in (f"ü,{i}\r", "same", "")]
        spark.createDataFrame(rows, "bucket string, line string").repartition(20).write.mode("append").partitionBy("bucket").text(path)
        return Counter(rows)

    return path, add


def test_compaction_keeps_every_line(spark, archive, monkeypatch):
    path, add = archive
    lines = add([1, 2], 50)
    out = fresh_path(spark, "compacted")
    held = lambda: Counter((r.bucket, r.line) for r in compaction.read_compacted(spark, out).collect())
    runs = lambda: {r.bucket: r.run for r in compaction.current_hours(spark, out).collect()}
    compaction.compact_archive(spark, path, out)
    report = {r.bucket: (r.lines, r.bytes, r.files) for r in compaction.compaction_report(spark, out).collect()}
    size = sum(len(line.encode()) + 1 for (hour, line), n in lines.items() for _ in range(n) if hour.endswith("01"))
    assert held() == lines and report == {f"2026-03-02--0{h}": (150, size, 1) for h in (1, 2)}
    first = runs()
    compaction.compact_archive(spark, path, out)
    assert runs() == first
    # A run that stops before it is named leaves the hours as they were; the next one catches up.
    grown = lines + add([2, 3], 10)
    with monkeypatch.context() as stop:
        stop.setattr(compaction.F, "current_timestamp", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_archive(spark, path, out)
    assert held() == lines
    compaction.compact_archive(spark, path, out)
    assert held() == grown and runs()["2026-03-02--01"] == first["2026-03-02--01"]


def test_large_hours_get_several_files(spark, archive):
    path, add = archive
    lines = add([4], 200)
    out = fresh_path(spark, "compacted")
    compaction.compact_archive(spark, path, out, file_bytes=1000)
    report = compaction.compaction_report(spark, out).first()
    assert report.files == -(-report.bytes // 1000) > 2 and report.lines == sum(lines.values())
