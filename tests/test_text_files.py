"""Text files with line numbers, in blocks, once and as a stream."""

import re

import pytest
from pyspark.sql import functions as F

from eventide.sources import text_files
from eventide.sources.ingest import web_log_rows
from eventide.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture
def folder(spark, tmp_path):
    """Real log lines in three files with different line ends, one of them without lines, besides invented odd ones."""
    lines = [r.value for r in read_table(spark, f"{data_root()}/sf0.001", "web_log_lines").orderBy("line_id").collect()]
    texts = {"a.log": "\n".join(lines[:600]) + "\n", "b.log": "\r\n".join(["", "short line", *lines[600:], ""]), "c.log": ""}
    for name, text in texts.items():
        (tmp_path / "logs").mkdir(exist_ok=True)
        (tmp_path / "logs" / name).write_bytes(text.encode())
    return str(tmp_path / "logs"), {name: re.sub("(\r\n|\r|\n)$", "", t) for name, t in texts.items()}


def expected_lines(texts):
    return {(name, n, line) for name, text in texts.items() if text for n, line in enumerate(re.split("\r\n|\r|\n", text), 1)}


def test_lines_are_numbered_across_blocks(spark, folder):
    """Blocks of 4 KB, so each file is read by many tasks."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = text_files.read_lines(spark, folder[0])
        assert {tuple(r) for r in lines.collect()} == expected_lines(folder[1])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_files_read_once_and_as_a_stream_give_equal_rows(spark, folder):
    path, texts = folder
    valid, bad = text_files.ingest_log_files(spark, path)
    stream, stream_bad = text_files.stream_log_files(spark, path, files_at_once=1)
    assert valid.columns == ["file", "line_no", "ip", "user_id", "ts", "method", "url"]
    assert set(valid.collect()) == set(stream.select(valid.columns).collect())
    assert set(bad.collect()) == set(stream_bad.collect()) and bad.count() >= 2
    assert {(r.file, r.line_no) for r in valid.collect()} | {(r.file, r.line_no) for r in bad.collect()} == {e[:2] for e in expected_lines(texts)}
    table = spark.createDataFrame([(i, e[2]) for i, e in enumerate(expected_lines(texts))], "line_id long, value string")
    columns = ["ip", "user_id", "ts", "method", "url"]
    assert valid.select(columns).exceptAll(web_log_rows(table)[0].select(columns)).isEmpty()


def test_own_parser(spark, folder):
    def first_letter(lines):
        return lines.withColumn("letter", F.substring("value", 1, 1)).withColumn("reason", F.when(F.length("value") == 0, "empty"))

    valid, bad = text_files.ingest_log_files(spark, folder[0], first_letter)
    assert valid.columns == ["file", "line_no", "letter"] and {r.reason for r in bad.collect()} == {"empty"}
