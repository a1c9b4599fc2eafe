"""Several outputs written in one pass, and the size of written tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from eventide.session import new_output_dir
from eventide.sources.sinks import write_outputs


@pytest.fixture
def outputs(spark):
    return {"even": (F.col("n") % 2 == 0, {"n": F.col("n"), "half": F.col("n") / 2, "third": F.col("n") % 3}),
            "odd": (F.col("n") % 2 == 1, {"n": -F.col("n"), "name": F.col("name")}), "none": (F.lit(False), {"n": F.col("n")})}


def test_each_row_goes_to_its_output(spark, outputs):
    rows = spark.createDataFrame([(i, None if i == 3 else f"row {i}") for i in range(6)] + [(None, "in no output")], "n bigint, name string")
    written = write_outputs(rows, new_output_dir(spark, "test_outputs"), outputs)
    assert {name: df.columns for name, df in written.items()} == {"even": ["n", "half", "third"], "odd": ["n", "name"], "none": ["n"]}
    assert sorted(map(tuple, written["even"].collect())) == [(0, 0.0, 0), (2, 1.0, 2), (4, 2.0, 1)]
    assert sorted(map(tuple, written["odd"].collect())) == [(-5, "row 5"), (-3, None), (-1, "row 1")]
    assert written["none"].count() == 0


def test_no_rows_give_empty_outputs(spark, outputs):
    rows = spark.createDataFrame([], "n bigint, name string")
    written = write_outputs(rows, new_output_dir(spark, "test_outputs"), outputs, ["third"])
    assert [df.count() for df in written.values()] == [0, 0, 0]
