"""Writers: key-value lines, refusal of existing folders, versioned publishing."""

from __future__ import annotations

import os

import pytest

from quarry.sources import sinks


def test_key_value_round_trip_and_refusal(spark, scratch):
    df = spark.createDataFrame([("CLUBS", "7  8 "), ("HEARTS", "None of the cards are missing")],
                               "suit string, missing string")
    path = os.path.join(scratch, "kv")
    sinks.write_key_value(df, path, "suit", "missing", order_by="suit")
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ["CLUBS\t7  8 ", "HEARTS\tNone of the cards are missing"]
    with pytest.raises(Exception):
        sinks.write_key_value(df, path, "suit", "missing")


def test_published_tables_switch_together(spark, scratch):
    root = os.path.join(scratch, "pub")
    assert sinks.read_latest_table(spark, root) is None
    sinks.publish_table(spark.createDataFrame([(1,)], "v int"), root, "000001")
    sinks.publish_table(spark.createDataFrame([(2,)], "v int"), root, "000002")
    # A version written without its commit marker stays invisible.
    spark.createDataFrame([(3,)], "v int").write.parquet(os.path.join(root, "run=000003"))
    assert [r.v for r in sinks.read_latest_table(spark, root).collect()] == [2]
    lines = spark.createDataFrame([("a",)], "line string")
    sinks.publish_outputs(spark, {os.path.join(scratch, "x"): lines,
                                  os.path.join(scratch, "y"): lines}, scratch, "000010")
    assert sinks.latest_committed_run(spark, scratch, os.path.join(scratch, "y")) == "000010"
    assert [r.value for r in sinks.read_published(spark, os.path.join(scratch, "x"),
                                                  scratch).collect()] == ["a"]
