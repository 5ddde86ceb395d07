"""Text-file readers: files written from the tables read back to the same lines.

Line ends belong to the file, so a stored line's trailing carriage return is not read back.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import cycle

import pytest

from quarry.plans import jobs
from quarry.sources import files, raw_lines, sinks
from quarry.sources.tables import read_corpus, read_deck_lines, read_ontime_lines


def _write_files(rows, folder, name_of, crlf_names=()):
    by_file = defaultdict(list)
    for r in rows:
        by_file[name_of(r)].append((r["line_no"], r["line"]))
    for name, lines in by_file.items():
        path = os.path.join(folder, name.replace("/", "_"))
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)))
            fh.write("\n")
    return by_file


def test_flight_files_round_trip(spark, sf0001, scratch):
    table = read_ontime_lines(spark, sf0001).collect()
    folder = os.path.join(scratch, "deliveries")
    os.makedirs(folder)
    expected = _write_files(table, folder, lambda r: r["source_file"])
    got = defaultdict(list)
    for r in files.read_flight_files(spark, folder).collect():
        got[os.path.basename(r["source_file"])].append((r["line_no"], r["line"]))
    assert {k.replace("/", "_"): sorted((n, line.removesuffix("\r")) for n, line in v)
            for k, v in expected.items()} == \
        {k: sorted(v) for k, v in got.items()}


def test_parsing_files_equals_parsing_the_table(spark, sf0001, scratch):
    folder = os.path.join(scratch, "deliveries")
    os.makedirs(folder)
    _write_files(read_ontime_lines(spark, sf0001).collect(), folder, lambda r: r["source_file"])
    from_files = raw_lines.parse_flight_lines(files.read_flight_files(spark, folder))
    from_table = raw_lines.parse_flight_lines(read_ontime_lines(spark, sf0001))
    cols = [c for c in from_table.columns if c not in ("source_file", "loaded_at")]
    assert from_files.select(cols).exceptAll(from_table.select(cols)).count() == 0
    assert from_table.select(cols).exceptAll(from_files.select(cols)).count() == 0


def test_deck_files_feed_the_card_job(spark, sf0001, scratch):
    folder = os.path.join(scratch, "decks")
    os.makedirs(folder)
    _write_files(read_deck_lines(spark, sf0001).collect(), folder, lambda r: r["deck_file"])
    lines = files.read_deck_files(spark, folder)
    report = jobs.run_missing_cards_job(spark, lines, os.path.join(scratch, "out"),
                                        os.path.join(scratch, "q"))
    table_report = jobs.run_missing_cards_job(spark, read_deck_lines(spark, sf0001),
                                              os.path.join(scratch, "out2"),
                                              os.path.join(scratch, "q2"))
    assert report.count() == table_report.count()
    assert report.select("suit", "missing").exceptAll(
        table_report.select("suit", "missing")).count() == 0


def test_corpus_files_one_document_per_line(spark, sf0001, scratch):
    docs = [r["text"] for r in read_corpus(spark, sf0001).where("text IS NOT NULL").collect()]
    single_line = [t for t in docs if "\n" not in t and "\r" not in t]
    path = os.path.join(scratch, "corpus.txt")
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(single_line) + "\n")
    got = files.read_corpus_files(spark, path)
    assert sorted(r["text"] for r in got.collect()) == sorted(single_line)
    assert got.select("doc_id").distinct().count() == len(single_line)


@pytest.mark.parametrize("part_bytes", [401, 1500])
def test_line_numbers_do_not_depend_on_the_parts_read(spark, scratch, part_bytes):
    # Made-up lines of all lengths, with every kind of line end and empty lines.
    texts = {name: "".join(f"{'x' * (i * i % 23)}{i}" * (i % 5 > 0) + end
                           for i, end in zip(range(300), cycle(ends)))
             for name, ends in {"a": ["\n"], "b": ["\r\n"], "c": ["\n", "\r\n", "\r", "\n"]}.items()}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as file:
            file.write(text)
    with open(os.path.join(scratch, "empty"), "w"):
        pass
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        assert spark.read.text(scratch).select("_metadata.file_block_start").distinct().count() > 2
        rows = files.read_numbered_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(name, i, line) for name, text in texts.items()
                for i, line in enumerate(re.split("\r\n|\r|\n", text)[:-1], start=1)]
    assert sorted((os.path.basename(r.file), r.line_no, r.line) for r in rows) == expected


def test_files_named_by_their_folder(spark, scratch):
    lines = spark.createDataFrame([("feed/1.csv", i, f"line {i}") for i in range(1, 2000)]
                                  + [("a=b %", 1, "")], "source_file string, line_no int, line string")
    folder = os.path.join(scratch, "delivered")
    sinks.write_reports(lines, folder, ["source_file"], "line_no")
    got = files.read_flight_files(spark, folder, "source_file")
    assert sorted(got.drop("loaded_at").collect()) == sorted(lines.collect())
