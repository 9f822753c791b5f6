"""Report files, text readers and restartable publishing."""

import os

import pytest
from pyspark.sql import functions as F
from linetally.plans.pairs import pair_report_from_files, pair_report_job
from linetally.plans.words import word_report_job
from linetally.sources.text import read_key_values, read_lines
from tests.helpers import book_lines


def _read_all(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def _parts(folder):
    return [n for n in os.listdir(folder) if n.startswith("part-")]


def test_word_report_single_file(spark, scratch):
    src = f"{scratch}/in"
    book_lines(spark, {1: "The cat, the CAT;\nthe king -- ed"}).write.parquet(src)
    ranked = word_report_job(spark, [src, src], f"{scratch}/out")
    assert len(_parts(f"{scratch}/out")) == 1
    assert _read_all(f"{scratch}/out") == ["6\tthe", "4\t", "4\tcat", "2\tk"]
    assert ranked.count() == 4


def test_pair_report_lines(spark, scratch):
    src = f"{scratch}/in"
    book_lines(spark, {1: "a cat a rat a bat"}).write.parquet(src)
    pair_report_job(spark, [src], f"{scratch}/out")
    assert _read_all(f"{scratch}/out") == ["2\t(a,cat)", "2\t(a,rat)", "1\t(a,bat)"]


def test_read_lines_and_pairs_from_files(spark, scratch):
    folder = f"{scratch}/texts"
    os.makedirs(folder)
    body = "".join(f"w{i % 7} w{i % 5} x\r\n" if i % 3 else f"w{i % 7}\r" for i in range(3000)) + "end\n"
    with open(f"{folder}/one.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write(body)
    with open(f"{folder}/two.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("a cat\n\na rat\n")
    expected = body.replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, folder)
        got = [x.line for x in lines.where(F.col("path").endswith("one.txt")).orderBy("line_no").collect()]
        small = {(x.word1, x.word2, x.n) for x in pair_report_from_files(spark, [folder], f"{scratch}/o1").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected
    assert lines.agg(F.max("line_no")).first()[0] == len(expected)
    large = {(x.word1, x.word2, x.n) for x in pair_report_from_files(spark, [folder], f"{scratch}/o2").collect()}
    assert small == large
    assert ("a", "rat", 1) in large


def test_key_values_round_trip(spark, scratch):
    from linetally.sinks.text import tab_line, write_lines

    df = spark.createDataFrame([(" 7", 5), ("07", 3000000000)], "district string, voters bigint")
    write_lines(df.select(tab_line("district", "voters").alias("line")), f"{scratch}/kv")
    with pytest.raises(Exception):
        write_lines(df.select(tab_line("district", "voters").alias("line")), f"{scratch}/kv")
    got = sorted(map(tuple, read_key_values(spark, f"{scratch}/kv").collect()))
    assert got == [("07", 3000000000), ("7", 5)]
