"""The command line writes the four reports from plain text and CSV files."""

import glob
import os

import pytest

from linetally.__main__ import main

BOOK = "the cat\nThe dog,\n"
POLLS = "Code for district,Region,Station,Voters\n7,X,701,55\n7,X,702,5\n12,Y,1,10\n"
TAXES = "FIPS,STATE,zipcode,AGI_STUB,N1,MARS1\n1,AL,35004,1,1610.0000,2\n1,al,35005,1,10,2\n1,AL,35005,2,7,2\n"


@pytest.mark.parametrize(
    "report, text, part, want",
    [
        ("word-files", BOOK, "", ["1\tcat", "1\tdog", "2\tthe"]),
        ("pair-files", BOOK, "", ["1\t(dog,the)", "2\t(cat,the)"]),
        ("voter-files", POLLS, "/a", ["12\t10", "7\t60"]),
        ("tax-files", TAXES, "", ["(AL,1)\t1620.0", "(AL,2)\t7.0"]),
    ],
)
def test_reports_on_files(spark, scratch, report, text, part, want):
    with open(f"{scratch}/in.txt", "w") as f:
        f.write(text)
    assert main([report, f"{scratch}/out", f"{scratch}/in.txt"]) == 0
    found = [line for p in sorted(glob.glob(f"{scratch}/out{part}/part-*")) for line in open(p).read().splitlines()]
    assert sorted(found) == want


def test_bad_lines_of_files_are_set_aside(spark, scratch):
    bad = {"polls": ["7,X,703", "7,X,704,many"], "taxes": ["1,AL,35006,one,5,2", ""]}
    for name, text in (("polls", POLLS), ("taxes", TAXES)):
        os.mkdir(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/first.csv", "w", newline="") as f:
            f.write(text.replace("\n", "\r\n"))
        with open(f"{scratch}/{name}/second.csv", "w") as f:
            f.write("\n".join([text.split("\n")[1], *bad[name]]) + "\n")
    assert main(["voter-files-quarantine", f"{scratch}/votes", f"{scratch}/polls"]) == 0
    assert main(["tax-files-quarantine", f"{scratch}/tax", f"{scratch}/taxes"]) == 0

    def read(folder):
        return [line for p in sorted(glob.glob(f"{scratch}/{folder}/part-*")) for line in open(p).read().splitlines()]

    assert read("votes/a") == ["12\t10", "7\t115"]
    assert read("votes/b") == ["Mean\t62.5"] and len(glob.glob(f"{scratch}/votes/b/part-*")) == 1
    assert read("tax/report") == ["(AL,1)\t3230.0", "(AL,2)\t7.0"]
    for out, name in (("votes", "polls"), ("tax", "taxes")):
        aside = spark.read.parquet(f"{scratch}/{out}/quarantine").collect()
        assert sorted(r.line for r in aside) == sorted(bad[name])
        assert all(r.file_name.endswith(f"{name}/second.csv") for r in aside)
    with pytest.raises(FileExistsError):
        main(["tax-files-quarantine", f"{scratch}/tax", f"{scratch}/taxes"])


def test_unknown_report_is_refused(capsys):
    assert main(["nothing", "out", "in"]) == 2
    assert "word-files" in capsys.readouterr().err
