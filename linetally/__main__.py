"""Command line: run one report from input paths to an output folder.

    python -m linetally REPORT OUT IN [IN ...]

Inputs are Parquet tables of raw lines (``book_lines``, ``poll_lines`` or
``tax_lines`` layout); reports with ``-files`` in their name read plain text or CSV
files instead. Those with ``quarantine`` set malformed lines aside, with the name of
their file, and total the rest; the others stop at the first one. The output folder must not exist. The session needs
``spark.checkpoint.dir``, a folder shared by all executors.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from linetally.plans import reports
from linetally.plans.pairs import pair_report_from_files, pair_report_job, serial_pairs_job
from linetally.plans.words import word_report_job
from linetally.sources.text import read_as_table

JOBS = {
    "word": lambda s, i, o: word_report_job(s, i, o, "word"),
    "word-spec": lambda s, i, o: word_report_job(s, i, o, "spec"),
    "pair": lambda s, i, o: pair_report_job(s, i, o, "line"),
    "pair-spec": lambda s, i, o: pair_report_job(s, i, o, "spec"),
    "pair-linked": lambda s, i, o: pair_report_job(s, i, o, "linked"),
    "voter": lambda s, i, o: reports.voter_report_job(s, i, o, "mean"),
    "voter-median": lambda s, i, o: reports.voter_report_job(s, i, o, "median"),
    "voter-quarantine": reports.voter_report_quarantine_job,
    "voter-restartable": reports.voter_report_restartable_job,
    "tax": reports.tax_report_job,
    "tax-quarantine": reports.tax_report_quarantine_job,
    "word-files": lambda s, i, o: word_report_job(s, i, o, read=read_as_table),
    "pair-files": pair_report_from_files,
    "voter-files": lambda s, i, o: reports.voter_report_job(s, i, o, read=read_as_table),
    "tax-files": lambda s, i, o: reports.tax_report_job(s, i, o, read=read_as_table),
    "voter-files-quarantine": reports.voter_report_from_files,
    "tax-files-quarantine": reports.tax_report_from_files,
    "serial-pairs": serial_pairs_job,
}


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        print("reports: " + ", ".join(JOBS), file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"linetally-{argv[0]}").getOrCreate()
    JOBS[argv[0]](spark, argv[2:], argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
