"""linetally: Spark-native batch and streaming reports over text corpora and delimited records.

The library counts normalized words and unordered adjacent word pairs in a
corpus of text lines, totals poll-station and tax-return records by their keys,
and writes sorted tab-separated reports. Every step is a DataFrame
transformation built from Spark SQL expressions, so Catalyst prunes columns,
pushes filters into the scan and aggregates map-side before each shuffle.
"""

__version__ = "0.1.0"
