"""Token tables built from a table of text lines.

Two tokenizers exist. The word tokenizer splits at runs of ASCII whitespace
(space, tab, LF, CR, form feed) and never yields an empty token. The line
tokenizer of the pair report splits at runs of spaces only and keeps the empty
tokens that break pair chains. Both are ``posexplode`` over a split array, so
they run inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import normalize_word, space_split, whitespace_split

LINE_KEYS = ("line_id", "doc_id", "line_no")


def whitespace_tokens(
    lines: DataFrame, keys: Sequence[str] = LINE_KEYS, line_col: str = "line"
) -> DataFrame:
    """One row per whitespace token: ``keys``, ``pos`` (0-based in the line), ``token``."""
    return lines.select(*keys, F.posexplode(whitespace_split(line_col)).alias("pos", "token"))


def line_tokens(
    lines: DataFrame, keys: Sequence[str] = LINE_KEYS, line_col: str = "line"
) -> DataFrame:
    """One row per space-separated token of each line, empty tokens included."""
    return lines.select(*keys, F.posexplode(space_split(line_col)).alias("pos", "token"))


def with_words(
    tokens: DataFrame, mode: str = "word", token_col: str = "token", word_col: str = "word"
) -> DataFrame:
    """Add the normalized word of each token; under ``spec`` empty words are dropped."""
    out = tokens.withColumn(word_col, normalize_word(token_col, mode))
    if mode == "spec":
        out = out.where(F.col(word_col) != "")
    return out
