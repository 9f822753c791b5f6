"""Word normalization and tokenizer patterns as Spark column expressions.

Three normalization modes exist:

* ``word``  - the word report's rule: strip endings once each, in a fixed
  order, case-sensitively; then, for a word starting with a leading mark,
  drop its last code point; then lower-case.
* ``pair``  - the pair report's rule: the same, without the second ``;`` step.
* ``spec``  - the written rule: lower-case first, strip the endings (also a
  single ``-``), then strip the whole run of leading marks.

The ordered ending steps collapse into one anchored pattern that lists the
endings in reverse, so one ``regexp_replace`` does all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens of the word report: space, tab, LF, CR, form feed.
TOKEN_SEPARATORS = " \t\n\r\f"
TOKEN_SPLIT = "[ \t\n\r\f]+"
# Separator of line tokens for pairs: runs of spaces only.
SPACE_RUN = " +"

# Endings stripped by the word report, in the order they are tried:
#   '  )  _  ;  !  ?  ,  :  ;  --  's  ly  ed  ing  ness
# The pattern below is that list in reverse, each ending optional, anchored at the end.
WORD_SUFFIX = r"(?:ness)?(?:ing)?(?:ed)?(?:ly)?(?:'s)?(?:--)?;?:?,?\??!?;?_?\)?'?\z"
# The pair report's list lacks the second ';':  '  )  _  ;  !  ?  ,  :  --  's  ly  ed  ing  ness
PAIR_SUFFIX = r"(?:ness)?(?:ing)?(?:ed)?(?:ly)?(?:'s)?(?:--)?:?,?\??!?;?_?\)?'?\z"
# The written rule adds a single '-' after '--':  ' ) _ ; ! ? , : ; -- - 's ly ed ing ness
SPEC_SUFFIX = r"(?:ness)?(?:ing)?(?:ed)?(?:ly)?(?:'s)?-?(?:--)?;?:?,?\??!?;?_?\)?'?\z"
# Leading marks: '  (  _  "
# Word and pair rule: a word starting with a leading mark loses its last code point.
COMPAT_LEAD = r"""(?s)^(?:(['("_].*).|['("_])\z"""
# Written rule: the whole run of leading marks goes.
SPEC_LEAD = r"""^['("_]+"""

SUFFIXES = {"word": WORD_SUFFIX, "pair": PAIR_SUFFIX, "spec": SPEC_SUFFIX}
MODES = tuple(SUFFIXES)


def normalize_word(col: Column | str, mode: str = "word") -> Column:
    """Normalize a token column into a word column under ``mode`` (word, pair or spec).

    The result may be the empty string; callers decide whether to keep it.
    """
    if mode not in SUFFIXES:
        raise ValueError(f"unknown normalization mode {mode!r}; expected one of {MODES}")
    c = F.col(col) if isinstance(col, str) else col
    if mode == "spec":
        lowered = F.lower(c)
        return F.regexp_replace(F.regexp_replace(lowered, SPEC_SUFFIX, ""), SPEC_LEAD, "")
    stripped = F.regexp_replace(c, SUFFIXES[mode], "")
    return F.lower(F.regexp_replace(stripped, COMPAT_LEAD, "$1"))


def whitespace_split(col: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters; empty when there are none.

    Trimming the separator set first means ``split`` yields no leading or
    trailing empty element; an all-separator line yields ``[""]``, removed here.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c, F.lit(TOKEN_SEPARATORS))
    parts = F.split(trimmed, TOKEN_SPLIT)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(parts)


def _without_final_cr(c: Column) -> Column:
    return F.when(F.endswith(c, F.lit("\r")), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def space_split(col: Column | str) -> Column:
    """Tokens of a line for pairs: split at runs of spaces after dropping one final CR.

    An empty line gives one empty token, a line of only spaces gives none,
    trailing spaces give none, and an indent of spaces gives an empty first token.
    """
    line = _without_final_cr(F.col(col) if isinstance(col, str) else col)
    body = F.rtrim(line)
    # Splitting at a single character needs no regular expression and takes half the time.
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .when(F.contains(body, F.lit("  ")), F.split(body, SPACE_RUN))
        .otherwise(F.split(body, " "))
    )


def space_split_ends(col: Column | str) -> list[Column]:
    """``first, last``: the first and last token that :func:`space_split` gives, null without tokens."""
    line = _without_final_cr(F.col(col) if isinstance(col, str) else col)
    body = F.rtrim(line)
    some = (line == "") | (body != "")
    return [
        F.when(some, F.substring_index(body, " ", 1)).alias("first"),
        F.when(some, F.substring_index(body, " ", -1)).alias("last"),
    ]
