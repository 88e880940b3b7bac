"""Text expressions: words, hashtags, sentences, blanks and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, digits or underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# A hashtag is '#' followed by such a run; the run is captured.
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
# A sentence ends after a maximal run of '!' and '?'.
SENTENCE_BREAK = r"(?<=[!?])(?![!?])"
# Text that is empty or only Unicode white space.
BLANK_PATTERN = r"(?U)^\s*$"
# Unicode white space at either end.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Filters are pushed below projections by substituting aliases, which would
    repeat an expensive expression once per reference; binding it as a lambda
    argument keeps it to one evaluation per row.
    """
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def words(text) -> Column:
    """Words of the lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(WORD_PATTERN), F.lit(0))


def hashtags(text) -> Column:
    """Hashtags written in the text, without '#', in order of occurrence."""
    return F.regexp_extract_all(col_of(text), F.lit(HASHTAG_PATTERN), F.lit(1))


def is_blank(text) -> Column:
    """True when the text is empty or only white space."""
    return col_of(text).rlike(BLANK_PATTERN)


def trim_space(text) -> Column:
    """Text without white space at its ends."""
    return F.regexp_replace(col_of(text), EDGE_SPACE, "")


def strip_periods(text) -> Column:
    """The text with every '.' removed, in links and numbers too."""
    return F.replace(col_of(text), F.lit("."), F.lit(""))


def sentences(text) -> Column:
    """Sentences of a text: cut after each run of '!'/'?', blank pieces dropped."""
    pieces = F.split(col_of(text), SENTENCE_BREAK, -1)
    return F.filter(pieces, lambda s: ~s.rlike(BLANK_PATTERN))


def code_points(text) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col_of(text))
