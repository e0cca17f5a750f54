"""Tokenizers as column expressions (Java regular expressions, run in the JVM)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space as Python's str.split() sees it: Unicode white space plus the ASCII
# information separators.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# Characters the vocabulary tokenizer turns into spaces.
VOCAB_FILTER_CHARS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n"


def letter_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters (category L), lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), lambda t: F.lower(t))


def whitespace_tokens(text: Column) -> Column:
    """Pieces between runs of white space, with case and punctuation kept."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda t: t != "")


def vocabulary_tokens(text: Column) -> Column:
    """Lower-cased text with punctuation, tab and newline turned into spaces, split on spaces."""
    cleaned = F.translate(F.lower(text), VOCAB_FILTER_CHARS, " " * len(VOCAB_FILTER_CHARS))
    return F.filter(F.split(cleaned, " "), lambda t: t != "")


def snippet(text: Column, n: int = 100) -> Column:
    """The first ``n`` characters, followed by '...' when the text is longer."""
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit("..."))).otherwise(text)
