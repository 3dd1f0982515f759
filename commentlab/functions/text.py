"""Text cleaning and tokenising as Spark column expressions.

Everything here runs in the JVM (regular expressions, ``lower``, array
functions) except Unicode normalisation, which Spark lacks and which runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A web address: a scheme of letters, '://', then everything up to ASCII white
# space.  The class A-z deliberately also spans the six characters [ \ ] ^ _ `.
URL_PATTERN = r"[a-zA-z]+://[^ \t\n\r\f\x0B]*"

# Four dot-joined groups of one to three ASCII digits, with no boundary or
# range check, so '1234.5.6.7890' loses '234.5.6.789'.
IPV4_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"

# A word token: a run of characters other than tab, newline, space and ASCII
# punctuation, the apostrophe excepted.
WORD_TOKEN_PATTERN = r"[^\t\n\x20-\x26\x28-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"

# Stop words removed before the word n-grams: short English function words.
SHORT_STOP_WORDS = (
    "to", "in", "it", "is", "on", "so", "he", "be", "me", "we", "no", "do", "go", "my", "up",
)

# Words for the linear models' word n-grams: ASCII word characters only.
ASCII_WORD_PATTERN = r"[A-Za-z0-9_]+"

# Words for the SVM: runs of two or more Unicode letters, digits or underscores.
UNICODE_WORD2_PATTERN = r"[\p{L}\p{N}_]{2,}"

# The characters Python's str.split() and its Unicode \s treat as white space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# Penn Treebank word tokenizer rules, applied in this order; replacements use
# Java group syntax.  Starting quotes, punctuation, brackets, dashes, then
# (after padding the text with spaces) ending quotes and contractions.
TREEBANK_RULES_BEFORE_PADDING = [
    (r'^"', "``"),
    (r"(``)", " $1 "),
    (r"([ (\[{<])(\"|'{2})", "$1 `` "),
    (r"([:,])([^\d])", " $1 $2"),
    (r"([:,])$", " $1 "),
    (r"\.\.\.", " ... "),
    (r"[;@#$%&]", " $0 "),
    (r"([^.])(\.)([\])}>\"']*)\s*$", "$1 $2$3 "),
    (r"[?!]", " $0 "),
    (r"([^'])' ", "$1 ' "),
    (r"[\]\[(){}<>]", " $0 "),
    (r"--", " -- "),
]
TREEBANK_RULES_AFTER_PADDING = [
    (r'"', " '' "),
    (r"(\S)('')", "$1 $2 "),
    (r"([^' ])('[sS]|'[mM]|'[dD]|') ", "$1 $2 "),
    (r"([^' ])('ll|'LL|'re|'RE|'ve|'VE|n't|N'T) ", "$1 $2 "),
    (r"(?i)\b(can)(not)\b", " $1 $2 "),
    (r"(?i)\b(d)('ye)\b", " $1 $2 "),
    (r"(?i)\b(gim)(me)\b", " $1 $2 "),
    (r"(?i)\b(gon)(na)\b", " $1 $2 "),
    (r"(?i)\b(got)(ta)\b", " $1 $2 "),
    (r"(?i)\b(lem)(me)\b", " $1 $2 "),
    (r"(?i)\b(more)('n)\b", " $1 $2 "),
    (r"(?i)\b(wan)(na)\s", " $1 $2 "),
    (r"(?i) ('t)(is)\b", " $1 $2 "),
    (r"(?i) ('t)(was)\b", " $1 $2 "),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(c: str | Column, value: str = "") -> Column:
    """Null text becomes ``value``; everything else is left as it is."""
    return F.coalesce(_col(c), F.lit(value))


def strip_urls(c: str | Column) -> Column:
    """Delete every leftmost, non-overlapping web address match."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_ipv4(c: str | Column) -> Column:
    """Delete every leftmost, non-overlapping IPv4-like run."""
    return F.regexp_replace(_col(c), IPV4_PATTERN, "")


def normalize_word_profile(c: str | Column) -> Column:
    """The neural trainers' recipe: web addresses, then IPv4-like runs, deleted."""
    return strip_ipv4(strip_urls(c))


def _fold_ascii(s: str) -> str:
    if s.isascii():
        return s
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


def _fold_unicode(s: str) -> str:
    if s.isascii():
        return s
    decomposed = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


def fold_text(s: str | None, mode: str) -> str | None:
    """Plain-Python NFKD folding of one string (``ascii`` or ``unicode``)."""
    if s is None:
        return None
    return _fold_ascii(s) if mode == "ascii" else _fold_unicode(s)


@F.pandas_udf(T.StringType())
def _fold_ascii_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else _fold_ascii(x))


@F.pandas_udf(T.StringType())
def _fold_unicode_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else _fold_unicode(x))


def fold_accents(c: str | Column, mode: str = "ascii") -> Column:
    """NFKD, then drop every non-ASCII code point (``ascii``) or every combining
    mark of category Mn (``unicode``)."""
    if mode == "ascii":
        return _fold_ascii_udf(_col(c))
    if mode == "unicode":
        return _fold_unicode_udf(_col(c))
    raise ValueError(f"unknown fold mode {mode!r}")


def squeeze_whitespace(c: str | Column) -> Column:
    """Trim and join white-space separated pieces with single spaces."""
    trimmed = F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.regexp_replace(trimmed, f"{WHITESPACE_CLASS}+", " ")


def treebank_tokens(c: str | Column) -> Column:
    """Penn Treebank style tokens, lower-cased and joined by single spaces."""
    out = _col(c)
    for pattern, repl in TREEBANK_RULES_BEFORE_PADDING:
        out = F.regexp_replace(out, pattern, repl)
    out = F.concat(F.lit(" "), out, F.lit(" "))
    for pattern, repl in TREEBANK_RULES_AFTER_PADDING:
        out = F.regexp_replace(out, pattern, repl)
    return squeeze_whitespace(F.lower(out))


def normalize_text(c: str | Column, profile: str) -> Column:
    """One of the cleaning recipes: ``word``, ``char``, ``linear``, ``spell`` or ``none``."""
    c = _col(c)
    if profile == "word":
        return normalize_word_profile(c)
    if profile == "char":
        return treebank_tokens(fold_accents(normalize_word_profile(c), "ascii"))
    if profile == "linear":
        return treebank_tokens(normalize_word_profile(c))
    if profile == "spell":
        return treebank_tokens(fold_accents(c, "ascii"))
    if profile == "none":
        return c
    raise ValueError(f"unknown cleaning profile {profile!r}")


def word_tokens(c: str | Column) -> Column:
    """Unicode lower-case, then maximal runs of non-separator characters."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_TOKEN_PATTERN), 0)


def char_tokens(c: str | Column) -> Column:
    """One string per Unicode code point, white space included."""
    return F.array_remove(F.split(_col(c), ""), "")


def remove_stop_words(tokens: str | Column, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word; order and repeats of the rest are kept."""
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(*words))


def adjacent_pairs(tokens: str | Column, sep: str = " ") -> Column:
    """Each pair of neighbouring tokens joined by ``sep``, in order.

    Zips the list without its last token against the list without its first,
    so the token list is read a fixed number of times, not once per pair.
    """
    t = _col(tokens)
    n = F.size(t)
    pairs = F.zip_with(
        F.slice(t, F.lit(1), n - 1), F.slice(t, F.lit(2), n - 1), lambda a, b: F.concat(a, F.lit(sep), b)
    )
    return F.when(n > 1, pairs).otherwise(F.array().cast("array<string>"))


def word_list(c: str | Column, stop_words: Iterable[str] = (), pattern: str = ASCII_WORD_PATTERN) -> Column:
    """Words matching ``pattern``, in order, without stop words."""
    return remove_stop_words(F.regexp_extract_all(_col(c), F.lit(pattern), 0), stop_words)


def unigrams_and_bigrams(words: str | Column) -> Column:
    """The words followed by their bigrams.  ``words`` should be a projected
    column: it is read more than once."""
    return F.concat(_col(words), adjacent_pairs(words))


def word_ngrams(
    c: str | Column,
    stop_words: Iterable[str] = (),
    pattern: str = ASCII_WORD_PATTERN,
) -> Column:
    """Words matching ``pattern`` minus stop words, followed by their bigrams.

    For long texts prefer projecting :func:`word_list` first and applying
    :func:`unigrams_and_bigrams` to that column.
    """
    return unigrams_and_bigrams(word_list(c, stop_words, pattern))


def collapse_whitespace_runs(c: str | Column) -> Column:
    """Every run of two or more white-space characters becomes one space."""
    return F.regexp_replace(_col(c), f"{WHITESPACE_CLASS}{{2,}}", " ")


def char_ngrams(c: str | Column, lo: int = 2, hi: int = 6) -> Column:
    """All runs of n consecutive code points for n = lo..hi, grouped by n."""
    text = _col(c)
    patterns = F.array(*[F.lit(f"(?s)(?=(.{{{n}}})).") for n in range(lo, hi + 1)])
    return F.flatten(F.transform(patterns, lambda pattern: F.regexp_extract_all(text, pattern, F.lit(1))))


def pad_sequence(ids: str | Column, length: int) -> Column:
    """Keep the last ``length`` ids and pad on the left with 0 to exactly ``length``."""
    padded = F.concat(F.array_repeat(F.lit(0), length), _col(ids))
    return F.slice(padded, -length, length)
