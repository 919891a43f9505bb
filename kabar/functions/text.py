"""Text column expressions.

Every function maps Columns to a Column and compiles to Spark's built-in
string, regex and higher-order array functions, so it runs inside the JVM.
The one exception is :func:`nfkd_strip_marks`, an Arrow-batched pandas UDF
around the standard library's Unicode decomposition, which Spark lacks.

Regex notes: Spark uses ``java.util.regex``.  Patterns that must treat every
Unicode space as ``\\s`` carry the ``(?U)`` flag; ``\\A`` and ``\\z`` anchor at
the very start and end of the string.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Ingest cleaning of live posts
# --------------------------------------------------------------------------

NON_ASCII = r"[^\x00-\x7F]"


def strip_non_ascii(c: ColumnOrName) -> Column:
    """Delete every character above U+007F (emoji, accented letters, ...).

    A null or empty input gives null; a non-empty input made only of such
    characters gives ''.  Java regexes work on code points, so an emoji stored
    as a surrogate pair is deleted whole.
    """
    c = _col(c)
    return F.regexp_replace(F.nullif(c, F.lit("")), NON_ASCII, "")


# One pass, alternatives tried in this order at each position: a mention, any
# single character that is not an ASCII letter, digit, space or tab, a link.
CLEAN_POST_PATTERN = r"@[A-Za-z0-9]+|[^0-9A-Za-z \t]|\w+://\S+"


def clean_post(c: ColumnOrName, whole_word_rt: bool = False) -> Column:
    """Ingest cleaning: drop 'RT', mentions, links and punctuation; collapse spaces.

    'RT' is deleted wherever it occurs, also inside words ('PARTAI' gives
    'PAAI'), unless ``whole_word_rt`` is set.  Case and digits are kept.
    """
    c = _col(c)
    no_rt = F.regexp_replace(c, r"\bRT\b", "") if whole_word_rt else F.replace(c, F.lit("RT"), F.lit(""))
    spaced = F.regexp_replace(no_rt, CLEAN_POST_PATTERN, " ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


def remove_words(c: ColumnOrName, words: Sequence[str]) -> Column:
    """Split on single spaces, drop words equal to a listed word, rejoin with spaces.

    Case-sensitive; order is kept; null stays null; only stop words gives ''.
    """
    c = _col(c)
    words = sorted(set(words))
    if not words:
        return c
    return F.array_join(F.filter(F.split(c, " "), lambda w: ~w.isin(words)), " ")


# --------------------------------------------------------------------------
# Unicode folding
# --------------------------------------------------------------------------


def _nfkd_strip_udf():
    """Build the folding UDF from nested functions, so Spark ships it by value:
    executors need only pandas and the standard library, not this package."""

    def strip_one(text: str | None) -> str | None:
        if text is None or text.isascii():
            return text
        decomposed = unicodedata.normalize("NFKD", text)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    def strip(s: pd.Series) -> pd.Series:
        return s.map(strip_one, na_action="ignore")

    return F.pandas_udf(strip, T.StringType())


# Compatibility-decompose (NFKD) and drop combining marks: 'é' -> 'e'.
nfkd_strip_marks = _nfkd_strip_udf()


# Letters that have no decomposition but a conventional ASCII spelling, and
# typographic punctuation with an ASCII equivalent.
ASCII_SPELLINGS = {
    "ß": "ss",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O",
    "đ": "d", "Đ": "D",
    "ł": "l", "Ł": "L",
    "þ": "th",
    "‘": "'", "’": "'",
    "“": '"', "”": '"',
    "–": "-", "—": "-",
    "…": "...",
}


def fold_to_ascii(c: ColumnOrName, spellings: dict[str, str] | None = None) -> Column:
    """Transliterate to ASCII: fold accents, spell out a few letters, drop the rest.

    NFKD plus removal of combining marks, then ``spellings`` (default
    :data:`ASCII_SPELLINGS`), then every remaining non-ASCII character is
    deleted.  ASCII characters, spacing and case are kept; null stays null.
    """
    out = nfkd_strip_marks(_col(c))
    for src, dst in (spellings or ASCII_SPELLINGS).items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.regexp_replace(out, NON_ASCII, "")


# --------------------------------------------------------------------------
# Training normaliser
# --------------------------------------------------------------------------

# Emoticon rewrites, applied one after the other (positive ones first).
EMOTICON_RULES = [
    (r"(?U):\s?\)|:-\)|\(\s?:|\(-:|:'\)", " EMO_POS "),
    (r"(?U):\s?D|:\s?p|:-D|x-?D|X-?D", " EMO_POS "),
    (r"<3|:\*", " EMO_POS "),
    (r";-?\)|;-?D|\(-?;", " EMO_POS "),
    (r"(?U):\s?\(|:-\(|\)\s?:|\)-:", " EMO_NEG "),
    (r":,\(|:'\(|:\"\(", " EMO_NEG "),
]

URL_RULE = (r"(?U)www\.\S+|https?://\S+", "URL")
MENTION_RULE = (r"(?U)@\S+", "")
HASHTAG_RULE = (r"(?U)#(\S+)", "$1")
OUTER_QUOTES_RULE = (r"\A['\"]+|['\"]+\z", "")
LETTERS_RULE = (r"[^a-zA-Z]", " ")
REPEATS_RULE = (r"(?i)(.)\1+", "$1$1")

# The training normaliser: every rewrite in order, before stop-word removal.
NORMALIZER_RULES = [*EMOTICON_RULES, URL_RULE, MENTION_RULE, HASHTAG_RULE,
                    OUTER_QUOTES_RULE, LETTERS_RULE, REPEATS_RULE]


def _rewrite(c: ColumnOrName, rules: Sequence[tuple[str, str]]) -> Column:
    out = _col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def tag_emoticons(c: ColumnOrName, rules: Sequence[tuple[str, str]] = EMOTICON_RULES) -> Column:
    """Rewrite emoticons to ' EMO_POS ' or ' EMO_NEG ', rule by rule in order."""
    return _rewrite(c, rules)


def mask_urls(c: ColumnOrName) -> Column:
    """Links starting with 'www.' or 'http(s)://' become the word 'URL'."""
    return _rewrite(c, [URL_RULE])


def drop_mentions(c: ColumnOrName) -> Column:
    """Delete '@' and everything up to the next whitespace."""
    return _rewrite(c, [MENTION_RULE])


def unwrap_hashtags(c: ColumnOrName) -> Column:
    """'#tag' becomes 'tag'."""
    return _rewrite(c, [HASHTAG_RULE])


def letters_only(c: ColumnOrName) -> Column:
    """Strip outer quote characters, then turn every non-ASCII-letter into a space."""
    return _rewrite(c, [OUTER_QUOTES_RULE, LETTERS_RULE])


def squeeze_repeats(c: ColumnOrName) -> Column:
    """A run of one character (ignoring case) becomes two copies of its first."""
    return _rewrite(c, [REPEATS_RULE])


def normalize_training_text(c: ColumnOrName, stop_words: Sequence[str] = ()) -> Column:
    """The training normaliser: emoticons, links, mentions, hashtags, letters, repeats, stop words."""
    return remove_words(_rewrite(c, NORMALIZER_RULES), stop_words)


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_training_sql(col_name: str, stop_words: Sequence[str] = ()) -> str:
    """The same normaliser as a Spark SQL expression, for a ``SQLTransformer`` stage."""
    expr = f"`{col_name}`"
    for pattern, replacement in NORMALIZER_RULES:
        expr = f"regexp_replace({expr}, {_sql_literal(pattern)}, {_sql_literal(replacement)})"
    words = sorted(set(stop_words))
    if not words:
        return expr
    in_list = ", ".join(_sql_literal(w) for w in words)
    return f"array_join(filter(split({expr}, ' '), w -> NOT w IN ({in_list})), ' ')"


# --------------------------------------------------------------------------
# Paper text and tokens
# --------------------------------------------------------------------------


def strip_punct_lower(c: ColumnOrName) -> Column:
    """Delete ',', '.', '!' and '?' and lower-case."""
    return F.lower(F.translate(_col(c), ",.!?", ""))


def tokenize(c: ColumnOrName, min_len: int = 2, max_len: int = 15) -> Column:
    """Lower-case, accent-free word tokens.

    NFKD with combining marks dropped, lower-cased, then maximal runs of
    Unicode letters and '_'; tokens of ``min_len`` to ``max_len`` characters
    that do not start with '_' are kept, in order.  Null gives an empty array.
    """
    folded = F.lower(nfkd_strip_marks(_col(c)))
    runs = F.regexp_extract_all(folded, F.lit(r"[\p{L}_]+"), 0)
    kept = F.filter(
        runs,
        lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len) & ~t.startswith("_"),
    )
    return F.coalesce(kept, F.array().cast(T.ArrayType(T.StringType())))


def drop_tokens(c: ColumnOrName, words: Iterable[str]) -> Column:
    """Drop array elements equal to a listed word; order and other repeats kept."""
    words = sorted(set(words))
    c = _col(c)
    if not words:
        return c
    return F.filter(c, lambda t: ~t.isin(words))


def split_words(c: ColumnOrName) -> Column:
    """Words of a text split on single spaces, empty words dropped (an array)."""
    return F.filter(F.split(_col(c), " "), lambda w: w != "")


def text_words(c: ColumnOrName) -> Column:
    """Lower-cased words split at every character that is not a Unicode letter or digit."""
    return F.filter(F.split(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
