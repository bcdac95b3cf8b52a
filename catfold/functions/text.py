"""Text expressions: caption cleaning, blank tests, handle normalisation, model input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.isspace() accepts, as a Java regex class body. Java's own
# \s misses most of them, so the set is spelled out. U+200B (zero-width space) is not in it.
WHITESPACE = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A keycap emoji: digit, '#' or '*', an optional variation selector, then the combining keycap.
KEYCAP = r"[0-9#*]\x{FE0F}?\x{20E3}"

# Characters a cleaned text may keep besides whitespace: Hangul syllables, ASCII letters, digits.
KEPT = r"\x{AC00}-\x{D7A3}A-Za-z0-9"

# Profile URL prefix that members sometimes type instead of their handle.
PROFILE_URL_PREFIX = "https://www.instagram.com/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Model-ready text: NULL gives ''; keycaps, then every character that is not a Hangul
    syllable, ASCII letter, digit or whitespace are deleted; then lower case, whitespace runs
    become one space, and the ends are trimmed. Deleted characters leave no space behind."""
    x = F.coalesce(_col(c), F.lit(""))
    # One left-to-right pass deletes keycaps and disallowed characters; it removes exactly
    # what deleting keycaps first and disallowed characters second would.
    # The look ahead passes over most characters that stay after a few comparisons.
    x = F.regexp_replace(x, f"{KEYCAP}|(?![{KEPT} ])[^{WHITESPACE}]", "")
    x = F.lower(x)
    x = F.regexp_replace(x, f"[{WHITESPACE}]+", " ")
    return F.trim(x)


def has_clean_text(c: Column | str) -> Column:
    """Exactly ``clean_text(c) != ''``, tested with one regex search instead of three
    replacements: the text holds a Hangul syllable or ASCII letter, or a digit that does
    not start a keycap. NULL gives false.

    Filters use this on the raw column, so rows are dropped before any cleaning and the
    cleaning itself runs once per kept row.
    """
    return F.coalesce(_col(c).rlike(r"[\x{AC00}-\x{D7A3}A-Za-z]|[0-9](?!\x{FE0F}?\x{20E3})"),
                      F.lit(False))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (the same set as Python's str.strip())."""
    return F.regexp_replace(_col(c), f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty or only Unicode whitespace; never NULL."""
    x = _col(c)
    return x.isNull() | x.rlike(f"^[{WHITESPACE}]*$")


def normalize_handle(c: Column | str) -> Column:
    """Strip the literal profile URL prefix, then every '/'. Nothing else changes."""
    x = F.replace(_col(c), F.lit(PROFILE_URL_PREFIX), F.lit(""))
    return F.replace(x, F.lit("/"), F.lit(""))


def model_input(name: Column | str, bio: Column | str, caption: Column | str,
                sep: str = " [SEP] ") -> Column:
    """'name [SEP] bio [SEP] caption'; a NULL part counts as '' and keeps its slot."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (name, bio, caption)]
    return F.concat_ws(sep, *parts)
