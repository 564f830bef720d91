"""Text expressions: the topic-model text of an article and its word tokens.

Tokens keep Vietnamese diacritics: text is split on runs of ASCII
whitespace (space, tab, LF, CR, FF, VT), every character that is not a
Unicode letter or combining mark is deleted, and emptied pieces are dropped.
Case and Unicode form are kept. Everything is one native projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between tokens: space, tab, LF, CR, FF and VT.
SEPARATORS = r"[ \t\n\r\f\x0B]+"
# Characters removed from tokens: anything but letters, combining marks and separators.
NOT_WORD_CHARACTER = r"[^\p{L}\p{M} \t\n\r\f\x0B]"


def tokens(text: Column) -> Column:
    """Word tokens of a text, in order; NULL text gives an empty array."""
    kept = F.regexp_replace(F.coalesce(text, F.lit("")), NOT_WORD_CHARACTER, "")
    return F.filter(F.split(kept, SEPARATORS), lambda piece: piece != F.lit(""))


def title_and_content(title: Column, content: Column) -> Column:
    """Title then content, separated so that no token spans the two."""
    return F.concat_ws(" ", title, content)


def article_text(title: Column, content: Column, category: Column | None) -> Column:
    """``title || ' ' || coalesce(content, '') || ' ' || category``.

    NULL content counts as empty; a NULL title or category makes the text NULL,
    as the model's concatenation does. Passing no category leaves the
    editorial category out of the text (``title || ' ' || content``).
    """
    if category is None:
        return F.concat(title, F.lit(" "), F.coalesce(content, F.lit("")))
    return F.concat(title, F.lit(" "), F.coalesce(content, F.lit("")), F.lit(" "), category)


def shrink(text: Column) -> Column:
    """Whitespace runs become one space and the ends are trimmed."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def canonical_name(name: Column) -> Column:
    """Source name with surrounding whitespace trimmed and lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
