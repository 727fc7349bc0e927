"""Text handling shared by every job: splitting, decoding and trimming.

The splitting rule used throughout is the one of ``java.lang.String.split``
with a single-character separator:

* leading and inner empty pieces are kept, trailing empty pieces are dropped;
* ``''`` gives ``['']``, a string made only of separators gives ``[]``;
* NULL gives NULL.

Spark's own ``split`` keeps trailing empty pieces, so the trailing run of
separators is removed first and the two corner cases are handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of decoded agent bodies: every code point
# from U+0000 to U+0020 (controls, tab, CR, LF and space).
_CONTROL_RUN = r"[\x00-\x20]+"


# Characters that are regex syntax and must be escaped to split on them.
_REGEX_META = ".$|()[{^?*+\\"


def split_keep_leading(col: Column | str, sep: str) -> Column:
    """Split ``col`` on the single character ``sep``, dropping trailing empty
    pieces.  Returns ``ARRAY<STRING>``; see the module docstring for the rule.

    Built without conditional branches so that Spark evaluates the input and
    the trimmed string once per row (common subexpressions inside ``CASE``
    branches are not shared): trailing separators are trimmed, the rest is
    split on the literal character, and the single empty piece left by an
    input made only of separators is sliced away.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    c = F.col(col) if isinstance(col, str) else col
    pattern = "\\" + sep if sep in _REGEX_META else sep
    head = F.rtrim(c, F.lit(sep))
    pieces = F.split(head, pattern, -1)
    only_separators = (F.length(c) > 0).cast("int") * (F.length(head) == 0).cast("int")
    return F.slice(pieces, 1, F.size(pieces) - only_separators)


def word_tokens(col: Column | str) -> Column:
    """Tokens of a text line: split on the single space character.

    Case, punctuation, tabs and Unicode are kept, so ``''`` can be a token.
    """
    return split_keep_leading(col, " ")


def utf8_text(col: Column | str) -> Column:
    """Decode a BINARY column as UTF-8, each invalid sequence becoming U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def strip_controls(col: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends of a string.

    Inner characters and a leading byte-order mark (U+FEFF) are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^" + _CONTROL_RUN + "|" + _CONTROL_RUN + "\\z", "")
