"""Film title normalisation.

Titles in the sales feed carry presentation suffixes in full-width or ASCII
brackets and stray spaces. Cleaning deletes, in one left-to-right pass, every
full-width (...) group, every ASCII (...) group (each from its opening bracket
to the nearest closing bracket of the same kind) and every white-space
character, so that format and spacing variants of one film merge.

Java regex notes: ``(?U)`` makes ``\\s`` the Unicode White_Space class (it then
covers U+3000, U+00A0, U+2000-U+200A, ...); the separators U+001C-U+001F count
as white space in the feed's original tooling, so they are listed explicitly.
``(?d)`` makes ``.`` stop only at ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"(?U)[\s\x{1c}-\x{1f}]+"
TITLE_NOISE = r"(?Ud)（.*?）|\(.*?\)|[\s\x{1c}-\x{1f}]+"
FIRST_FORMAT_GROUP = r"(?Ud)（(.*?)）|\((.*?)\)"


def clean_title(title: Column | str) -> Column:
    """Cleaned title: bracket groups and all white space removed; case kept."""
    return F.regexp_replace(_col(title), TITLE_NOISE, "")


def strip_white_space(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), WHITE_SPACE, "")


def format_tag(title: Column | str) -> Column:
    """Text inside the first complete bracket group of a raw title, white space
    removed; '' when the title has no complete group (e.g. 'IMAX', '3D')."""
    c = _col(title)
    inner = F.concat(
        F.regexp_extract(c, FIRST_FORMAT_GROUP, 1),
        F.regexp_extract(c, FIRST_FORMAT_GROUP, 2),
    )
    return strip_white_space(inner)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
