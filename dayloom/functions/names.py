"""Splitting comma-separated company lists without breaking legal suffixes.

``"dev a, dev b, llc, dev c, co., ltd."`` names three companies, not six:
a part that is only a legal suffix belongs to the company before it.

Every comma is a possible cut.  The part after it is looked up among the legal
suffixes, which have an order of precedence.  A suffix joins the part before
it, unless the suffix that follows comes earlier in that order and has already
been joined to it: ``a, llc, inc.`` is one company, while ``a, inc., llc`` gives
``a`` and ``inc., llc``.  Matching is case-sensitive: the lists are expected
lowercased.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode white space plus
# the four ASCII separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"

# Legal suffixes in their order of precedence; "co." followed by "ltd" comes
# before all of them.  Each may end in one optional dot, except "co.".
SUFFIXES = [r"llc\.?", r"inc\.?", r"ltd\.?", r"l\.l\.c\.?", r"co\.", r"corp\.?"]


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _is(part: Column, suffix: str) -> Column:
    return part.rlike(f"(?U)^{WS}*{suffix}{WS}*$")


def _precedence(parts: Column) -> Column:
    """For each part its suffix's place in the order, or null; the first part
    has no company before it and so none."""

    def place(part: Column, at: Column) -> Column:
        found = F.when(_is(part, r"co\.") & _is(F.get(parts, at + 1), r"ltd\.?"), 0)
        for k, suffix in enumerate(SUFFIXES, start=1):
            found = found.when(_is(part, suffix), k)
        return F.when(at > 0, found)

    return F.transform(parts, place)


def _joins(places: Column, at: Column, deeper: int = len(SUFFIXES)) -> Column:
    """Whether the part at ``at`` joins the one before it.  Only a run of ever
    earlier suffixes matters, which is no longer than their list."""
    own, following = F.get(places, at), F.get(places, at + 1)
    taken = (following < own) & _joins(places, at + 1, deeper - 1) if deeper else F.lit(False)
    return own.isNotNull() & ~F.coalesce(taken, F.lit(False))


def _companies(parts: Column, starts: Column) -> Column:
    """Each company's parts, from its start to the next, written with ``, ``."""

    def company(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get(starts, k + 1), F.size(parts))
        own = F.slice(parts, start + 1, end - start)
        tidy = F.transform(own, lambda part, i: F.when(i == 0, part).otherwise(F.regexp_replace(part, f"(?U)^{WS}+", "")))
        return F.regexp_replace(F.array_join(tidy, ", "), f"(?U)^{WS}+|{WS}+$", "")

    return F.filter(F.transform(starts, company), lambda name: name != "")


def split_entity_names(names: Column | str) -> Column:
    """``array<string>`` of the company names in a comma-separated list.

    Null, empty or blank text gives an empty array."""
    text = F.col(names) if isinstance(names, str) else names

    def split(parts: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(parts) - 1)
        starts = _named(_precedence(parts), lambda places: F.filter(every, lambda at: ~_joins(places, at)))
        return _named(starts, lambda starts: _companies(parts, starts))

    return _named(F.split(F.coalesce(text, F.lit("")), ",", -1), split)
