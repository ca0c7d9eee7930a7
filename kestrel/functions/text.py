"""String expressions for tokens, paths and review lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Java regular-expression sense: space, \t, \n, \x0B, \f, \r.
WS = r"\s"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def rtrim_ws(col: Column | str) -> Column:
    """Remove trailing white space."""
    return F.regexp_replace(_c(col), r"\s+$", "")


def space_split(col: Column | str) -> Column:
    """Split on the single space character, keeping empty pieces."""
    return F.split(_c(col), " ", -1)


def space_tokens(col: Column | str) -> Column:
    """Trailing spaces removed, then split on single spaces.

    Inner and leading empty tokens stay, trailing ones do not, and an empty
    string gives one empty token, as with the JVM's ``String.split``.
    """
    return F.split(F.rtrim(_c(col)), " ", -1)


def is_letters(col: Column | str) -> Column:
    """Every character is a Unicode letter (and there is at least one)."""
    return _c(col).rlike(r"^\p{L}+\z")


def path_part(col: Column | str, index: int) -> Column:
    """One ``/``-separated segment of a path; negative indices count from the end."""
    return F.element_at(F.split(_c(col), "/", -1), index)


def strip_label_suffix(col: Column | str) -> Column:
    """A review line without trailing white space and one final tab plus digit."""
    return F.regexp_replace(rtrim_ws(col), r"\t[0-9]\z", "")


def sentences(col: Column | str) -> Column:
    """Sentences of a text as an array.

    The text is cut after every maximal run of ``.``, ``!`` or ``?`` (the run
    stays with the sentence before it); pieces are trimmed of white space and
    empty pieces dropped.
    """
    pieces = F.regexp_extract_all(_c(col), F.lit(r"[^.!?]*[.!?]+|[^.!?]+"), 0)
    trimmed = F.transform(pieces, lambda p: trim_ws(p))
    return F.filter(trimmed, lambda p: p != "")


def longest_sentence(col: Column | str) -> Column:
    """The sentence with the most characters, the first of equals; null if there is none."""
    sized = F.transform(sentences(col), lambda s, i: F.struct(F.length(s).alias("n"), (-i).alias("i"), s.alias("s")))
    return F.array_max(sized)["s"]


def ws_tokens(col: Column | str) -> Column:
    """Tokens separated by runs of white space (the input is already trimmed)."""
    return F.split(_c(col), r"\s+", -1)


def hashtag_pieces(col: Column | str) -> Column:
    """Space-separated pieces that start with ``#``, exactly as written."""
    return F.filter(space_split(col), lambda t: t.startswith("#"))


def counted(items: Column | str) -> Column:
    """The distinct items of an array without nulls, with how often each occurs: structs ``item, n``.

    A row's items are sorted and counted where they are, so a text's words need
    neither a shuffle nor a table of groups.
    """
    once = lambda value, use: F.transform(F.array(value), use)[0]  # evaluates ``value`` once a row

    def runs(ordered: Column) -> Column:
        placed = F.transform(ordered, lambda x, i: F.struct(x.alias("item"), i.alias("at")))
        firsts = F.filter(placed, lambda x: (x["at"] == 0) | (x["item"] != F.get(ordered, x["at"] - 1)))
        return once(firsts, lambda first: F.transform(first, lambda x, i: F.struct(
            x["item"].alias("item"), (F.coalesce(F.get(first, i + 1)["at"], F.size(ordered)) - x["at"]).alias("n"))))
    return once(F.sort_array(_c(items)), runs)
