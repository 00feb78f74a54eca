"""Genre lists embedded as text, e.g. "[{'id': 101, 'name': 'Drama'}]"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRE_SCHEMA = "array<struct<id:int,name:string>>"

# Whole text must be one list of flat records whose names are quoted.  Spark's
# reader would otherwise wrap a bare object in a list, ignore text after the
# closing bracket, or turn a number into a name.
_STRING = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_FIELD = rf"""(?:['"]name['"]\s*:\s*{_STRING}|(?!['"]name['"]){_STRING}\s*:\s*(?:{_STRING}|[-+.\w]++))"""
_RECORD = rf"\{{\s*{_FIELD}(?:\s*,\s*{_FIELD})*+\s*\}}"
_LIST_SHAPE = rf"(?s)\A\s*\[\s*(?:{_RECORD}(?:\s*,\s*{_RECORD})*+)?\s*\]\s*\z"


def parse_genres(c: Column | str, swap_quotes: bool = False) -> Column:
    """Parse genre text into ``array<struct<id:int,name:string>>``.

    By default strings may use single or double quotes, so a double-quoted
    name holding an apostrophe reads correctly.  With ``swap_quotes=True``
    every single quote is first turned into a double quote and the text is
    read as strict JSON, which loses any value containing an apostrophe.
    Unreadable text (a bare ``None``, cut-off text, a record without an integer
    id and a name in quotes) and NULL give NULL; '[]' gives an empty list.
    """
    c = F.col(c) if isinstance(c, str) else c
    if swap_quotes:
        text = F.regexp_replace(c, "'", '"')
        parsed = F.from_json(text, GENRE_SCHEMA, {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    else:
        text = c
        parsed = F.from_json(text, GENRE_SCHEMA, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    complete = F.forall(parsed, lambda g: g["id"].isNotNull() & g["name"].isNotNull())
    return F.when(text.rlike(_LIST_SHAPE) & complete, parsed)


def genre_names(parsed: Column) -> Column:
    """The name of each parsed element, in order."""
    return F.transform(parsed, lambda g: g.getField("name"))
