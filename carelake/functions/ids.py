"""Column expressions for patient ids: their text form, validity and JSON ids."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType


def id_text(col: Column | str) -> Column:
    """Decimal text of an integer id ('1234567'); NULL stays NULL."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_id_text(col: Column | str) -> Column:
    """True when the text, less outer spaces, is ASCII digits fitting a signed 64-bit id."""
    return id_value(col).isNotNull()


def id_value(col: Column | str) -> Column:
    """The id a text holds as bigint, or NULL when the text is not a valid id."""
    trimmed = F.trim(_col(col))
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint"))


def _reject_constant(name: str):
    raise ValueError(f"not standard JSON: {name}")


_JSON_TOKEN = re.compile(
    r'[ \t\n\r]*+(?:([\[\]{},:])'
    r'|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r'|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null)')


def _is_nested_json(text: str) -> bool:
    """The same check for text nested at any depth: one pass over its tokens, with the open brackets on a list."""
    closing, expected, at = [], "value", 0
    while token := _JSON_TOKEN.match(text, at):
        at, mark, is_text = token.end(), token[1], token[2] is not None
        if expected in ("value", "value or end") and mark in (None, "[", "{"):
            if mark:
                closing.append("]" if mark == "[" else "}")
            expected = {None: "next", "[": "value or end", "{": "key or end"}[mark]
        elif expected in ("key", "key or end") and is_text:
            expected = "colon"
        elif expected == "colon" and mark == ":":
            expected = "value"
        elif expected == "next" and closing and mark == ",":
            expected = "key" if closing[-1] == "}" else "value"
        elif expected in ("next", "value or end", "key or end") and closing and mark == closing[-1]:
            closing.pop()
            expected = "next"
        else:
            return False
    return expected == "next" and not closing and not text[at:].strip(" \t\n\r")


def _is_json_document(text: str | None) -> bool:
    if text is None:
        return False
    try:
        # Numbers stay text, so that their length doesn't matter.
        json.loads(text, parse_constant=_reject_constant, parse_int=str, parse_float=str)
        return True
    except RecursionError:
        return _is_nested_json(text)
    except ValueError:
        return False


@pandas_udf(BooleanType())
def is_json_document(body: pd.Series) -> pd.Series:
    """True when the text is exactly one standard JSON value, blanks around it allowed.

    Spark's own parsers stop after the first value and would accept trailing
    text, so this one check runs as an Arrow-batched pandas UDF.
    """
    return body.map(_is_json_document).astype("boolean")


# A JSON string token (with the colon that follows it when it is an object
# key), or an array whose elements are all unsigned integers written as plain
# digits. Scanning strings as whole tokens keeps brackets inside strings out of
# the array branch. Possessive quantifiers keep Java's regex engine from
# recursing once per element on long id lists.
JSON_TOKEN_PATTERN = (
    r'("[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*+:)?+)'
    r'|(\[\s*+\d++(?:\s*+,\s*+\d++)*+\s*+\])'
)
# Inside a string value: what stands between two brackets with no other bracket in between.
BRACKETED_PATTERN = r"\[([^\[\]]*)\]"


def json_id_texts(body: Column | str) -> Column:
    """Every id, as digit text, that a JSON body lists (array<string>).

    Ids come from arrays holding only plain unsigned integers, at any depth,
    and from bracketed digit lists written inside string values (not keys).
    """
    # One pass over the body: every token, told apart by its first character.
    tokens = F.regexp_extract_all(_col(body), F.lit(JSON_TOKEN_PATTERN), 0)
    from_arrays = F.transform(
        F.filter(tokens, lambda t: t.startswith("[")),
        lambda a: F.split(F.regexp_replace(a, r"[\[\]\s]", ""), ","),
    )
    values = F.filter(tokens, lambda t: t.startswith('"') & t.contains("[") & ~t.endswith(":"))
    bracketed = F.flatten(F.transform(values, lambda s: F.regexp_extract_all(s, F.lit(BRACKETED_PATTERN), 1)))
    pieces = F.transform(bracketed, lambda text: F.split(text, r",\s*", -1))
    from_strings = F.filter(pieces, lambda ids: F.forall(ids, lambda i: i.rlike(r"^[0-9]+\z")))
    return F.concat(F.flatten(from_arrays), F.flatten(from_strings))
