"""Column expressions that split one CSV text line into its fields.

Fields are separated by commas; a field in double quotes may hold commas and
a doubled quote stands for one quote. The enclosing quotes are removed and an
empty unquoted field is NULL. Runs entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a comma, then a quoted field or a run of characters up
# to the next comma. The line gets a leading comma, so every match consumes
# its separator and an empty first field is never skipped. The quoted branch
# has no alternation inside a repeat, so long fields cannot exhaust the stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# One record per match: a line break, then fields up to the next line break outside quotes. A quote
# that is never closed is an ordinary character.
_RECORD_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,\n]*+'
RECORD_PATTERN = rf"\n({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_records(text: Column | str) -> Column:
    """array<string> of a CSV text's records; a quoted field may hold line breaks. Empty text has none."""
    body = F.regexp_replace(_col(text), r"\n\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit("\n"), body), F.lit(RECORD_PATTERN), 1))


def strip_carriage_return(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def raw_fields(line: Column | str) -> Column:
    """array<string> of the line's fields as written (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Unquote one raw field (a doubled quote inside becomes one); an empty unquoted field is NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(raw == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(raw)


def parse_fields(line: Column | str) -> Column:
    """array<string> of the unquoted field values of a line (carriage return removed)."""
    return F.transform(raw_fields(strip_carriage_return(line)), field_value)
