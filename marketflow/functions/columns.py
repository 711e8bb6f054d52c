"""Column-level building blocks, all built from Spark's own expressions.

Every function here returns a ``Column`` and stays inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that is still inside year 9999 (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799

# Bar dates land as 'YYYY-MM-DD', optionally followed by a midnight time.
BAR_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"

# Post times that name a wall-clock instant: year, month, day, hour, minute and
# second, each field padded or not.
POST_TIME_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
POST_TIME_TEXT_T = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


# A decimal number with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def is_json_object(text: str | Column) -> Column:
    """Whether the whole text is one valid JSON object; false for null.

    Inside brackets, text after the object makes the array invalid or longer.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), col_(text), F.lit("]")))
    one = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.coalesce(one & F.json_object_keys(col_(text)).isNotNull(), F.lit(False))


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bar_date(text: str | Column) -> Column:
    """The calendar day named by landed bar date text, else null."""
    t = col_(text)
    return F.when(t.rlike(BAR_DATE_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; other values pass unchanged."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def truncate_to_long(c: str | Column) -> Column:
    """A double truncated toward zero to BIGINT; NaN, null and out-of-range give null."""
    return nan_to_null(c).try_cast("bigint")


def text_to_double(c: str | Column) -> Column:
    """Numeric text to DOUBLE; empty, 'None' and other non-numeric text give null."""
    x = F.trim(col_(c))
    v = x.try_cast("double")
    return F.when(x.rlike(DECIMAL_TEXT) & (F.abs(v) < float("inf")), v)


def text_to_long(c: str | Column) -> Column:
    """Numeric text to BIGINT (fractions truncated toward zero); bad text gives null."""
    return truncate_to_long(text_to_double(c))


def epoch_seconds(c: str | Column) -> Column:
    """Fractional epoch seconds truncated toward zero to a UTC instant.

    Null, NaN and instants past year 9999 give null.
    """
    x = nan_to_null(c)
    secs = F.when((x >= -62135596800.0) & (x < MAX_EPOCH_SECONDS + 1.0), x.try_cast("bigint"))
    return F.timestamp_seconds(secs)


def post_time(text: str | Column, allow_t: bool = False, allow_digits: bool = True) -> Column:
    """Normalise a post creation time given as text into a UTC instant.

    All-ASCII-digit text is epoch seconds (null past year 9999); text of the
    form ``yyyy-M-d H:m:s`` (fields padded or not) naming a real instant is
    read as UTC.  With ``allow_t`` the same form with a ``T`` separator is also
    read.  Anything else gives null.
    """
    t = col_(text)
    digits = t.rlike(r"^[0-9]+\z")
    secs = t.try_cast("decimal(38,0)")
    from_digits = F.when(
        digits & (secs <= F.lit(MAX_EPOCH_SECONDS)), F.timestamp_seconds(secs.cast("bigint"))
    )
    spaced = F.when(t.rlike(POST_TIME_TEXT), F.try_to_timestamp(t, F.lit("y-M-d H:m:s")))
    out = spaced
    if allow_t:
        out = F.coalesce(
            out, F.when(t.rlike(POST_TIME_TEXT_T), F.try_to_timestamp(t, F.lit("y-M-d'T'H:m:s")))
        )
    if allow_digits:
        out = F.when(digits, from_digits).otherwise(out)
    return out


def stable_key(*parts: str | Column) -> Column:
    """A 64-bit key that depends only on the text it is made from.

    Several parts are joined with '|'.  Null text gives a null key.
    """
    cols = [col_(p).cast("string") for p in parts]
    text = cols[0] if len(cols) == 1 else F.concat_ws("|", *cols)
    nulls = [c.isNull() for c in cols]
    any_null = nulls[0]
    for n in nulls[1:]:
        any_null = any_null | n
    return F.when(~any_null, F.xxhash64(text))


def strip_ascii_apostrophes(c: str | Column) -> Column:
    """Delete every ASCII apostrophe (U+0027); curly ones stay."""
    return F.translate(col_(c), "'", "")


def vendor_spelling(c: str | Column) -> Column:
    """Vendor spelling of a listed symbol: every '.' becomes '-'."""
    return F.translate(col_(c), ".", "-")


def plain_decimal_text(c: str | Column) -> Column:
    """A double as plain decimal text (no exponent) that reads back to the same double.

    Spark prints doubles in their shortest round-trip form, switching to
    scientific notation for large and small magnitudes; that form is
    expanded here digit for digit, so no value is rounded.
    """
    s = col_(c).cast("string")
    sci = r"^(-?)([0-9]+)(?:\.([0-9]+))?E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    whole = F.regexp_extract(s, sci, 2)
    frac = F.regexp_extract(s, sci, 3)
    digits = F.concat(whole, frac)
    point = F.length(whole) + F.regexp_extract(s, sci, 4).cast("int")
    n = F.length(digits)
    expanded = (
        F.when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(sign, digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    )
    return F.when(s.rlike(sci), expanded).otherwise(s)
