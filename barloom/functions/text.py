"""String expressions for whitespace, tickers, column names and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+"?)*+)'
_QUOTED_PART = r'"((?:[^"]++|"")*+)"?'


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_ticker(ticker: Column | str) -> Column:
    """Trim and uppercase a ticker, returning null if it is blank."""
    return empty_to_null(F.upper(strip(ticker)))


def display_name(name: Column | str) -> Column:
    """Convert an identifier to title case, e.g. `random_forest` to `Random Forest`."""

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(F.transform(F.split(name, "[_ ]"), capitalize), " ")


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes as in a URL path, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes, preserving the quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_PART, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.contains('"'), unquoted).otherwise(field)
