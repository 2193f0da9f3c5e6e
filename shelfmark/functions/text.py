"""Column expressions for text cleaning and matching."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
NON_ASCII = r"[^\x00-\x7F]"


def strip_non_ascii(text: Column) -> Column:
    """Remove every character above U+007F, without transliterating."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, text).otherwise(F.regexp_replace(text, NON_ASCII, ""))


def clean_text(text: Column) -> Column:
    """Clean annotation text for storage: strip non-ASCII and convert double quotes to single."""
    return F.replace(strip_non_ascii(text), F.lit('"'), F.lit("'"))


def normalize_name(name: Column | str) -> Column:
    """Normalize a scraped name for matching: lowercase it and replace no-break spaces."""
    return F.lower(F.replace(name, F.lit(NO_BREAK_SPACE), F.lit(" ")))


def normalize_value(value: Column | str) -> Column:
    """Normalize a metadata value for matching: trim and lowercase it."""
    return F.lower(F.trim(value))


def rebase_url(url: Column | str, base_url: str) -> Column:
    """Replace every `./` in a scraped link with the site's base URL."""
    return F.replace(url, F.lit("./"), F.lit(base_url))


def format_url(template: str, key: Column | str) -> Column:
    """Substitute `key`, unescaped, for `{}` in the template. Returns null for a null key."""
    prefix, _, suffix = template.partition("{}")
    return F.concat(F.lit(prefix), key, F.lit(suffix))


def null_if_in(text: Column, placeholders: Iterable[str]) -> Column:
    """Replace placeholder values with null."""
    return F.when(~text.isin(*placeholders), text)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def has_word(text: Column, word: str) -> Column:
    """Check for a case-insensitive whole-word match of a lowercase ASCII alphanumeric `word`."""
    return F.lower(text).contains(word) & text.rlike(
        f"(?i)(?<![a-z0-9]){word}(?![a-z0-9])"
    )


def extract_words(*texts: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens from the texts, in order, skipping nulls."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{N}]+"), 0
    )
