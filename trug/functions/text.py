"""Expressions for labels, key lists and words. Text is never trimmed, recased or normalized."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    md5,
    sort_array,
    split,
    substring,
    substring_index,
    url_encode,
)

# Maximum length of the human-readable prefix in a directory name.
_READABLE_LENGTH = 60


def label(group: Column | str, detail: Column | str) -> Column:
    """Join a product group and a color or variety key with a space. Null if either is null."""
    return concat(group, lit(" "), detail)


def first_word(text: Column | str) -> Column:
    """Return the text before the first space."""
    return substring_index(text, " ", 1)


def join_labels(labels: Column | str) -> Column:
    """Sort labels by code point and join them with ``|``."""
    return array_join(sort_array(labels), "|")


def split_keys(text: Column | str) -> Column:
    """Split on commas and deduplicate, keeping empty strings."""
    return array_distinct(split(text, ",", -1))


def words(text: Column | str) -> Column:
    """Split on single spaces, keeping empty strings."""
    return split(text, " ", -1)


def folder_name(text: Column | str) -> Column:
    """Encode text as a unique, filesystem-safe name. This is lossy, so keep the text in a column."""
    return concat_ws("-", substring(url_encode(text), 1, _READABLE_LENGTH), md5(text))
