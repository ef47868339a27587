"""Column expressions for turning text into terms.

Everything here returns a ``Column`` built from Spark's built-in functions, so
tokenizing stays inside whole-stage code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default English stopword list: exactly these 27 words, matched after
# lowercasing. "this", "that", "as", "at" and "not" are deliberately absent.
DEFAULT_STOPWORDS: tuple[str, ...] = (
    "a", "an", "the", "and", "or", "but", "if", "then", "else", "when",
    "of", "on", "in", "to", "from", "by", "for", "with", "is", "are",
    "was", "were", "be", "been", "being", "it", "its",
)

# A token is a maximal run of ASCII lowercase letters and digits, taken after
# the whole line is lowercased; every other character separates tokens.
TOKEN_PATTERN = "[a-z0-9]+"


def token_array(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order, duplicates kept.

    A null or token-free text gives an empty array, so ``explode`` emits no row.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def base_name(path: Column | str) -> Column:
    """The text after the last ``/`` of a path, exactly as given."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(col, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """A path without its last ``/`` segment."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"^(.*)/[^/]*$", 1)


def is_hidden_name(name: Column | str) -> Column:
    """True for names a line reader skips: temporary (``_``) and hidden (``.``) files."""
    col = F.col(name) if isinstance(name, str) else name
    return col.startswith("_") | col.startswith(".")


# Characters U+0000 to U+0020: what Java's String.trim strips from both ends.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))


def strip_control(text: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's ``String.trim``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.btrim(col, F.lit(CONTROL_CHARS))


def tab_fields(text: Column | str) -> Column:
    """Split on tabs and drop trailing empty fields, as Java's ``String.split``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(F.rtrim(col, F.lit("\t")), "\t", -1)


def non_ascii_count(text: Column | str) -> Column:
    """Number of code points above U+007F in ``text``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.char_length(col) - F.char_length(F.regexp_replace(col, r"[^\x00-\x7F]", ""))

