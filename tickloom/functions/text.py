"""Column expressions for tokenization, UTF-8 decoding and safe folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F, matching Python's str.split().
WORD_SEPARATORS = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

MAX_FOLDER_NAME_LENGTH = 60


def split_words(text: Column | str) -> Column:
    """Split ``text`` on runs of whitespace. The first and last tokens may be empty."""
    return F.split(text, WORD_SEPARATORS)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def safe_folder_name(text: Column) -> Column:
    """Return a unique, filesystem-safe name: URL-encoded ``text``, or its hash if too long."""
    encoded = F.url_encode(text)
    return F.when(F.length(encoded) <= MAX_FOLDER_NAME_LENGTH, encoded).otherwise(
        F.sha2(text, 256)
    )
