"""String expressions for names, labels and contact details."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate given and family names with a space, without trimming; null if either is null."""
    return F.concat("nombre", F.lit(" "), "apellidos")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Unlike `lower`, this avoids slow Unicode table loading."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_label(text: Column | str, *labels: str) -> Column:
    """Check whether text equals any of the ASCII labels, ignoring case but not accents or spaces."""
    return lower_ascii(text).isin([label.lower() for label in labels])


def normalize_email(email: str) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if it has no @."""
    return F.when(F.col(email).contains("@"), lower_ascii(F.trim(email)))


def normalize_phone(phone: str) -> Column:
    """Strip non-digits from a phone number; return null unless ten digits remain, not all zeros."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when((F.length(digits) == 10) & (digits != "0" * 10), digits)
