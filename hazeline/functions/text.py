"""String normalization for names and labels."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"

# Smoke density classes in ascending order, each mapped to its string prefix and numeric codes.
DENSITY_CLASSES = {
    "Light": ("light", (5,)),
    "Medium": ("med", (10, 16)),
    "Dense": ("dense", (27,)),
}


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of cased letters: "O'NEIL 2nd" becomes "O'Neil 2Nd".

    ``initcap`` only treats spaces as word boundaries, so it is applied to each token separately.
    """
    tokens = F.regexp_extract_all(text, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def density_class(text: Column, code: Column) -> Column:
    """Classify a plume's density. ``code`` holds the value when the feed sends a number rather than a string.

    Unrecognized values pass through unchanged, and a null density becomes the string 'None'.
    """
    label = F.when(text.isNull(), "None")
    for name, (prefix, codes) in DENSITY_CLASSES.items():
        matches_prefix = text.rlike(rf"(?i)^\p{{IsWhite_Space}}*{prefix}")
        label = label.when(
            matches_prefix | code.isin(*codes) | text.isin(*map(str, codes)), name
        )
    return label.otherwise(text)
