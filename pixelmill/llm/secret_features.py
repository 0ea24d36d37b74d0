"""Feature expressions for a candidate secret's value, file path and surrounding context."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
)

# Words that are common in identifiers and placeholders but rare in random keys.
DICTIONARY = """
abstract access account action adapter admin api application array auth base bean buffer build cache
callback change check class client code config connection content context controller create data
default demo dummy element enter environment error event example factory fake field file filter
form function generated get handler hash header hello here hidden http image index input insert
instance interface item java json key length list listener load local login manager message method
mock model module name none null number object option output page pass path placeholder private
process property provider proxy public random read redacted release replace request required
resource response result sample secret server service session set setting some source state stream
string system table test text this todo token true type update user util value variable version view
window word write your
""".split()

# Path keywords, grouped by the file category they indicate.
PATH_WORDS = {
    "test": "tests? testing specs? fixtures? mocks? testdata",
    "docs": "docs? documentation examples? samples? tutorials? readme md rst",
    "generated": "lock sum min map vendor dist node_modules checksums?",
    "config": "env config conf settings credentials? secrets? deploy properties ini tfvars",
}

# Context keywords, grouped by the candidate type they indicate.
NEIGHBOUR_WORDS = {
    "credential": "password passwd pwd passphrase secret token key apikey credentials? bearer auth",
    "identifier": "commit revision checksum sha[0-9]* md5 hash digest integrity etag uuid guid id",
    "example": "example sample dummy fake placeholder test",
}

_CLASSES = {"lower": "a-z", "upper": "A-Z", "digit": "0-9", "sign": "^a-zA-Z0-9"}
_TRANSITIONS = {
    "lower_to_upper": "[a-z](?=[A-Z])",
    "letter_and_digit": "[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])",
    "to_sign": "[a-zA-Z0-9](?=[^a-zA-Z0-9])",
    "same": r"(.)(?=\1)",
    "next_in_order": "(?i)"
    + "|".join(
        f"{first}(?={second})"
        for alphabet in (string.ascii_lowercase, string.digits)
        for first, second in zip(alphabet, alphabet[1:])
    ),
}


def _any_word_pattern(words: str) -> str:
    return f"(?<![a-z0-9])(?:{words.replace(' ', '|')})(?![a-z0-9])"


def _normalize_column(name: str) -> Column:
    """Split camelCase words and lowercase the column, treating null as an empty string."""
    spaced = regexp_replace(coalesce(name, lit("")), "(?<=[a-z])(?=[A-Z])", " ")
    return lower(spaced)


def secret_features() -> dict[str, Column]:
    """Build numeric features from columns value, path, before and after, treating null as empty."""
    value = coalesce("value", lit(""))
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return (F.length(value) - F.length(regexp_replace(value, pattern, ""))) / length

    longest_first = sorted(DICTIONARY, key=len, reverse=True)
    features = {
        "length": length,
        "dictionary_coverage": match_ratio(f"(?i){'|'.join(longest_first)}"),
        **{
            f"{name}_share": match_ratio(f"[{chars}]")
            for name, chars in _CLASSES.items()
        },
    }
    for name, pattern in _TRANSITIONS.items():
        features[f"{name}_transitions"] = regexp_count(value, lit(pattern)) / length
    for name, words in PATH_WORDS.items():
        features[f"{name}_path"] = _normalize_column("path").rlike(
            _any_word_pattern(words)
        )
    for name, words in NEIGHBOUR_WORDS.items():
        features[f"{name}_just_before"] = _normalize_column("before").rlike(
            _any_word_pattern(words) + "[^a-z0-9]*$"
        )
        features[f"{name}_before"] = _normalize_column("before").rlike(
            _any_word_pattern(words)
        )
        features[f"{name}_after"] = _normalize_column("after").rlike(
            _any_word_pattern(words)
        )
    return {name: feature.cast("double") for name, feature in features.items()}
