"""Small test corpora and pure-Python reference implementations of the text processing rules. All text is synthetic."""

import random
import re
import string

import xxhash

from tests.builders import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "digest",
    "serial",
    "place",
    "node",
    "size",
    "rate",
    "score",
    "block",
    "rank",
    "ids",
    "a.b",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    syllables = ["ba", "de", "fi", "go", "hu", "ka", "lé", "mi", "no", "pu"]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def mutate_text(text, seed, num_changes):
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n", "en", "web", 3),
    (None, "a row without an id", "en", None, 19),
    (4, "The same row, which comes twice. " * 5, "en", "web", 165),
    (4, "The same row, which comes twice. " * 5, "en", "web", 165),
    (5, "one id", "en", "books", 6),
    (5, "with two texts", "en", "books", 14),
    (-6, "Ünï côde İ ΟΔΟΣ 漢字 😀 \x00 e\u0301", None, "books", 25),
    (2**62, generate_text(0, 30_000), "xx", "web", None),
]


def make_documents(spark, texts):
    """Create a documents DataFrame from a list of texts (IDs from 0) or a dict keyed by ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, list(rows), "doc_id bigint, text string")


def make_edge_case_documents(spark):
    """Create documents with nulls, blanks, duplicate rows and IDs, a very long text and conflicting column names."""
    return table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"map('{name}', 1) as `{name}`" for name in CONFLICTING_COLUMNS)
    )


def no_documents(spark):
    return table(spark, [], DOCUMENTS_SCHEMA)


def fold(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text))


def shingles_of(text, width=5):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def spark_xxhash(*values):
    """Compute Spark's ``xxhash64`` of strings and ``(integer, byte_width)`` pairs as an unsigned integer."""
    hash_value = 42
    for value in values:
        content = (
            value.encode()
            if isinstance(value, str)
            else (value[0] % 2**64).to_bytes(8, "little")[: value[1]]
        )
        hash_value = xxhash.xxh64_intdigest(content, hash_value)
    return hash_value
