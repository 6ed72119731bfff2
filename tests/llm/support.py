"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node root group draw found spans payload digest ids part count kept score".split()
)


def make_docs_df(spark, rows, partitions=3):
    """Build a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return add_conflicting_columns(make_df(spark, DOCS_SCHEMA, list(rows))).repartition(
        partitions
    )


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vé", "on")
):
    """Generate a reproducible sequence of random words that differs from seed to seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` words replaced by random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def get_shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}
