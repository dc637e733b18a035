"""Synthetic corpus helpers and reference implementations shared across tests."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases: null, empty and whitespace-only texts, plus non-ASCII whitespace and letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "a\xa0b　c d \x1c\x85 \U0001f600 ΟΔΟΣ é \x00 İ",
]

# Two words constructed to produce a hash collision in ``Words.hashes``.
COLLIDING_WORDS = ("internationalise", "bwocxixrncDFFeck")

# Names that the operators use for their temporary and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_id _row _text _host _salt _salts _carried_0 _carried_1 _size _draw _range _removed _tokens _level_0 _content_a "
    "node hash key line count vector budget available kept shard slot epoch draw n_words class_id offset payload"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 50_000) -> list[str]:
    """Generate random words that contain only letters."""
    return [
        "".join("aeioustnrl"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(count)
    ]


def random_sentence(rng: random.Random, num_words: int = 12) -> str:
    return " ".join(random_words(rng, num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("extra").alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "a.b")
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("a map")
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(source: list, target: list) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, start=1):
        row = [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
