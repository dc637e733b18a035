"""Quality filtering: remove per-host boilerplate lines and reject documents with too little text remaining.

Uses only built-in Spark functions. Lines are counted by hash, so text is shuffled only for cleaning, and not at all
if the caller selects only the metrics. A word is a run of characters other than ASCII whitespace (``\\S`` here).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.llm.columns import id_nulls_last, let, total, remove_lines
from campusmart.llm.rows import AliasedColumns, SaltedRows
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import join_many_to_one
from campusmart.sources.scratch import save

SYMBOLS = "[#*$%&|<>]"
TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them fall in repeated n-grams of ``repeat_window`` words. A line is boilerplate if it appears in more than
    ``max_line_documents`` of a host's documents, regardless of host size. To avoid over-filtering large hosts, set
    ``max_line_share`` to also require that it appears in more than that fraction of them. A document that loses lines
    is depleted if fewer than ``min_words`` words, or less than ``min_kept_share`` of its words, remain.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float | None = None
    min_kept_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality metrics and a ``kept`` flag to each document.

    Metrics on the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` and ``base_failed``. Metrics on the cleaning
    step: ``n_removed_lines``, ``n_removed_words`` and ``depleted``. All rows are returned, including rejected ones.

    Lines are compared after lowercasing, collapsing whitespace and normalising numbers. Identical texts within a host
    count as one document, so duplicates are not mistaken for boilerplate and all get the same result. Rows with a null
    host are treated as one host, and ids may be null or duplicated. Null text stays null and, like empty text, fails
    the minimum word count. Long texts are not truncated. Output columns overwrite input columns of the same name and
    all other columns are preserved. Empty input produces empty output.
    """
    aliased = AliasedColumns(docs)
    text = F.coalesce(aliased["text"], F.lit(""))
    hash_cols = {
        "_host": F.xxhash64(aliased[host]),
        "_text": F.xxhash64(aliased[host], text),
    }
    keyed_df = aliased.rows.withColumns(
        {"_id": id_nulls_last(aliased["doc_id"]), **hash_cols}
    )
    boilerplate_df = _find_boilerplate_lines(
        save(_explode_line_hashes(keyed_df, text), "line-hashes").rows, rules
    )

    metrics_df = keyed_df.select(
        "*", F.inline(F.array(compute_text_metrics(text, rules)))
    )
    joined_df = metrics_df.join(
        boilerplate_df.hint("shuffle_hash"), ["_id", "_text"], "left"
    )
    n_removed = total("_removed.words")
    n_remaining = F.col("n_words") - n_removed
    is_depleted = F.coalesce(
        (n_remaining < rules.min_words)
        | (n_remaining < F.col("n_words") * rules.min_kept_share),
        F.lit(False),
    )
    return aliased.restore(
        joined_df,
        *TEXT_METRICS,
        text=remove_lines(aliased["text"], F.col("_removed.number")),
        n_removed_lines=F.coalesce(F.array_size("_removed"), F.lit(0)).cast("long"),
        n_removed_words=F.coalesce(n_removed, F.lit(0)),
        depleted=is_depleted,
        kept=~F.col("base_failed") & ~is_depleted,
    )


def compute_text_metrics(text: Column, rules: QualityRules) -> Column:
    """Return a struct of the ``TEXT_METRICS`` for a non-null text column."""
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(words: Column, n_repeated: Column) -> Column:
        n_words = F.size(words).cast("long")
        values = (
            n_words,
            F.length(F.concat_ws("", words)).cast("long"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ).cast("long"),
            n_repeated,
            (n_words < rules.min_words)
            | (100 * n_repeated > rules.max_repeat_percent * n_words),
        )
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(TEXT_METRICS, values, strict=True)
            )
        )

    return let(
        F.array_remove(F.split(text, r"\s+"), ""),
        lambda words: let(
            _count_repeated_words(words, rules.repeat_window),
            lambda n_repeated: build_metrics(words, n_repeated),
        ),
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by sliding windows (n-grams) that occur more than once.

    Window strings are only built, sorted and compared for texts in which two windows have the same hash.
    """
    positions = F.sequence(F.lit(1), F.size(words) - width + 1)
    windows = F.transform(
        positions, lambda pos: F.concat_ws(" ", F.slice(words, pos, width))
    )

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_entries, i - 1).window, F.get(sorted_entries, i + 1).window
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width)),
            )
        )

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    exact_count = let(
        let(F.sort_array(entries), find_repeated_starts), count_covered_words
    )
    all_distinct = (
        F.size(F.array_distinct(_window_hashes(words, width))) > F.size(words) - width
    )
    return (
        F.when(F.size(words) <= width, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
        .cast("long")
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each window by recursively combining two half-width window hashes. Requires at least one window."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half_width = (width + 1) // 2
    n_windows = F.size(words) - width + 1
    # Shift by a different power of two at each level; otherwise a word in both halves could cancel out in the XOR.
    shift = 1 << (half_width - 1).bit_length()

    def combine_halves(half_hashes: Column) -> Column:
        left_hashes = F.slice(half_hashes, 1, n_windows)
        right_hashes = F.slice(half_hashes, 1 + width - half_width, n_windows)
        return F.zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: F.shiftleft(left, shift).bitwiseXOR(right),
        )

    return let(_window_hashes(words, half_width), combine_halves)


def _explode_line_hashes(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per non-blank line with its ``number``, word count (``words``) and normalised ``hash``."""
    lines = F.split(
        F.regexp_replace(text, r"[\t\x0B\f\r ]{2,}|[\t\x0B\f\r]", " "), "\n"
    )
    line = F.trim("line")
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    normalised = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    lines_df = df.select(
        "_id", "_text", "_host", F.posexplode(lines).alias("number", "line")
    ).filter(line != "")
    return lines_df.withColumns(
        {"words": n_spaces + 1, "hash": F.xxhash64(normalised)}
    ).drop("line")


def _find_boilerplate_lines(lines_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per document that contains boilerplate, with the lines to drop in ``_removed``."""
    salted_lines = SaltedRows(lines_df, ["_host", "hash"], spread_by="_id")
    frequent_df = salted_lines.groups(documents=F.count_distinct("_text")).filter(
        F.col("documents") > rules.max_line_documents
    )
    if rules.max_line_share is not None:
        host_counts_df = aggregate_by(
            lines_df, ["_host"], host_documents=F.count_distinct("_text")
        )
        exceeds_share = (
            F.col("documents") > F.col("host_documents") * rules.max_line_share
        )
        frequent_df = join_many_to_one(
            frequent_df, host_counts_df, "_host", "left_semi", exceeds_share
        )
    boilerplate_df = salted_lines.join(frequent_df, "left_semi")
    return aggregate_by(
        boilerplate_df,
        ["_id", "_text"],
        _removed=F.collect_set(F.struct("number", "words")),
    )
