"""Quality filtering with interpretable rules over text statistics, using only Spark built-ins."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    char_length,
    col,
    flatten,
    greatest,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from footfall.functions.measures import safe_divide
from footfall.llm.decision_list import Rule, first_match, learn_rules
from footfall.llm.documents import (
    WORD,
    sample_labelled_documents,
    or_empty,
    own,
    pack_columns,
    unpack_columns,
    windows,
    words,
)
from footfall.operators.reshape import with_column_computed_once

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Maps each count column to the regex for the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_sentence_marks": "[.!?]",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add text statistics columns, all of which are 0 for null or blank text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words).
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - One count for each entry in ``CHARACTER_CLASSES``.
    """
    text = or_empty(own("text"))
    all_words = col("words")
    lines = col("lines")
    df = with_column_computed_once(pack_columns(docs), "words", words(text))
    df = with_column_computed_once(df, "windows", _sorted_windows(all_words))
    df = with_column_computed_once(df, "lines", F.filter(split(text, "\n"), _has_word))
    counts = {
        "n_words": size(all_words),
        "word_chars": char_length(array_join(all_words, "")),
        "n_distinct_words": size(array_distinct(all_words)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(col("windows")),
    } | {
        name: regexp_count(text, lit(pattern))
        for name, pattern in CHARACTER_CLASSES.items()
    }
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    df = with_column_computed_once(df, "counts", counts_struct)
    return unpack_columns(df, **{name: col("counts")[name] for name in counts})


def _has_word(line: Column) -> Column:
    return line.rlike(WORD)


def _sorted_windows(all_words: Column) -> Column:
    """Return the ``words`` and ``start`` of every window, sorted so duplicates are adjacent."""
    n_windows = greatest(size(all_words) - REPEAT_WINDOW + 1, lit(1))
    ngrams = arrays_zip(*windows(all_words, REPEAT_WINDOW, n_windows)).alias("words")
    return sort_array(arrays_zip(ngrams, sequence(lit(1), n_windows).alias("start")))


def _count_words_in_repeated_windows(sorted_windows: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        covered = (
            window["start"] + i
            for window in (left, right)
            for i in range(REPEAT_WINDOW)
        )
        return when(left["words"] == right["words"], array(*covered))

    positions = zip_with(
        *windows(sorted_windows, 2, size(sorted_windows) - 1), positions_if_equal
    )
    return size(array_distinct(flatten(array_compact(positions))))


def rule_statistics() -> dict[str, Column]:
    """Return the features available to rules, derived from the ``with_statistics`` columns."""
    return {
        "n_words": col("n_words"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "distinct_word_share": safe_divide("n_distinct_words", "n_words"),
        "repeat_word_share": safe_divide("n_repeat_words", "n_words"),
        "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "sentence_marks_per_word": safe_divide("n_sentence_marks", "n_words"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
    }


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    max_rules: int = 20,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that reject the documents labelled 0.

    Only the ten features of at most ``max_examples`` labelled documents are collected to the
    driver. Returns no rules unless both classes have examples.
    """
    features = rule_statistics()
    examples = with_statistics(
        sample_labelled_documents(docs, labels, label_col, max_examples)
    )
    rows = sorted(examples.select("lot", "label", *features.values()).collect())
    matrix = np.array(rows, float).reshape(len(rows), len(features) + 2)
    feature_values = dict(zip(features, matrix.T[2:]))
    return learn_rules(feature_values, matrix[:, 1] == 0, max_rules, min_support)


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics and filter results to each document, without a shuffle.

    ``base_failed`` flags text that is too short (including null or empty) or mostly repetitive.
    ``rejected_by`` is the first matching rule. ``kept`` is true if the document passes both checks.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    rejected_by = first_match(rules, rule_statistics())
    return with_statistics(docs).withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": rejected_by,
            "kept": ~base_failed & rejected_by.isNull(),
        }
    )
