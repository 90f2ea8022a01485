"""Counts and ratios of a whole text, from built-in functions, that the quality operators judge by.

Words lie between ASCII white space, and lines between line feeds.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.llm.corpus import select_id_and_text, materialize_step
from rulefold.llm.expressions import let, extract_matches

# Each measure as a SQL expression over the counts. A text without words has 0 in all of them.
MEASURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "sentence_marks_per_word": "n_sentence_marks / greatest(n_words, 1)",
    "letterless_word_share": "n_letterless_words / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "vocabulary_richness": "ln(greatest(n_distinct_words, 1)) / ln(greatest(n_words, 2))",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "letter_share": "n_letters / greatest(word_chars, 1)",
    "upper_case_share": "n_upper_case / greatest(n_letters, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}

_LETTERLESS_WORD = r"\s[^\s\p{L}]++(?!\S)"
_WINDOW_WORDS = 3
_POSITION_MASK = (1 << 31) - 1


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """A stored table with each row's ``doc_id``, its counts and its ``MEASURES``.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier one, and ``n_repeat_words`` the
    words inside any three-word window that the text has more than once. A null text has no words.
    Repeated rows and null ids are kept, and other columns ignored.
    """
    counts = materialize_step(
        select_id_and_text(docs).select(
            "doc_id", F.inline(F.array(_compute_counts(F.col("text"))))
        )
    )
    return counts.withColumns(
        {name: F.expr(sql).cast("double") for name, sql in MEASURES.items()}
    )


def _compute_counts(text: Column) -> Column:
    def count(words: Column, lines: Column, rest: Column) -> Column:
        """``rest`` is the few characters that are neither white space nor lower-case letters."""

        def in_rest(characters: str) -> Column:
            return F.length(F.regexp_replace(rest, f"[^{characters}]+", ""))

        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": in_rest("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letterless_words": F.size(
                extract_matches(F.concat(F.lit(" "), text), _LETTERLESS_WORD)
            ),
            "n_letters": word_chars - in_rest(r"\P{L}"),
            "n_upper_case": in_rest(r"\p{Lu}"),
            "n_digits": in_rest(r"\p{N}"),
            "n_sentence_marks": in_rest(".!?"),
        }
        return F.struct(
            [value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    words = F.array_remove(F.split(text, r"\s+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    rest = F.regexp_replace(text, r"[\p{Ll}\s]+", "")
    parts = F.struct(words.alias("words"), lines.alias("lines"), rest.alias("rest"))
    return let(
        parts, lambda bound: count(bound["words"], bound["lines"], bound["rest"])
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting hashes finds the few windows that may repeat; sorting those as text settles it."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return F.xxhash64(*window(start)).bitwiseAND(~_POSITION_MASK) + start

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    suspects = _filter_duplicate_keys(
        F.transform(starts, hashed), lambda e: e.bitwiseAND(~_POSITION_MASK)
    )
    repeated = _filter_duplicate_keys(
        F.transform(suspects, spelled), lambda entry: entry["text"]
    )["start"]
    covered = F.transform(
        repeated, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    count = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > _WINDOW_WORDS, count).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries that share their key, which they must sort by, with another."""

    def twins(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(entries), twins)
