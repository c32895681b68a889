"""Counts and ratios that describe a text's form, as one native expression per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from habitlens.functions.arrays import evaluate_once
from habitlens.llm.columns import WORD_PATTERN, sanitize_text

REPEAT_WINDOW = 8

# Equal windows agree on their first word and those this far behind it; unequal ones seldom do.
_FINGERPRINT_OFFSETS = (2, 5, 7)

# Each feature is a count of ``text_statistics`` over another one.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(text: Column | str) -> Column:
    """A struct of counts over the whole text; all are 0 for a null or empty one.

    - ``n_words``, and ``word_chars``, the code points in them.
    - ``n_symbols`` of ``#*$%&|<>``, ``n_capitals``, and ``n_non_letters`` inside words.
    - ``n_lines`` that hold a word, and ``n_dup_lines`` of them that equal an earlier line.
    - ``n_echo_words`` that equal the word before.
    - ``n_repeat_words`` inside any window of eight words that occurs twice or more.
    """

    def of_text(whole: Column) -> Column:
        lines = F.filter(split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return evaluate_once(
            _split_words(whole),
            lambda w: evaluate_once(lines, lambda filled: _counts(w, filled)),
        )

    return evaluate_once(sanitize_text(text), of_text)


def features(statistics: Column) -> dict[str, Column]:
    """The ``RATIOS`` of such a struct by name; 0 where there is nothing to divide by."""
    return {
        name: statistics[part] / greatest(statistics[whole], lit(1))
        for name, (part, whole) in RATIOS.items()
    }


def _split_words(text: Column) -> Column:
    """The matches of ``WORD``; splitting at one plain character needs no regular expression."""
    for blank in "\t\n\v\f\r":
        text = replace(text, lit(blank), lit(" "))
    return array_remove(split(text, " "), "")


def _counts(words: Column, lines: Column) -> Column:
    """One scan sets the lower-case letters aside; the few other characters are then classified."""

    def with_views(packed: Column, others: Column) -> Column:
        def characters(of_class: str) -> Column:
            return length(_keep_char_class(others, of_class))

        counts = {
            "n_words": size(words),
            "word_chars": length(packed),
            "n_symbols": characters(r"[#*$%&|<>]"),
            "n_capitals": characters(r"\p{Lu}"),
            "n_non_letters": characters(r"\P{L}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_echo_words": size(F.filter(words, lambda w, i: w == get(words, i - 1))),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def with_packed(packed: Column) -> Column:
        return evaluate_once(
            _keep_char_class(packed, r"\P{Ll}"),
            lambda others: with_views(packed, others),
        )

    return evaluate_once(array_join(words, ""), with_packed)


def _keep_char_class(text: Column, of_class: str) -> Column:
    return array_join(regexp_extract_all(text, lit(f"{of_class}+"), 0), "")


def _count_repeated_words(words: Column) -> Column:
    """Hashes narrow the windows down to a few suspects, whose words are then compared.

    Most texts are settled by their hashes being distinct. In the others, a window's key is 32 bits
    of hash followed by its start, so that sorting plain numbers brings equal windows together.
    """

    def window_hash(word: Column, start: Column) -> Column:
        return F.hash(
            word, *(get(words, start + step) for step in _FINGERPRINT_OFFSETS)
        )

    def spelled(suspect: Column) -> Column:
        start = suspect.bitwiseAND(2**31 - 1).cast("int")
        window = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, place: get(starts, place + 1) - start)
        return aggregate(
            gaps, lit(0), lambda n, gap: n + least(gap, lit(REPEAT_WINDOW))
        )

    def count(hashes: Column) -> Column:
        keys = transform(hashes, lambda h, start: shiftleft(h.cast("long"), 32) + start)
        suspects = _filter_duplicates_by_prefix(keys, lambda key: shiftright(key, 32))
        repeated = _filter_duplicates_by_prefix(
            transform(suspects, spelled), lambda suspect: suspect["window"]
        )
        starts = sort_array(transform(repeated, lambda window: window["start"]))
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(evaluate_once(starts, covered))

    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return evaluate_once(transform(first_words, window_hash), count)


def _filter_duplicates_by_prefix(
    values: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The elements that share the part by which they sort first with another element."""

    def next_to_twin(ordered: Column) -> Column:
        def has_twin(value: Column, place: Column) -> Column:
            before, after = (
                leading_part(get(ordered, place + step)) for step in (-1, 1)
            )
            return (leading_part(value) == before) | (leading_part(value) == after)

        return F.filter(ordered, has_twin)

    return evaluate_once(sort_array(values), next_to_twin)
