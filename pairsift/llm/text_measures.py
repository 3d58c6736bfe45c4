"""Per-document text statistics, computed row by row with Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pairsift.llm.frames import unique_column_name, with_struct_fields

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
START_BITS = 32

MEASURES = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_garbled": "replacement characters, and control characters other than white space",
}

# Maps each character-count measure to the body of its regex character class.
COUNTED_CHAR_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": "A-Z",
    "n_digits": "0-9",
    "n_exclamations": "!",
    "n_garbled": r"\x00-\x08\x0E-\x1F�",
}


def with_measures(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``MEASURES`` as bigint columns. Null text is treated as empty."""
    content = coalesce(col(text).cast("string"), lit(""))
    # Use temporary columns, since Spark would otherwise re-evaluate an expression for each array element that uses it.
    words_col, lines_col, chars_col, starts_col = (
        unique_column_name(docs_df, stem)
        for stem in ("words", "lines", "marks", "starts")
    )
    temp_exprs = {
        words_col: array_remove(split(content, f"[{WHITESPACE_CHARS}]"), ""),
        lines_col: F.filter(
            split(content, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ),
        chars_col: _keep_characters(content, "".join(COUNTED_CHAR_CLASSES.values())),
    }
    prepared_df = _with_repeated_starts(
        docs_df.withColumns(temp_exprs), col(words_col), starts_col
    )
    measure_exprs = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_covered_words(col(starts_col)),
        "n_lines": size(lines_col),
        **{
            name: length(_keep_characters(col(chars_col), char_class))
            for name, char_class in COUNTED_CHAR_CLASSES.items()
        },
    }
    measures = struct(
        *(measure_exprs[name].cast("bigint").alias(name) for name in MEASURES)
    )
    return with_struct_fields(prepared_df, measures).drop(
        words_col, lines_col, chars_col, starts_col
    )


def _keep_characters(text: Column, char_class: str) -> Column:
    return regexp_replace(text, f"[^{char_class}]+", "")


def _with_repeated_starts(df: DataFrame, words: Column, name: str) -> DataFrame:
    """Add column ``name`` with the sorted start positions of repeated n-grams. It may contain duplicates.

    Each n-gram is packed into one bigint (hash in the high bits, start in the low bits), so millions of words sort
    in little memory. Adjacent n-grams with equal hashes are then compared by text. A hash collision can separate
    identical n-grams, so the few that collide with a different n-gram are sorted again by text.
    """
    temp_cols = [unique_column_name(df, stem) for stem in ("keys", "ties", "mixed")]
    sort_keys, hash_matches, collisions = map(col, temp_cols)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_sort_key(start: Column) -> Column:
        return shiftleft(
            _window_hash(get_ngram(start)).cast("bigint"), START_BITS
        ).bitwiseOR(start)

    def get_start(index: Column) -> Column:
        return sort_keys[index].bitwiseAND((1 << START_BITS) - 1).cast("int")

    def matches_next_hash(index: Column) -> Column:
        return (
            shiftright(
                get(sort_keys, index).bitwiseXOR(get(sort_keys, index + 1)), START_BITS
            )
            == 0
        )

    def get_text(start: Column) -> Column:
        return concat_ws(" ", *get_ngram(start))

    def get_match_starts(same_text: bool) -> Column:
        indices = F.filter(
            hash_matches,
            lambda index: (get_text(get_start(index)) == get_text(get_start(index + 1)))
            == same_text,
        )
        return flatten(
            transform(
                indices, lambda index: array(get_start(index), get_start(index + 1))
            )
        )

    def to_ngram_struct(start: Column) -> Column:
        return struct(get_text(start).alias("wording"), start.alias("start"))

    def has_adjacent_duplicate(entry: Column, index: Column) -> Column:
        return entry["wording"].isin(
            get(collisions, index - 1)["wording"], get(collisions, index + 1)["wording"]
        )

    temp_exprs = (
        sort_array(
            transform(_index_range(size(words) - (WINDOW_WORDS - 1)), build_sort_key)
        ),
        F.filter(_index_range(size(sort_keys)), matches_next_hash),
        sort_array(
            transform(
                array_distinct(get_match_starts(same_text=False)), to_ngram_struct
            )
        ),
    )
    for col_name, expr in zip(temp_cols, temp_exprs):
        df = df.withColumn(col_name, expr)
    repeated_starts = concat(
        get_match_starts(same_text=True),
        F.filter(collisions, has_adjacent_duplicate)["start"],
    )
    return df.withColumn(name, sort_array(repeated_starts)).drop(*temp_cols)


def _window_hash(words: list[Column]) -> Column:
    return F.hash(*words)


def _index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(increments, lit(0), lambda acc, count: acc + count)
