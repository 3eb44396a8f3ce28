"""Counts that show a text to be too short or too repetitive, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.documents import WORD_PATTERN, let, text_or_empty, with_derived_columns

STAT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_stats(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``STATS`` of each whole text, replacing namesakes. Nothing is shuffled.

    They count its words, their characters, the characters among ``#*$%&|<>``, the lines with a
    word that equal an earlier line, and the words in runs of three that occur twice or more. All
    are 0 for a null or empty text. Every row is measured, repeated ones too.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measure(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
            F.when(F.size(words) > 3, _count_repeated_words(words)).otherwise(0),
        )
        return F.struct(
            *[
                count.cast("long").alias(name)
                for name, count in zip(STAT_COLUMNS, counts)
            ]
        )

    measured = let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), measure)
    return with_derived_columns(
        docs, measured, lambda stats: {name: stats[name] for name in STAT_COLUMNS}
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the hashed runs puts equal ones side by side, so a long text costs n log n."""

    def run_at(start: Column) -> Column:
        run = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(run.alias("run"), start.alias("start"))

    def covered(runs: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before = F.get(runs, place - 1)
            after = F.get(runs, place + 1)
            return (own["run"] == before["run"]) | (own["run"] == after["run"])

        starts = F.filter(runs, has_twin)["start"]
        places = F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), run_at)
    return let(F.sort_array(runs), covered)
