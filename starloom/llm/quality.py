"""Line-first cleaning: drop the lines that are not prose, then the documents that lose too much.

Everything is computed within each row by built-in functions, so nothing is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import WORD_PATTERN, let, text_or_empty, split_words

# Phrases that mark a short line as a legal notice or a part of a web page's frame.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|»›•·>](?<!\S.)(?!\S)"
_UP_TO_LAST_SENTENCE_END = r"""(?s)^.*(?:[.!?…:;।؟]["'”’»)\]]*(?!\S)|[。！？])"""
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for documents. A value exactly at its limit passes."""

    # Navigation: separators that stand alone, as in "Home | News | About".
    min_separators: int = 2
    min_chars_per_separator: int = 40
    # Boilerplate: a line of at most this length that contains one of the phrases.
    max_notice_chars: int = 160
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Punctuation: the shares of a line that follow its last sentence end, and that are symbols.
    max_unfinished_percent: int = 50
    max_symbol_percent: int = 10
    # Documents.
    min_words: int = 10
    max_repeat_percent: int = 20
    max_loss_percent: int = 50

    def broken_by(self, line: Column) -> Column:
        """The first rule that a line breaks, or null. Blank lines break none."""
        length = F.length(line).cast("long")
        separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
        most_separators = F.greatest(
            F.lit(self.min_separators - 1), length / self.min_chars_per_separator
        )
        phrases = F.lit(list(self.boilerplate_phrases)).cast("array<string>")
        has_phrase = let(
            F.lower(line), lambda text: F.exists(phrases, lambda p: text.contains(p))
        )
        unfinished = length - F.length(
            F.regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0)
        )
        symbols = F.regexp_count(line, F.lit(_SYMBOL)).cast("long")
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(separators > most_separators, "navigation")
            .when((length <= self.max_notice_chars) & has_phrase, "boilerplate")
            .when(
                100 * unfinished > self.max_unfinished_percent * length, "punctuation"
            )
            .when(100 * symbols > self.max_symbol_percent * length, "punctuation")
        )


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's cleaned text, its measures, and the verdict `kept`.

    - `clean_text`: the lines that break no rule. `removed_lines`: the `line` and `rule` of the
      rest.
    - `n_words`; `word_chars`, their code points; `n_symbols`; `n_dup_lines`, the lines with a word
      that equal an earlier one; `n_repeat_words`, those in five-word windows that occur twice.
      All are measured before cleaning.
    - `base_failed`: too few words or too many repeated ones.
    - `kept`: not `base_failed`, and the removed lines hold no more than the allowed share of the
      text.

    Every row is returned, repeated or not. A null text counts as empty and is not kept. Existing
    columns of those names are replaced.
    """
    text = text_or_empty()
    judged_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(line.alias("line"), rules.broken_by(line).alias("rule")),
    )
    measures = let(
        split_words(text),
        lambda words: let(
            judged_lines, lambda lines: _quality_metrics(text, words, lines)
        ),
    )

    def with_verdict(found: Column) -> Column:
        base_failed = (found.n_words < rules.min_words) | (
            100 * found.n_repeat_words > rules.max_repeat_percent * found.n_words
        )
        lost = F.length(F.array_join(found.removed_lines.line, "")).cast("long")
        loses_little = 100 * lost <= rules.max_loss_percent * F.length(text).cast(
            "long"
        )
        verdict = found.withField("base_failed", base_failed)
        return verdict.withField("kept", ~base_failed & loses_little)

    # A generator keeps a later filter on these columns from computing them a second time.
    columns = F.inline(F.array(let(measures, with_verdict)))
    return documents.drop(*documents.select(columns).columns).select("*", columns)


def _quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    worded_lines = F.filter(lines.line, lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": let(worded_lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
    }
    passing = F.filter(lines, lambda judged: judged.rule.isNull())
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.array_join(passing.line, "\n").alias("clean_text"),
        F.filter(lines, lambda judged: judged.rule.isNotNull()).alias("removed_lines"),
    )


def _count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - _REPEAT_WINDOW + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start, _REPEAT_WINDOW)

    def spelled(start: Column) -> Column:
        return F.struct(
            F.array_join(window(start), " ").alias("words"), start.alias("start")
        )

    def starts_of_repeats(ordered: Column) -> Column:
        def equals_a_neighbour(one: Column, n: Column) -> Column:
            before = F.get(ordered, n - 1)
            after = F.get(ordered, n + 1)
            return (one.words == before.words) | (one.words == after.words)

        return F.sort_array(F.filter(ordered, equals_a_neighbour).start)

    def covered(repeats: Column) -> Column:
        steps = F.transform(
            repeats,
            lambda start, n: F.least(
                F.get(repeats, n + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # Distinct hashes prove that no window repeats, which spares most documents the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    repeats = let(F.sort_array(F.transform(starts, spelled)), starts_of_repeats)
    return (
        F.when(F.size(words) <= _REPEAT_WINDOW, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(let(repeats, covered))
    )
