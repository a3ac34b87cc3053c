"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

A word is a run of characters other than ASCII white space, and a line counts if it has a word.
A null text is an empty one: all its measures are 0 and it fails the length rule. Each row is judged
alone and on its whole text, so repeated rows get equal verdicts and no other column is looked at.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.expressions import bind, indices, evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
# The commonest function words of English, German, French and Spanish, a line each.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be this are at from have not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par sur pas au avec ne
    de la que el en y los se del las un por con no una su para es al lo como
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a measure, or on its ratio to the measure named in ``per``.

    Texts of fewer than ``from_words`` words are too short for the rule to tell, and pass it.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken_by(self, measures: Column) -> Column:
        """Compares in integers, so a ratio exactly on a bound passes and nothing divides by 0."""
        unit = measures[self.per] if self.per else F.lit(1)

        def excess(bound: float) -> Column:
            exact = Fraction(str(bound))
            return measures[self.measure] * exact.denominator - unit * exact.numerator

        below = F.lit(False) if self.at_least is None else excess(self.at_least) < 0
        above = F.lit(False) if self.at_most is None else excess(self.at_most) > 0
        return (measures["n_words"] >= self.from_words) & (below | above)


BASE_RULES = (
    Rule("length", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("non_letters", "n_non_letters", per="word_chars", at_most=0.5),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.03, from_words=50),
    Rule("stutter", "n_echo_words", per="n_words", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``quality``: a struct of ``measures``, ``failed_rules`` and ``kept``."""
    return docs.withColumn(
        "quality", evaluate_once(_evaluate_rules(docs[text], rules, stop_words))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """The rows that break no rule, with their columns unchanged."""
    return docs.filter(_evaluate_rules(docs[text], rules, stop_words)["kept"])


def _evaluate_rules(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    def judge(measures: Column) -> Column:
        names = F.array(
            *(F.when(rule.broken_by(measures), rule.name) for rule in rules)
        )
        failed = F.filter(names.cast("array<string>"), lambda name: name.isNotNull())
        kept = F.size(failed) == 0
        return F.struct(
            measures.alias("measures"), failed.alias("failed_rules"), kept.alias("kept")
        )

    text = F.coalesce(text, F.lit(""))
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "").alias("unusual"),
    )
    return bind(bind(parts, lambda bound: _compute_metrics(bound, stop_words)), judge)


def _compute_metrics(parts: Column, stop_words: Collection[str]) -> Column:
    """Characters are counted in ``unusual``: the few that are neither small letters nor blank."""
    words, lines = parts["words"], parts["lines"]

    def characters_but(others: str) -> Column:
        return F.length(F.regexp_replace(parts["unusual"], f"{others}+", ""))

    def lines_like(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def is_cut_off(line: Column) -> Column:
        return F.right(F.rtrim(line), F.lit(4)).rlike(r"(\.\.\.|…)$")

    spellings = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": characters_but("[^#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_non_letters": characters_but(r"[\p{L}\p{M}]"),
        "n_capitals": characters_but(r"\P{Lu}"),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, is_cut_off)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Distinct hashes prove that most texts have none. The others sort their windows, which brings
    equal ones together.
    """
    starts = indices(F.size(words) - (REPEAT_WINDOW - 1))

    def window(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            before, after = (F.get(ordered, i + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(ordered: Column) -> Column:
        added = F.transform(
            ordered,
            lambda start, i: F.least(
                F.get(ordered, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    all_differ = F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW
    windows = F.transform(
        starts,
        lambda start: F.struct(window(start).alias("window"), start.alias("start")),
    )
    exact = bind(bind(F.sort_array(windows), repeated_starts), covered)
    return F.when(all_differ, 0).otherwise(exact)
