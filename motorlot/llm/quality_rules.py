"""Quality rules as a short-circuit cascade in Spark expressions.

Each rule rejects texts by one condition.  On a sample, every rule is timed and
its share of rejections counted; the cascade then tests the rules in the order of
rejections per second, and stops at a text's first failure.  A text passes only
if no rule rejects it, so the order changes the time taken and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_chars(text: Column) -> Column:
    """Characters (code points) in words."""
    return F.length(F.translate(text, " \t\n\v\f\r", "")).cast("long")


def n_symbols(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != "")
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def n_capitals(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long")


def n_exclamations(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where a lambda reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def n_repeat_words(text: Column) -> Column:
    """Words in runs of three words that the text holds twice or more, the first time included."""

    def covered(runs: Column) -> Column:
        """Sort the runs with their places; equal neighbours are repeats and cover three words each."""
        placed = F.array_sort(F.transform(runs, lambda run, k: F.struct(run.alias("run"), k.alias("k"))))

        def places(sorted_runs: Column) -> Column:
            same = lambda run, k: (F.get(sorted_runs, k - 1)["run"].eqNullSafe(run["run"])) | (F.get(sorted_runs, k + 1)["run"].eqNullSafe(run["run"]))
            return F.transform(F.filter(sorted_runs, same), lambda run: F.array(run["k"], run["k"] + 1, run["k"] + 2))

        return F.size(F.array_distinct(F.flatten(_let(placed, places))))

    def repeats(words: Column) -> Column:
        runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2)))
        return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))

    return _let(F.regexp_extract_all(text, F.lit(f"({WORD})")), repeats).cast("long")


MEASURES = {f.__name__: f for f in (n_words, word_chars, n_symbols, n_dup_lines, n_capitals, n_exclamations, n_repeat_words)}


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds a condition from measures, which it asks for by name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("exclamations", lambda m: 10 * m("n_exclamations") > 3 * m("n_words")),
    Rule("capitals", lambda m: 10 * m("n_capitals") > 4 * m("word_chars")),
    Rule("repeated_lines", lambda m: 10 * m("n_dup_lines") > m("n_words")),
)


def _measured(text: Column, known: dict[str, Column]) -> Callable[[str], Column]:
    """Measures by name: the known ones, others computed from the text where a rule needs them."""
    return lambda name: known[name] if name in known else MEASURES[name](text)


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 500) -> list[Rule]:
    """The rules by rejections per second on the first ``sample_rows`` rows that Spark reads."""
    text = F.coalesce("text", F.lit(""))
    sample = docs.select(text.alias("text"), n_words(text).alias("n_words")).limit(sample_rows).persist()
    sample.count()
    measure = _measured(F.col("text"), {"n_words": F.col("n_words")})
    value = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(measure))).first()[0]
        value[rule.name] = rejected / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -value[rule.name])


def first_failure(measure: Callable[[str], Column], rules: list[Rule]) -> Column:
    """The name of the first rule that rejects, or NULL; the measures of later rules aren't computed."""
    cascade = F.when(rules[0].rejects(measure), rules[0].name)
    for rule in rules[1:]:
        cascade = cascade.when(rule.rejects(measure), rule.name)
    return cascade


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text no rule rejects; a NULL text counts as empty."""
    text, order = F.coalesce("text", F.lit("")), ordered_rules(docs, rules)
    return docs.where(_let(n_words(text), lambda n: first_failure(_measured(text, {"n_words": n}), order)).isNull())


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the measures of the base rules and the verdict ``kept`` of every row of ``docs``.

    ``base_failed`` says that the text has under 50 words or over half of them in
    repeated runs.  The other rules are only tested on texts that pass those two.
    A NULL text counts as empty; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = docs.select("doc_id", text.alias("text"), *(MEASURES[name](text).alias(name) for name in shown))
    measure = _measured(F.col("text"), {name: F.col(name) for name in shown})
    others = ordered_rules(docs, tuple(rule for rule in rules if rule not in BASE_RULES))
    verdict = measured.withColumn("base_failed", first_failure(measure, list(BASE_RULES)).isNotNull())
    kept = F.when(F.col("base_failed"), False).otherwise(first_failure(measure, others).isNull())
    return verdict.withColumn("kept", kept).drop("text")
