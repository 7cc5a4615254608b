"""Heuristic quality rules, evaluated as a short-circuit cascade of built-in Spark functions.

Rule order affects cost but not which documents are kept. Each rule's cost and selectivity are
profiled on a sample, and the rules are ordered by rejections per unit cost, so expensive rules only
run on documents that pass the cheap ones. Applying the rules requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import sanitize_text, with_struct_fields

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

Condition = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """A named rule. ``rejects`` takes a struct of metrics, ``text``, ``words`` and ``lines``."""

    name: str
    rejects: Condition


def _match_rate_exceeds(pattern: str, max_per_word: float) -> Condition:
    return (
        lambda doc: F.regexp_count(doc["text"], F.lit(pattern))
        > max_per_word * doc["n_words"]
    )


def _line_share_exceeds(predicate: Condition, max_fraction: float) -> Condition:
    def rejects(doc: Column) -> Column:
        n_matching = F.size(
            F.filter(doc["lines"], lambda line: predicate(F.trim(line)))
        )
        return (n_matching > 2) & (n_matching > max_fraction * F.size(doc["lines"]))

    return rejects


def _has_abnormal_mean_word_length(doc: Column) -> Column:
    return (doc["word_chars"] < 2 * doc["n_words"]) | (
        doc["word_chars"] > 15 * doc["n_words"]
    )


def _has_excessive_word_repeats(doc: Column) -> Column:
    consecutive_repeats = F.filter(
        doc["words"], lambda word, i: word == F.get(doc["words"], i - 1)
    )
    return F.size(consecutive_repeats) > 0.3 * doc["n_words"]


RULES = (
    Rule("symbols", lambda doc: doc["n_symbols"] > 0.1 * doc["n_words"]),
    Rule("word_length", _has_abnormal_mean_word_length),
    Rule("repeated_lines", lambda doc: doc["n_dup_lines"] > 0.3 * F.size(doc["lines"])),
    Rule("capitals", _match_rate_exceeds("[A-Z]{2,}", 0.5)),
    Rule("exclamations", _match_rate_exceeds("!+", 0.25)),
    Rule("words_without_letters", _match_rate_exceeds(r"\s[^\s\p{L}]++(?!\S)", 0.3)),
    Rule("stutter", _has_excessive_word_repeats),
    Rule(
        "bullet_lines",
        _line_share_exceeds(lambda line: F.substring(line, 1, 1).isin(*"-*•"), 0.9),
    ),
    Rule(
        "cut_off_lines",
        _line_share_exceeds(
            lambda line: line.endswith("...") | line.endswith("…"), 0.3
        ),
    ),
    Rule("placeholder", lambda doc: doc["text"].contains("Lorem ipsum dolor")),
)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add quality metrics and the filter result for ``text``, split on ASCII whitespace.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in an eight-word window that occurs more than once in the text) and
    ``base_failed`` (too short or too repetitive to evaluate further). A document is ``kept``
    unless it is ``rejected_by`` the ``base`` check or a rule. If several rules would reject it,
    the first in the profiled order is reported.

    Null and empty texts fail the base check, long texts are not truncated, and duplicate rows each
    get a result. A rule that evaluates to null does not reject.
    """
    ordered_rules = order_rules(docs, rules, sample_rows)

    def evaluate_rules(doc: Column) -> Column:
        rejected_by = F.when(doc["base_failed"], "base")
        for rule in ordered_rules:
            rejected_by = rejected_by.when(rule.rejects(doc), rule.name)
        return doc.dropFields("text", "words", "lines").withField(
            "rejected_by", rejected_by
        )

    return with_struct_fields(
        docs, _let(_compute_text_metrics(), evaluate_rules)
    ).withColumn("kept", F.isnull("rejected_by"))


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int) -> list[Rule]:
    """Order rules by rejections per unit cost, profiled on about ``sample_rows`` documents."""
    if len(rules) < 2:
        return list(rules)

    def profile_rules(doc: Column) -> Column:
        return F.when(
            ~doc["base_failed"], F.array(*(_profile_rule(rule, doc) for rule in rules))
        )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profiles = with_struct_fields(
        sample, F.struct(_let(_compute_text_metrics(), profile_rules).alias("trials"))
    ).dropna()
    total_nanos = F.array(
        *(F.sum(F.col("trials")[i]["nanos"]) for i in range(len(rules)))
    )
    # Collects at most one row per distinct combination of rule results in the sample.
    outcomes = (
        profiles.groupBy("trials.rejects").agg(F.count("*"), total_nanos).collect()
    )
    costs = [
        max(1, sum(nanos[i] for _, _, nanos in outcomes)) for i in range(len(rules))
    ]
    counts = {tuple(rejects): count for rejects, count, _ in outcomes}
    return [rules[i] for i in greedy_rule_order(counts, costs)]


def greedy_rule_order(
    counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Repeatedly select the rule that rejects the most remaining documents per unit cost."""
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        rejection_counts = [
            sum(n for rejects, n in counts.items() if rejects[rule])
            for rule in remaining
        ]
        scores = [n / costs[rule] for n, rule in zip(rejection_counts, remaining)]
        order.append(remaining.pop(scores.index(max(scores))))
        counts = {rejects: n for rejects, n in counts.items() if not rejects[order[-1]]}
    return order


def _profile_rule(rule: Rule, doc: Column) -> Column:
    """Evaluate a rule and time it on the executor to exclude job scheduling overhead."""
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )
    is_rejected = F.coalesce(rule.rejects(doc), F.lit(False))
    timed_result = F.struct(
        nano_time.alias("before"),
        is_rejected.alias("rejects"),
        nano_time.alias("after"),
    )
    return _let(
        timed_result,
        lambda result: result.withField("nanos", result["after"] - result["before"]),
    )


def _compute_text_metrics() -> Column:
    def tokenize(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        return F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    def add_counts(doc: Column) -> Column:
        fields = [doc[name].alias(name) for name in ("text", "words", "lines")]
        counts = {
            "n_words": F.size(doc["words"]),
            "word_chars": F.length(F.concat_ws("", doc["words"])),
            "n_symbols": F.regexp_count(doc["text"], F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(doc["lines"])
            - F.size(F.array_distinct(doc["lines"])),
            "n_repeat_words": _count_repeated_words(doc["words"]),
        }
        return F.struct(
            *fields,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )

    def add_base_check(doc: Column) -> Column:
        is_repetitive = (
            100 * doc["n_repeat_words"] > MAX_REPEAT_PERCENT * doc["n_words"]
        )
        return doc.withField(
            "base_failed", (doc["n_words"] < MIN_WORDS) | is_repetitive
        )

    return _let(_let(_let(sanitize_text(), tokenize), add_counts), add_base_check)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Window strings are only built for texts with duplicate window hashes, as most texts have none.
    """

    def build_window(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return F.struct(text.alias("text"), start.alias("n"))

    def combine_hashes(hashes: Column, width: int) -> Column:
        shifted = F.slice(hashes, width + 1, F.size(hashes))
        return F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = _let(hashes, partial(combine_hashes, width=2**power))
    may_repeat = (F.size(words) > REPEAT_WINDOW) & (
        F.size(F.array_distinct(hashes)) < F.size(words)
    )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1), build_window
    )
    n_covered = _let(
        _let(F.sort_array(windows), _repeated_window_starts), _count_covered_words
    )
    return F.when(may_repeat, n_covered).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        return window["text"].isin(
            F.get(ordered, i - 1)["text"], F.get(ordered, i + 1)["text"]
        )

    return F.sort_array(F.filter(ordered, has_duplicate)["n"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at ``starts``, which must be sorted."""
    gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
    return F.aggregate(
        gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    The optimizer might otherwise inline the expression into a per-word loop.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
