import random
import re
from collections import Counter

from pyspark.sql import functions as F

from rollcall.llm import jobs
from rollcall.llm.quality_rules import Rule, apply_rules, greedy_rule_order, order_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    records,
    stored,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "🙂\t", "#\r\n", "\n", " \x1f"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        make_random_text(1, 150_000) + " " + make_random_text(1, 30),
        "b " * 100_000,
    ]
    rows = records(apply_rules(documents(spark, texts)).drop("text"))
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == list(
        map(brute_force, texts)
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic low-quality examples derived from one clean text.
    words = make_random_text(1, 60).split()
    lines = [" ".join(words[n : n + 6]) for n in range(0, 60, 6)]
    cases = {
        None: "\n".join(lines),
        "base": lines[0],
        "symbols": "## ".join(words),
        "word_length": " ".join(word * 5 for word in words),
        "repeated_lines": "\nagain\n".join(lines),
        "capitals": " ".join(words).upper(),
        "exclamations": "! ".join(words),
        "words_without_letters": " 12 ".join(words),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
        "placeholder": " ".join(["Lorem ipsum dolor", *words]),
    }
    rows = records(apply_rules(documents(spark, list(cases.values()))))
    assert [(row["rejected_by"], row["kept"]) for row in rows] == [
        (r, r is None) for r in cases
    ]


def test_rules_are_ranked_on_rows_not_rejected_by_earlier_rules():
    counts = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert greedy_rule_order(counts, costs=[2, 1, 5]) == [1, 2, 0]


def test_rules_are_ordered_by_measured_cost_and_selectivity(spark):
    def has_even_checksum(text):
        return F.crc32(text) % 2 == 0

    def hash_repeatedly(text):
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(3000)), text, lambda acc, _: F.sha2(acc, 256)
        )

    rules = [
        Rule("useless", lambda doc: doc["n_words"] < 0),
        Rule("dear", lambda doc: has_even_checksum(hash_repeatedly(doc["text"]))),
        Rule("cheap", lambda doc: has_even_checksum(doc["text"])),
    ]
    docs = documents(spark, [make_random_text(n, 30) for n in range(200)])
    assert [rule.name for rule in order_rules(docs, rules, 150)] == [
        "cheap",
        "dear",
        "useless",
    ]


def test_rules_are_not_evaluated_for_rejected_documents(spark):
    raising_rule = Rule("trap", lambda doc: F.raise_error(doc["text"]).isNull())
    assert (
        records(apply_rules(documents(spark, ["short"]), [raising_rule]))[0][
            "rejected_by"
        ]
        == "base"
    )


def test_job_matches_labels_without_python_udfs_or_shuffle(spark, medium_dir):
    result = jobs.rule_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Exchange", str(result._jdf.queryExecution().executedPlan())
    )
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in stored(medium_dir, "labels")
    ]
    is_correct = [
        row["kept"] == bool(quality)
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
