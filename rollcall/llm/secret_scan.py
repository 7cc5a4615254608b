"""Detect and redact credentials.

The trigram index is partitioned by document: each task indexes its own texts, evaluates every
rule's query against the posting lists, and runs the rule only on the resulting candidates. There
is no shuffle, so a trigram that occurs in most documents does not become a hot key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import batched_text_udf, sanitize_text, with_struct_fields
from rollcall.llm.texts import Texts
from rollcall.llm.trigrams import TrigramIndex, build_trigram_query, trigrams_of

_INDEX_CHUNK_BYTES = 2**21
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    Matches are leftmost and non-overlapping. Those whose ``group`` is shorter than ``min_length``
    are ignored.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The publicly documented formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}-----|(?:\s+[A-Za-z0-9+/=]{40,})*)",
    ),
    Rule(
        "github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?a)(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?ai)\bauthorization: *(?:bearer|basic) +[\w.~+/=-]{16,}"),
    Rule("url_login", r"://[^\s/:@]{1,128}:[^\s/@]{3,256}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Findings are sorted by start, then by rule order, and may overlap across rules. Offsets are
    zero-based code point positions, with the end exclusive. Null or empty text has no findings.
    Texts are never truncated, and duplicate rows are preserved.
    """
    result_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    secrets = batched_text_udf(_Scanner(rules).find, result_type, _INDEX_CHUNK_BYTES)(
        sanitize_text()
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace the secrets that :func:`find_secrets` detects in ``text`` with ``marker``.

    Overlapping findings share one marker. Null text stays null, and all rows and other columns
    are preserved.
    """
    scanner = _Scanner(rules)

    def redact(texts: Texts) -> pa.Array:
        return pa.array(
            [_redact_spans(*result, marker) for result in scanner.scan(texts)],
            pa.string(),
        )

    redacted = batched_text_udf(redact, "string", _INDEX_CHUNK_BYTES)(sanitize_text())
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.queries = {
            rule: build_trigram_query(re.compile(rule.pattern)) for rule in rules
        }
        self.trigrams = set().union(*map(trigrams_of, self.queries.values()))

    def scan(self, texts: Texts) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
        index = TrigramIndex(texts, self.trigrams)
        strings = [text.decode() for text in texts]
        findings = [[] for _ in strings]
        for rule, query in self.queries.items():
            for row in index.candidates(query).tolist():
                findings[row] += (
                    (rule.kind, *span) for span in rule.spans(strings[row])
                )
        return zip(
            strings, (sorted(spans, key=lambda span: span[1]) for spans in findings)
        )

    def find(self, texts: Texts) -> pa.Array:
        return pa.array([spans for _, spans in self.scan(texts)], pa.list_(_SPAN_TYPE))


def _redact_spans(text: str, spans: list[tuple[str, int, int]], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
