"""An inverted trigram index, with Boolean queries derived from regular expressions.

See Cox, "Regular expression matching with a trigram index" (2012). Trigrams are three bytes of
UTF-8 with A-Z lower-cased. A query may produce false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from rollcall.llm.texts import Texts

_MAX_ALTERNATIVES = 12
# Non-ASCII letters that match an ASCII letter under Unicode case-insensitive matching.
_CASE_FOLD_VARIANTS = {"i": "İı", "k": "\N{KELVIN SIGN}", "s": "ſ"}


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = bytes | AllOf | AnyOf
#: Matches every text; used for patterns with no required trigrams.
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a trigram query satisfied by every text that contains a match for ``pattern``."""
    return _as_query(
        _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


def trigrams_of(query: Query) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_of, query.parts))
    )


class TrigramIndex:
    """Maps each trigram in ``vocabulary`` to a sorted posting list of the texts containing it."""

    def __init__(self, texts: Texts, vocabulary: Iterable[bytes]):
        self.n_texts = len(texts)
        vocabulary = np.array(
            [int.from_bytes(trigram) for trigram in vocabulary], np.int64
        )
        is_prefix = np.zeros(2**16, bool)
        is_prefix[vocabulary >> 8] = True

        codes = texts.lower_ascii().codes
        bigrams = codes[:-2].astype(np.uint16) << 8 | codes[1:-1]
        positions = np.flatnonzero(is_prefix[bigrams] & texts.has_room(3)[:-2])
        trigrams = bigrams[positions].astype(np.int64) << 8 | codes[positions + 2]
        in_vocab = np.isin(trigrams, vocabulary)
        rows = np.searchsorted(texts.offsets, positions[in_vocab], "right") - 1
        self.trigrams, self.postings = np.divmod(
            np.unique(trigrams[in_vocab] * 2**32 + rows), 2**32
        )

    def candidates(self, query: Query) -> np.ndarray:
        if query == MATCH_ALL:
            return np.arange(self.n_texts)
        if isinstance(query, bytes):
            code = int.from_bytes(query)
            return self.postings[
                slice(*np.searchsorted(self.trigrams, [code, code + 1]))
            ]
        postings = sorted(map(self.candidates, query.parts), key=len)
        return reduce(
            np.intersect1d if isinstance(query, AllOf) else np.union1d, postings
        )


# A subpattern is described by either a small set of the strings it can match or a trigram query.
MatchInfo = set[bytes] | Query


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> MatchInfo:
    required, strings = [], {b""}
    for opcode, argument in nodes:
        match_info = _analyze_node(opcode, argument, flags)
        if not isinstance(match_info, set):
            required += [_as_query(strings), match_info]
            strings = {b""}
        elif len(strings) * len(match_info) > _MAX_ALTERNATIVES:
            required.append(_as_query(strings))
            strings = match_info
        else:
            strings = {left + right for left in strings for right in match_info}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyze_node(opcode, argument, flags: int) -> MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_character(chr(argument), flags)
        case syntax.RANGE if argument[1] - argument[0] < _MAX_ALTERNATIVES:
            return _analyze_alternation(
                _analyze_character(chr(n), flags)
                for n in range(argument[0], argument[1] + 1)
            )
        case syntax.IN:
            return _analyze_alternation(
                _analyze_node(*member, flags) for member in argument
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                _analyze_sequence(branch, flags) for branch in argument[1]
            )
        case syntax.SUBPATTERN:
            _, add_flags, del_flags, body = argument
            del_flags |= re.ASCII if add_flags & re.UNICODE else 0
            return _analyze_sequence(body, (flags | add_flags) & ~del_flags)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(body, flags)])
            prefix = _analyze_sequence(list(body) * min(min_repeats, 3), flags)
            return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
    return MATCH_ALL


def _analyze_character(char: str, flags: int) -> MatchInfo:
    if flags & re.ASCII or not flags & re.IGNORECASE:
        return {char.encode(errors="surrogatepass").lower()}
    if not char.isascii():
        return MATCH_ALL
    return {
        variant.encode()
        for variant in char.lower() + _CASE_FOLD_VARIANTS.get(char.lower(), "")
    }


def _analyze_alternation(branches: Iterable[MatchInfo]) -> MatchInfo:
    branches = list(branches)
    if all(isinstance(branch, set) for branch in branches):
        strings = set().union(*branches)
        return strings if len(strings) <= _MAX_ALTERNATIVES else _as_query(strings)
    return _any_of(map(_as_query, branches))


def _as_query(known: MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[n : n + 3] for n in range(len(text) - 2)) for text in known
    )


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
