"""Multi-keyword search with a per-character cost that is independent of the keyword count.

Spark has no multi-pattern search, so this is an Arrow UDF. Source text and names are highly
repetitive, so each distinct token in a batch is scanned once with an Aho-Corasick automaton. Only
keywords that differ from their literal anchor, such as those with wildcards or whitespace, are then
verified against their candidate rows with a regex.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogsift.functions.collation import keyword_forms
from catalogsift.functions.patterns import regex_parts

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ANCHOR_CHARS = 16

# Maps a keyword to its folded forms, indexed by collation rule.
KeywordFormsFn = Callable[[str], list[str]]


class _Pattern(NamedTuple):
    """A folded keyword form, with a mask of applicable rules and an optional verification regex."""

    keyword: str
    applies: np.ndarray
    regex: str | None


def keywords_in(
    folded: Column | str,
    rule: Column | str,
    keywords: Sequence[str],
    forms_fn: KeywordFormsFn = keyword_forms,
) -> Column:
    """Return an array of the keywords found in a value folded by ``rule``; empty for null input."""
    matcher = _build_matcher(keywords, forms_fn)

    @F.arrow_udf("array<string>")
    def find_keywords(values: pa.Array, rules: pa.Array) -> pa.Array:
        return matcher.search(values, rules.to_numpy())

    return find_keywords(folded, rule)


class _KeywordMatcher(NamedTuple):
    """An Aho-Corasick automaton over anchors, with per-anchor and unanchored patterns."""

    automaton: ahocorasick.Automaton
    anchored: list[list[_Pattern]]
    unanchored: list[_Pattern]

    def search(self, values: pa.Array, rules: np.ndarray) -> pa.ListArray:
        keywords, matched_rows = [], []
        for pattern, rows in self._candidates(values):
            rows = rows[pattern.applies[rules[rows]]]
            if pattern.regex is not None:
                is_match = pc.match_substring_regex(values.take(rows), pattern.regex)
                rows = rows[is_match.to_numpy(zero_copy_only=False)]
            keywords.append(pattern.keyword)
            matched_rows.append(rows)

        by_keyword = pa.array(matched_rows, pa.list_(pa.int64()))
        rows = by_keyword.flatten().to_numpy()
        order = rows.argsort(kind="stable")
        hits = pa.array(keywords, pa.string()).take(
            by_keyword.value_parent_indices().take(order)
        )
        return pa.ListArray.from_arrays(
            rows[order].searchsorted(np.arange(len(values) + 1)), hits
        )

    def _candidates(self, values: pa.Array) -> Iterator[tuple[_Pattern, np.ndarray]]:
        """Yield patterns with the row indices of the values that contain their anchor."""
        for pattern in self.unanchored:
            yield pattern, np.flatnonzero(values.is_valid())
        if not self.anchored:
            return
        tokens = pc.ascii_split_whitespace(values)
        encoded = tokens.flatten().dictionary_encode()
        anchors_by_token = [
            {anchor_id for _, anchor_id in self.automaton.iter(token)}
            for token in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        anchor_ids = pa.array(anchors_by_token, pa.list_(pa.int32())).take(
            encoded.indices
        )
        rows = tokens.value_parent_indices().take(anchor_ids.value_parent_indices())
        hits = pa.table({"anchor": anchor_ids.flatten(), "row": rows})
        grouped = hits.group_by("anchor", use_threads=False).aggregate(
            [("row", "distinct")]
        )
        for anchor_id, anchor_rows in zip(
            grouped["anchor"].to_pylist(), grouped["row_distinct"]
        ):
            for pattern in self.anchored[anchor_id]:
                yield pattern, anchor_rows.values.to_numpy()


def _build_matcher(
    keywords: Sequence[str], forms_fn: KeywordFormsFn = keyword_forms
) -> _KeywordMatcher:
    """Build a matcher, anchoring each pattern on its longest whitespace-free literal."""
    patterns_by_anchor = defaultdict(list)
    cached_array = cache(np.array)
    for keyword in keywords:
        forms = forms_fn(keyword)
        for form in dict.fromkeys(forms):
            anchor = max(re.split(r"[%_\s]", form), key=len)[:_ANCHOR_CHARS]
            regex = None if anchor == form else "(?s)" + ".*".join(regex_parts(form))
            rule_mask = cached_array(tuple(other == form for other in forms))
            patterns_by_anchor[anchor].append(_Pattern(keyword, rule_mask, regex))
    unanchored = patterns_by_anchor.pop("", [])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for anchor_id, anchor in enumerate(patterns_by_anchor):
        automaton.add_word(anchor, anchor_id)
    automaton.make_automaton()
    return _KeywordMatcher(automaton, list(patterns_by_anchor.values()), unanchored)
