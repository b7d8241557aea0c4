"""Brute-force reference implementations of the operators over ``(id, text)`` rows."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def passes_luhn(digits):
    doubled = "".join(str(int(digit) << i % 2) for i, digit in enumerate(digits[::-1]))
    return sum(map(int, doubled)) % 10 == 0


def find_plain_identifiers(text):
    for match in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text
    ):
        yield "email", *match.span()
    for match in re.finditer(r"[0-9]+(\.[0-9]+){3}", text):
        if max(map(int, match[0].split("."))) <= 255:
            yield "ip", *match.span()
    for match in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        if 13 <= len(digits := re.sub(r"\D", "", match[0])) <= 19 and passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"\D", "", match[0])) <= 15:
            yield "phone", *match.span()


def find_repeated_spans(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in encoded_docs]
    min_ranks = {}
    for rank, (_, data) in zip(ranks, encoded_docs):
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            min_ranks[window] = min(min_ranks.get(window, rank), rank)
    expected = Counter()
    for rank, (doc_id, data) in zip(ranks, encoded_docs):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_ranks[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id, len(data), spans, deduplicated] += 1
    return expected


def near_duplicates(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[i : i + width] for i in range(max(len(words) - width + 1, 1))} - {()}
        )
    clusters = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        ):
            clusters = [
                clusters[i] if label == clusters[j] else label for label in clusters
            ]
    expected = Counter()
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, clusters):
        ids = [
            row[0]
            for row, other in zip(rows, clusters)
            if other == label and row[0] is not None
        ]
        min_id = min(ids, default=None)
        expected[doc_id, len(shingles), min_id, doc_id == min_id] += 1
    return expected


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_contamination(rows, benchmark_items):
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            bool(hit_positions),
            tuple(sorted(matched_ids - {None})),
        ] += 1
    return expected


def find_spelling_groups(counts):
    alphabet = set("".join(counts))

    def find_neighbors(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {head + tail[1:] for head, tail in splits}
        for skip in (0, 1):
            edits |= {
                head + char + tail[skip:] for head, tail in splits for char in alphabet
            }
        return (edits & counts.keys()) - {word}

    neighbors = {word: find_neighbors(word) for word in counts}
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best is not None and counts[best] >= 5 * counts[word]:
            corrections[word] = best
    expected = Counter()
    for word, n in counts.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        expected[
            word, correction, root, n, len(neighbors[word]), counts.get(correction)
        ] += 1
    return expected


def classify_urls(rows):
    rules_longest_first = [
        ("example.org", "/en/1", "block"),
        ("example.org", "/es/", "block"),
        ("com", "/fr/", "allow"),
        ("com", "/de/", "block"),
        ("org", "/", "allow"),
    ]
    expected = Counter()
    for page_id, url in rows:
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "://")
        host, path = parts[1].lower(), parts[2]
        is_blocklisted = bool(
            re.search(r"\b(ads|adult|bets|casino|pills|spam)\b", host)
        )
        matching_rules = (
            (domain + path_prefix, action)
            for domain, path_prefix, action in rules_longest_first
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        )
        outcome = next(matching_rules, (None, "block" if is_blocklisted else "allow"))
        expected[page_id, host, path, *outcome, is_blocklisted] += 1
    return expected


def find_phrase_starts(words, terms, slop):
    for start, word in enumerate(words):
        following = words[start + 1 : start + len(terms) + slop]
        if word == terms[0] and tuple(terms[1:]) in combinations(
            following, len(terms) - 1
        ):
            yield start, words[start : start + len(terms)] == terms
