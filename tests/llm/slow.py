"""Brute-force reference implementations of the exact corpus operators. They share no code with the library."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WHITESPACE = " \t\n\x0b\x0c\r"


def lowered(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def tokenize_on_whitespace(text):
    return re.findall(f"[^{WHITESPACE}]+", lowered(text))


def shingles(words, size):
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def classes(sets, threshold_pct):
    """Return each set's connected component as indices, linking sets with Jaccard similarity >= `threshold_pct`%."""
    components = [{i} for i in range(len(sets))]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and components[i] is not components[j]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return components


def find_near_duplicates(rows, shingle_size, threshold_pct):
    shingle_sets = [
        shingles(tokenize_on_whitespace(text), shingle_size) for _, text in rows
    ]
    for (doc_id, _), doc_shingles, component in zip(
        rows, shingle_sets, classes(shingle_sets, threshold_pct)
    ):
        component_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(doc_shingles), component_id, component_id == doc_id


def common_lines(rows, min_chars, min_documents, select_canonical):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in lowered(text).split("\n"):
            doc_ids_by_line[line.strip(WHITESPACE)].add(doc_id)

    def should_keep(doc_id, line):
        key = lowered(line).strip(WHITESPACE)
        return (
            len(key) < min_chars
            or len(doc_ids_by_line[key]) < min_documents
            or doc_id == select_canonical(doc_ids_by_line[key] - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def remove_repeated_bytes(rows, size):
    contents = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        content[pos : pos + size]
        for content in contents
        for pos in range(len(content) - size + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        drop_mask = bytearray(len(content))
        for pos in range(len(content) - size + 1):
            if ngram_counts[content[pos : pos + size]] > 1:
                drop_mask[pos : pos + size] = b"\1" * size
        spans = [
            list(offsets)
            for removed, offsets in groupby(range(len(content)), drop_mask.__getitem__)
            if removed
        ]
        retained_bytes = bytes(
            byte for byte, removed in zip(content, drop_mask) if not removed
        )
        yield doc_id, len(content), sum(drop_mask), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), retained_bytes


def benchmark_overlap(rows, items, window_words, slop):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    phrases = [
        (item_id, phrase)
        for item_id, text in items
        for phrase in shingles(tokenize(text), window_words)
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, phrase in (
            entry
            for word_set in [set(words)]
            for entry in phrases
            if word_set >= set(entry[1])
        ):
            for start in range(len(words) - len(phrase) + 1):
                if all(
                    word in words[max(pos - slop, 0) : pos + slop + 1]
                    for pos, word in enumerate(phrase, start)
                ):
                    hit_positions.update(range(start, start + len(phrase)))
                    matched_ids.add(item_id)
        item_ids = tuple(sorted(str(item_id) for item_id in matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def find_high_confidence_pii(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    detectors = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
