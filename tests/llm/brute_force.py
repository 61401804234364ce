"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def _ascii_lower(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def runs(words, width):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def remove_repeated_spans(texts, length):
    """Return the removed spans and the remaining bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        doc[start : start + length]
        for doc in encoded.values()
        for start in range(len(doc) - length + 1)
    )
    result = {}
    for doc_id, doc in encoded.items():
        removal_mask = bytearray(len(doc))
        for start in range(len(doc) - length + 1):
            if counts[doc[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(doc, removal_mask) if not is_removed
        )
    return result


def find_jaccard_components(texts, width=5, threshold=Fraction(4, 5)):
    """Return each document's distinct shingle count and the smallest ID in its connected component."""
    shingles = {
        doc_id: runs(spaced_words(text), width) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= threshold * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }


def find_phrase_matches(texts, phrases, slop=0):
    """Return all (doc_id, phrase_id, start, end) matches, using the earliest end for each start."""
    matches = set()
    for doc_id, text in texts.items():
        words = alphanumeric_words(text)
        for phrase_id, terms in phrases.items():
            for start in (
                start for start, word in enumerate(words) if word == terms[0]
            ):
                for end in range(
                    start + len(terms), min(start + len(terms) + slop, len(words)) + 1
                ):
                    window = iter(words[start:end])
                    if all(term in window for term in terms):
                        matches.add((doc_id, phrase_id, start, end))
                        break
    return matches


def measure_contamination(texts, items, width=13):
    """Return each document's word count, matched word count and matching benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in runs(alphanumeric_words(text), width):
            items_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_items - {None}),
        )
    return result


def compute_unigram_scores(texts, training_ids):
    """Return each document's token count, in-vocabulary token count and add-one smoothed log10 probability."""
    tokens = {doc_id: [*spaced_words(text), None] for doc_id, text in texts.items()}
    counts = Counter(token for doc_id in training_ids for token in tokens[doc_id])
    total = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(doc),
            sum(token in counts for token in doc),
            sum(math.log10((counts[t] + 1) / total) for t in doc),
        )
        for doc_id, doc in tokens.items()
    }


def find_known_format_secrets(text):
    """Return (kind, start, end) for each secret in a known format, sorted by start, then by format order."""
    formats = (
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in formats
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_prefix_trie(turns, forks):
    """Return the trie nodes as sorted tuples.

    The last field lists the IDs of the conversations that end at the node. ``forks`` maps
    ``conv_id`` to ``(base_id, prefix_len)``.
    """
    turns_by_conv = defaultdict(list)
    normalized = [
        (turn is not None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in turns
    ]
    for *_, role, text, conv_id in sorted(
        row for row in normalized if row[-1] is not None
    ):
        turns_by_conv[conv_id].append((role, text))
    paths = {
        conv_id: tuple(conv_turns) for conv_id, conv_turns in turns_by_conv.items()
    }
    paths |= {
        conv_id: (
            *turns_by_conv[base_id][:prefix_len],
            *turns_by_conv[conv_id][prefix_len:],
        )
        for conv_id, (base_id, prefix_len) in forks.items()
    }
    ids_by_node = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_node[path[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_node if node)
    leaf_counts, saved_words = Counter(), Counter()
    for node, conv_ids in ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_words[node[:depth]] += (
                (len(conv_ids) - 1) * len(spaced_words(node[-1][1])) if node else 0
            )
    return sorted(
        (
            conv_ids[0],
            len(node),
            ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
        )
        + (
            saved_words[node],
            ",".join(str(conv_id) for conv_id in conv_ids if paths[conv_id] == node),
        )
        for node, conv_ids in ids_by_node.items()
    )
