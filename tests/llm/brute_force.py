"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import tiktoken

from orderstrata.llm.bpe import Vocabulary

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    count = max(len(tokens) - width + 1, 1) if tokens else 0
    return {tuple(tokens[start : start + width]) for start in range(count)}


def roots(nodes: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in parent}


def near_duplicate_rows(
    texts: dict[int, str | None], width: int, threshold_percent: int = 80
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows using exact Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    components = roots(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, repeated lines and words, and flag low quality."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def local_alignment_score(query: Sequence, target: Sequence) -> int:
    scores = [[0] * (len(target) + 1) for _ in range(len(query) + 1)]
    for i, query_token in enumerate(query, 1):
        for j, target_token in enumerate(target, 1):
            diagonal = scores[i - 1][j - 1] + (2 if query_token == target_token else -1)
            scores[i][j] = max(0, diagonal, scores[i - 1][j] - 1, scores[i][j - 1] - 1)
    return max(map(max, scores))


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def find_duplicate_lines(
    texts: Iterable[str | None], block_chars: int
) -> list[list[int]]:
    """Return each text's line numbers in blocks of at least ``block_chars`` seen in prior texts."""
    occurrences = defaultdict(list)
    duplicates_per_text = []
    for text in texts:
        trimmed = [line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")]
        line_numbers = [number for number, line in enumerate(trimmed) if line]
        lines = [trimmed[number] for number in line_numbers]
        duplicates = set()
        for start, line in enumerate(lines):
            for earlier_lines, position in occurrences[line]:
                end = start
                while (
                    end < len(lines)
                    and position < len(earlier_lines)
                    and lines[end] == earlier_lines[position]
                ):
                    end, position = end + 1, position + 1
                if sum(map(len, lines[start:end])) >= block_chars:
                    duplicates.update(
                        range(line_numbers[start], line_numbers[end - 1] + 1)
                    )
        for position, line in enumerate(lines):
            occurrences[line].append((lines, position))
        duplicates_per_text.append(sorted(duplicates))
    return duplicates_per_text
