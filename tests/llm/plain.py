"""Brute-force, single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from bondsieve.llm.byte_bpe import SPLIT_PATTERN
from tests.llm.corpus import Row

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(
    values: Sequence[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array([value % 2**64 for value in values], np.uint64)
    pairs = np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )
    return [(values[left], values[right]) for left, right in pairs]


def duplicate_byte_masks(rows: Iterable[Row], window: int) -> dict[int, np.ndarray]:
    """Return a mask per document ID marking the bytes covered by a previously seen window."""
    seen, masks = set(), {}
    for doc_id, text in sorted(
        {key: text for key, text in rows if key is not None}.items()
    ):
        data = (text or "").encode()
        masks[doc_id] = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                masks[doc_id][start : start + window] = True
            seen.add(data[start : start + window])
    return masks


def identifier_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(digits: list[int]) -> bool:
        weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda n: 16 <= len(extract_digits(n)) <= 19
            and passes_luhn(extract_digits(n)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda n: 8 <= len(extract_digits(n)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def load_tiktoken_encoder(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def nearest_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_id: int, count: int
) -> list[int]:
    scores = (vectors.astype(float) * vectors[ids == query_id].astype(float)).sum(
        axis=1
    )
    ranked_ids = ids[np.lexsort((ids, -scores))]
    return ranked_ids[ranked_ids != query_id][:count].tolist()


def hard_negatives(
    rows: Iterable[tuple], anchor_ids: Iterable[int], band: tuple[int, int] = (30, 90)
) -> list[tuple]:
    """Mine hard negatives by scoring each anchor against all valid (ID, vector, label) rows."""
    points = {
        vec_id: ([math.floor(256 * float(x)) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor_id in anchor_ids:
        anchor_vector, anchor_label = points[anchor_id]
        ranked = sorted(
            (-math.sumprod(anchor_vector, vector), vec_id, label == anchor_label)
            for vec_id, (vector, label) in points.items()
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        )
        negatives = [
            (vec_id, -score) for score, vec_id, same_label in ranked if not same_label
        ]
        for positive_id, positive_score in [
            (vec_id, -score) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            in_band = [
                row
                for row in negatives
                if band[0] * positive_score <= 100 * row[1] <= band[1] * positive_score
            ]
            for rank, (negative_id, score) in enumerate(in_band[:10], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triplets


def spelling_variants(counts: Mapping[str, int]) -> list[tuple]:
    """Return (word, correction, root, count, neighbour count, correction count) via single edits."""
    alphabet = set("".join(counts))
    neighbours, corrections = {}, {}
    for word, count in counts.items():
        edits = {
            word[:i] + letter + word[i + skipped :]
            for i in range(len(word) + 1)
            for letter in ("", *alphabet)
            for skipped in (0, 1)
        }
        neighbours[word] = sorted(
            (-counts[other], other) for other in (edits - {word}) & counts.keys()
        )
        if neighbours[word] and -neighbours[word][0][0] >= 10 * count:
            corrections[word] = neighbours[word][0][1]

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in counts.items()
    ]
