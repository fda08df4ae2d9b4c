"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def sha256(content: str | bytes | None) -> str:
    content = content or b""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's maximal spans covered by repeated substrings and its remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[i : i + length]) for t in encoded for i in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(text, mask) if not masked))
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_groups(rows: list[tuple], width: int = 5, percent: int = 80) -> list[tuple]:
    """Return the ID, shingle count, component ID and link count for each ``(doc_id, text)``."""
    sets = [shingles(text, width) for _, text in rows]
    components, n_links = list(range(len(rows))), Counter()
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            n_links.update([a, b])
            components = [
                components[a] if root == components[b] else root for root in components
            ]
    ids_by_root = defaultdict(list)
    for root, (doc_id, _) in zip(components, rows):
        ids_by_root[root] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            len(sets[i]),
            min(ids_by_root[components[i]], default=None),
            n_links[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def base_phrases(text: str | None) -> tuple:
    """Return the word count, base phrase match count, first and last match offsets, and labels."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    matches = [
        (i, label)
        for phrase, label in _BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def overlaps(
    doc: list[str], item: list[str], window: int, max_substitutions: int
) -> list[tuple]:
    """Return the document offset, item offset and length of every maximal overlap."""
    matches = []
    for shift in range(-len(item), len(doc)):
        covered = set()
        for pos in range(max(shift, 0), min(len(doc), len(item) + shift) - window + 1):
            pairs = zip(doc[pos : pos + window], item[pos - shift :])
            if sum(left != right for left, right in pairs) <= max_substitutions:
                covered.update(range(pos, pos + window))
        for _, run in groupby(
            enumerate(sorted(covered)), key=lambda pair: pair[1] - pair[0]
        ):
            positions = [pos for _, pos in run]
            matches.append((positions[0], positions[0] - shift, len(positions)))
    return matches
