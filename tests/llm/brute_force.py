"""The corpus operators' results, computed in the plainest way."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def repeated_marks(sequences: list[Sequence], length: int) -> list[list[bool]]:
    """Marks the items of each sequence that lie in a window which occurs twice."""
    counts = Counter(window for items in sequences for window in windows(items, length))
    marks = [[False] * len(items) for items in sequences]
    for items, own in zip(sequences, marks):
        for start, window in enumerate(windows(items, length)):
            if counts[window] > 1:
                own[start : start + length] = [True] * length
    return marks


def unmarked(items: Sequence, marks: list[bool]) -> list:
    return [item for item, marked in zip(items, marks) if not marked]


def marked_runs(marks: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for marked, run in groupby(range(len(marks)), marks.__getitem__)
        if marked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def ngram_counts(texts: list[str | None], order: int) -> Counter:
    sequences = [tuple(words(text)) for text in texts]
    counts = Counter({(): sum(map(len, sequences))})
    counts.update(
        gram for own in sequences for n in range(order) for gram in windows(own, n + 1)
    )
    return counts


def backoff_score(
    text: str | None, counts: Counter, order: int, own=Counter()
) -> float:
    """The summed log score of a text under `counts` less `own`."""

    def score(gram: tuple) -> float:
        if not gram:
            return 1 / max(counts[()] - own[()], 1)
        seen = counts[gram] - own[gram]
        return (
            seen / (counts[gram[:-1]] - own[gram[:-1]])
            if seen
            else 0.4 * score(gram[1:])
        )

    sequence = tuple(words(text))
    ends = range(1, len(sequence) + 1)
    return sum(math.log(score(sequence[max(end - order, 0) : end])) for end in ends)


def without_repeated_lines(
    texts: list[str], min_run: int, min_words: int = 20, min_documents: int = 10
) -> list[str]:
    def runs_of(text: str) -> list[tuple[tuple[str, ...], int, int]]:
        contents = [line.strip(" \t\v\f\r") for line in text.split("\n")]
        filled = [at for at, content in enumerate(contents) if content]
        return [
            (tuple(contents[at] for at in numbers), numbers[0], numbers[-1] + 1)
            for length in range(1, min_run + 1)
            for numbers in windows(filled, length)
        ]

    holders = Counter(
        run for text in texts for run in {run for run, _, _ in runs_of(text)}
    )
    seen, shortened = set(), []
    for text in texts:
        lines = text.split("\n")
        deleted = [False] * len(lines)
        for run, start, end in runs_of(text):
            is_long = len(run) == min_run or len(words(" ".join(run))) >= min_words
            if run in seen and (is_long or holders[run] >= min_documents):
                deleted[start:end] = [True] * (end - start)
            seen.add(run)
        shortened.append("\n".join(unmarked(lines, deleted)))
    return shortened


def simhash(text: str | None) -> int:
    lowered = words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = windows(lowered, min(3, len(lowered))) if lowered else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def near_pairs(values: set[int], distance: int) -> set[tuple[int, int]]:
    pairs = combinations(sorted(values), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}


def components(
    nodes: set[int], links: set[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    component = {node: frozenset([node]) for node in nodes}
    for a, b in links:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    return component


def least_edit_distance(pattern: Sequence, text: Sequence) -> int:
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        above, row = row, [row[0] + 1]
        for at, other in enumerate(text):
            row.append(
                min(above[at] + (symbol != other), above[at + 1] + 1, row[at] + 1)
            )
    return min(row)


def capped_targets(
    sizes: dict, weights: dict, total: float, max_epochs: int = 3
) -> dict:
    """Share out the total by weight, and share again what exceeds a cap."""
    capped = {}
    while True:
        free = {
            name: weight
            for name, weight in weights.items()
            if name not in capped and weight
        }
        left = total - sum(capped.values())
        shares = {
            name: left * weight / sum(free.values()) for name, weight in free.items()
        }
        over = [
            name for name, share in shares.items() if share > max_epochs * sizes[name]
        ]
        if not over:
            return dict.fromkeys(sizes, 0.0) | capped | shares
        capped |= {name: max_epochs * sizes[name] for name in over}
