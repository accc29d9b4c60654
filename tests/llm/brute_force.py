"""Brute-force reference implementations of the LLM data operators."""

from collections import Counter, defaultdict
from itertools import groupby

from tests.llm.samples import split_words

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def components(edges) -> dict:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def label_components(ids: list, edges: list[tuple[int, int]]) -> list[tuple]:
    """Return each row's component id (smallest reachable id) and degree, given edges between row indices."""
    roots = components(edges)
    degrees = Counter(row for edge in edges for row in edge)
    component_ids = {
        root: min(ids[row] for row in roots if roots[row] == root)
        for root in set(roots.values())
    }
    return [
        (component_ids[roots[row]] if row in roots else ids[row], degrees[row])
        for row in range(len(ids))
    ]


def jaccard_groups(rows: list[tuple], width: int = 5, percent: int = 75) -> list[tuple]:
    doc_words = [split_words(text) for _, text in rows]
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in doc_words
    ]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and sets[i]
    ]
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a in valid_indices
        for b in valid_indices
        if a < b
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, len(shingles), *result)
        for doc_id, shingles, result in zip(ids, sets, label_components(ids, edges))
    ]


def find_true_runs(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run) for flag, run in groupby(range(len(mask)), mask.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def without_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        drop_mask, span_end = [], 0
        for i in range(len(text)):
            span_end = (
                i + min_length
                if counts.get(text[i : i + min_length], 0) > 1
                else span_end
            )
            drop_mask.append(i < span_end)
        results.append(
            (
                doc_id,
                len(text),
                find_true_runs(drop_mask),
                bytes(b for b, drop in zip(text, drop_mask) if not drop),
            )
        )
    return results


def contamination(
    rows: list[tuple], benchmark_items: list[tuple], width: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_words(text, ALPHANUMERIC)
        for i in range(max(len(words) - width + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[i : i + width])].add(item_id)
    results = []
    for doc_id, text in rows:
        words, hits, matched_ids = split_words(text, ALPHANUMERIC), set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in item_ids_by_ngram:
                    hits.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                item_ids,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results
