"""Unoptimized, row-by-row reference implementations of the jobs in plain Python."""

import json
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import fmean

import numpy as np


def terms(text: str | None) -> list[str]:
    return [
        token
        for token in re.split("[ \t-\r]", (text or "").lower())
        if len(token) > 3 and token.isalpha()
    ]


def vocabulary(documents: list[list[str]], n_common: int = 300) -> dict[str, int]:
    """Return term counts in term id order, excluding the ``n_common`` most frequent terms."""
    counts = Counter(term for document in documents for term in document)
    return dict(
        sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[n_common:]
    )


def run_em_iteration(
    bags: list[Counter],
    doc_counts: list,
    term_counts: dict,
    doc_prior: float,
    term_prior: float,
):
    """Run one EM iteration and return the updated counts and the log-likelihood before the update."""
    totals = sum(term_counts.values()) + (term_prior - 1) * len(term_counts)
    new_doc_counts = []
    new_term_counts = defaultdict(float)
    log_likelihood = 0.0
    for bag, counts in zip(bags, doc_counts):
        mixture = (counts + doc_prior - 1) / (counts + doc_prior - 1).sum()
        new_doc_counts.append(np.zeros(len(totals)))
        for term, n in bag.items():
            joint = mixture * (term_counts[term] + term_prior - 1) / totals
            log_likelihood += n * math.log(joint.sum())
            new_doc_counts[-1] += n * joint / joint.sum()
            new_term_counts[term] += n * joint / joint.sum()
    return new_doc_counts, dict(new_term_counts), log_likelihood


def fit_em(
    documents: list[list[str]],
    initial_weights: dict,
    iterations: int,
    doc_prior: float = 6,
    term_prior: float = 1.1,
):
    """Run EM from ``initial_weights``, whose keys define the vocabulary.

    Return the document-topic counts, the term-topic counts and the log-likelihood history.
    """
    topic_probs = {
        term: np.array(weights) / sum(weights)
        for term, weights in initial_weights.items()
    }
    zeros = 0 * next(iter(topic_probs.values()))
    bags = [
        Counter(term for term in document if term in initial_weights)
        for document in documents
    ]
    doc_counts = [
        sum((n * topic_probs[term] for term, n in bag.items()), zeros) for bag in bags
    ]
    term_counts = {
        term: n * topic_probs[term] for term, n in sum(bags, Counter()).items()
    }
    log_likelihoods = []
    for iteration in range(iterations + 1):
        *updated, log_likelihood = run_em_iteration(
            bags, doc_counts, term_counts, doc_prior, term_prior
        )
        log_likelihoods.append(log_likelihood)
        if iteration < iterations:
            doc_counts, term_counts = updated
    return doc_counts, term_counts, log_likelihoods


@np.vectorize
def digamma(value: float) -> float:
    """Approximate digamma by a central difference of log-gamma, shifting the argument away from the pole."""
    shifted, step = value + 20, (value + 20) * 1e-5
    slope = (math.lgamma(shifted + step) - math.lgamma(shifted - step)) / (2 * step)
    return slope - sum(1 / (value + shift) for shift in range(20))


class Model:
    def __init__(self, weights: dict[str, list[float]], prior: float = 6):
        self.weights = {term: np.array(row) for term, row in weights.items()}
        self.prior = prior
        self.totals = sum(self.weights.values())

    @classmethod
    def from_tables(cls, vocab_rows: list[dict], term_rows: list[dict]) -> "Model":
        def is_valid(row: list) -> bool:
            return len(row) == 10 and all(
                weight is not None and 0 < weight < math.inf for weight in row
            )

        weights_by_id = {
            row["term_id"]: row["topic_weights"]
            for row in term_rows
            if is_valid(row["topic_weights"])
        }
        return cls(
            {
                row["term"]: weights_by_id[row["term_id"]]
                for row in vocab_rows
                if row["term_id"] in weights_by_id
            }
        )

    def known(self, text: str | None) -> list[str]:
        return [term for term in terms(text) if term in self.weights]

    def mixture(self, tokens: list[str]) -> np.ndarray:
        if not tokens:
            return 0 * self.totals
        expected_log_beta = digamma(
            np.array([self.weights[term] for term in tokens])
        ) - digamma(self.totals)
        weights = np.ones(len(self.totals))
        prev_weights = 0
        while np.abs(weights - prev_weights).max() > 1e-9 * weights.sum():
            logits = expected_log_beta + digamma(weights)
            phi = np.exp(logits - logits.max(axis=1, keepdims=True))
            weights, prev_weights = (
                self.prior + (phi / phi.sum(axis=1, keepdims=True)).sum(axis=0),
                weights,
            )
        return weights / weights.sum()

    def shares(self, tokens: list[str]) -> dict[str, np.ndarray]:
        topic_bias = digamma(
            self.mixture(tokens) * (len(tokens) + self.prior * len(self.totals))
        ) - digamma(self.totals)
        logits = {
            term: topic_bias + digamma(self.weights[term]) for term in set(tokens)
        }
        return {
            term: np.exp(row - np.logaddexp.reduce(row)) for term, row in logits.items()
        }

    def log_likelihood(self, mixture: np.ndarray, tokens: list[str]) -> float:
        return float(
            sum(
                math.log((mixture * self.weights[term] / self.totals).sum())
                for term in tokens
            )
        )


def overlap_ratio(top_terms: list, documents: list[list[str]]) -> float:
    """Return the mean Jaccard similarity of top terms' document sets within topics, divided by the overall mean."""
    postings = {row.term: set() for row in top_terms}
    for doc_index, document in enumerate(documents):
        for term in postings.keys() & document:
            postings[term].add(doc_index)

    def jaccard(a: set, b: set) -> float:
        return len(a & b) / max(len(a | b), 1)

    pairs = [
        (a.topic == b.topic, jaccard(postings[a.term], postings[b.term]))
        for a, b in combinations(top_terms, 2)
    ]
    return fmean(value for same_topic, value in pairs if same_topic) / fmean(
        value for _, value in pairs
    )


def parse_json_object(text: str | None, float_type: type = Decimal) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_float=float_type, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def json_type(value) -> str | None:
    if isinstance(value, list):
        return next(filter(None, map(json_type, value)), None)
    return {
        str: "text",
        bool: "boolean",
        dict: "object",
        int: "long",
        Decimal: "float",
    }.get(type(value))


def is_accepted(write: dict | None) -> bool:
    def is_null_or_type(value, *types: type) -> bool:
        return value is None or type(value) in types

    return (
        write is not None
        and is_null_or_type(write.get("status"), str)
        and is_null_or_type(write.get("category"), str)
        and is_null_or_type(write.get("view_count"), int)
        and -(2**63) <= (write.get("view_count") or 0) < 2**63
        and is_null_or_type(write.get("score"), int, float)
        and is_null_or_type(write.get("tags"), list)
        and all(is_null_or_type(tag, str) for tag in write.get("tags") or [])
        and is_null_or_type(write.get("meta"), dict)
        and all(
            is_null_or_type((write.get("meta") or {}).get(name), str)
            for name in ("region", "editor")
        )
    )


def deep_merge(document: dict, write: dict) -> None:
    for name, value in write.items():
        if isinstance(value, dict):
            document[name] = (
                dict(document[name]) if isinstance(document.get(name), dict) else {}
            )
            deep_merge(document[name], value)
        else:
            document[name] = value


def apply_upserts(
    snapshot: list[dict], log: list[dict], accepts=is_accepted
) -> dict[tuple, dict]:
    documents = {(row["index_name"], row["doc_id"]): dict(row) for row in snapshot}
    for row in sorted(log, key=lambda row: row["seq"]):
        if accepts(write := parse_json_object(row["payload"], float)):
            deep_merge(
                documents.setdefault((row["index_name"], row["doc_id"]), {}), write
            )
    return documents


def values_at(value, path: list[str]) -> list:
    if isinstance(value, list):
        return [item for element in value for item in values_at(element, path)]
    if path:
        return (
            values_at(value.get(path[0]), path[1:]) if isinstance(value, dict) else []
        )
    return [value]


def replay_change_log(
    table: list[dict], log: list[dict]
) -> tuple[dict[int, dict], dict[int, str], dict[int, int]]:
    """Return the final tasks by key, plus the rejection reasons and generated keys by ``change_seq``."""
    tasks = {row["task_id"]: dict(row) for row in table}
    rejection_reasons = {}
    generated_keys = {}
    max_key = max(
        (row["task_id"] for row in table + log if row["task_id"] is not None), default=0
    )
    writable_cols = {
        "source_id",
        "kind",
        "task_state",
        "priority",
        "task_cost",
        "params",
        "resume_data",
    }
    for seq, change in sorted({row["change_seq"]: row for row in log}.items()):
        op, key = change["op"], change["task_id"]
        values = {
            name: change[name] for name in writable_cols & set(change["set_cols"] or [])
        }
        if values.get("params") is not None:
            values["params"] = json.dumps(
                values["params"], separators=(",", ":"), ensure_ascii=False
            )
        if op == "insert" and key is None:
            key = generated_keys[seq] = max_key + len(generated_keys) + 1
        if op not in ("insert", "update", "delete"):
            rejection_reasons[seq] = "unknown operation"
        elif key is None:
            rejection_reasons[seq] = "missing key"
        elif op == "insert" and key in tasks:
            rejection_reasons[seq] = "key taken"
        elif op == "insert":
            tasks[key] = {
                **dict.fromkeys(writable_cols),
                **values,
                "task_id": key,
                "created_at": change["issued_at"],
            }
        elif op == "delete":
            tasks.pop(key, None)
        elif key in tasks:
            tasks[key].update(values)
    return tasks, rejection_reasons, generated_keys
