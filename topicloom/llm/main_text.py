"""Main-text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words have positive scores and tags have negative scores, so the word-dense article is the contiguous span with the
highest sum, which one linear scan finds. The scores are naive Bayes log-odds learned from labelled pages: how much
more often a token kind occurs inside an article than outside. They are learned for three contexts (``setting``):
inside the page's declared article element, outside that element, or on a page that declares no article.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, make_valid_utf8

from topicloom.llm.batches import (
    limit_arrow_batch_size,
    make_text_udf,
    split_text_batches,
)
from topicloom.llm.html_tokens import FURNITURE, LINKED_WORD, WORD, Token, tokenize_html

Weights = Mapping[tuple[str, str], float]

INSIDE = "inside"
OUTSIDE = "outside"
UNDECLARED = "undeclared"

# Prior token scores. Tags that structure prose get a small penalty, and all other tags a larger one.
_PRIOR_SCORES = {WORD: 1.0, LINKED_WORD: 0.1, FURNITURE: -1.0}
_PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 inline p pre".split())
_PROSE_TAG_SCORE, _OTHER_TAG_SCORE = -0.1, -2.0
# The weight of the prior as a token pseudocount, and the minimum absolute value of a score.
_PRIOR_TOKENS = 5
_LEAST_SCORE = 0.001


def max_scoring_span(scores: Sequence[float]) -> slice:
    """Return the earliest maximum-sum span (Kadane's algorithm), or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, position + 1)
            best_sum = running_sum
    return best_span


def learn_weights(pages: DataFrame, label: str | None = None) -> Weights:
    """Learn a score for each (context, token kind) pair from all labelled pages.

    ``label`` names a column with the ground-truth article text. Pages without a label fall back to the declared
    article element with the most words, if any. Every labelled page is also counted in the ``UNDECLARED`` context,
    which trains the scores for pages that declare no article. The set of token kinds is fixed, so the counts
    collected to the driver are small. Null pages are ignored, and the prior scores apply if there are no labels.
    """

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in split_text_batches(batches):
            for html, article in zip(
                batch["text"].to_pylist(), batch["article"].to_pylist()
            ):
                _count_tokens(tokenize_html(html), article, counts)
        if counts:
            columns = [pa.array(column) for column in (*zip(*counts), counts.values())]
            yield pa.record_batch(columns, ["setting", "kind", "in_article", "n"])

    label_col = make_valid_utf8(label) if label else lit(None).cast("string")
    df = limit_arrow_batch_size(pages).select(
        make_valid_utf8("html").alias("text"), label_col.alias("article")
    )
    df = df.mapInArrow(
        count_partition_tokens,
        "setting string, kind string, in_article boolean, n long",
    )
    count_rows = (
        df.groupBy("setting", "kind")
        .pivot("in_article", [True, False])
        .sum("n")
        .fillna(0)
        .collect()
    )
    total_in, total_out = (
        1 + sum(row[index] for row in count_rows if row.setting == UNDECLARED)
        for index in (2, 3)
    )
    weights = {}
    for context, kind, n_in, n_out in count_rows:
        smoothing = 1 / (total_in + total_out)
        log_odds = math.log(
            (n_in / total_in + smoothing) / (n_out / total_out + smoothing)
        )
        data_weight = (n_in + n_out) / (n_in + n_out + _PRIOR_TOKENS)
        score = data_weight * log_odds + (1 - data_weight) * _prior_score(context, kind)
        weights[context, kind] = (
            max(score, _LEAST_SCORE)
            if kind in (WORD, LINKED_WORD)
            else min(score, -_LEAST_SCORE)
        )
    return weights


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the article from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, adverts, forms, comments and other boilerplate are removed even from within the article. Whitespace
    within a block is collapsed to one space, and blocks are joined by newlines. A page that is null or has no
    words yields an empty string, and ties between spans go to the earliest. Null and duplicate ids are passed
    through, other columns are ignored, and empty input produces an empty result.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_main_text(tokenize_html(html), weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    text = make_text_udf(extract_batch, "string")(make_valid_utf8("html"))
    extracted = limit_arrow_batch_size(pages).select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _prior_score(context: str, kind: str) -> float:
    if context == INSIDE:
        return _PRIOR_SCORES[WORD] if kind in (WORD, LINKED_WORD) else -_LEAST_SCORE
    return _PRIOR_SCORES.get(
        kind, _PROSE_TAG_SCORE if kind.strip("</>") in _PROSE_TAGS else _OTHER_TAG_SCORE
    )


def _declared_article_span(tokens: list[Token]) -> slice | None:
    """Return the span of the declared article with the most words, or None if absent or likely just a teaser."""
    word_counts = Counter()
    for token in tokens:
        word_counts[token.article] += token.count * (token.kind == WORD)
    n_undeclared = word_counts.pop(0, 0)
    if not word_counts or 5 * max(word_counts.values()) <= n_undeclared:
        return None
    largest_article = max(word_counts, key=word_counts.get)
    positions = [
        position
        for position, token in enumerate(tokens)
        if token.article == largest_article
    ]
    return slice(positions[0], positions[-1] + 1)


def _token_contexts(tokens: list[Token], declared: slice | None) -> list[str]:
    if declared is None:
        return [UNDECLARED] * len(tokens)
    return [
        INSIDE if declared.start <= position < declared.stop else OUTSIDE
        for position in range(len(tokens))
    ]


def _count_tokens(tokens: list[Token], article: str | None, counts: Counter) -> None:
    declared_span = labelled_span = _declared_article_span(tokens)
    if article is not None:
        article = " ".join(article.split())
        signs = [
            (" ".join(token.text.split()) in article) * 2 - 1 if token.text else 0
            for token in tokens
        ]
        labelled_span = max_scoring_span(
            [sign * token.count for sign, token in zip(signs, tokens)]
        )
    if labelled_span is not None:
        for position, (token, token_context) in enumerate(
            zip(tokens, _token_contexts(tokens, declared_span))
        ):
            for context in {token_context, UNDECLARED}:
                counts[
                    context,
                    token.kind,
                    labelled_span.start <= position < labelled_span.stop,
                ] += token.count


def _main_text(tokens: list[Token], weights: Weights) -> str:
    keys = zip(
        _token_contexts(tokens, _declared_article_span(tokens)),
        (token.kind for token in tokens),
    )
    scores = [
        token.count * (weights.get(key) or _prior_score(*key))
        for token, key in zip(tokens, keys)
    ]
    token_runs = groupby(
        tokens[max_scoring_span(scores)], lambda token: token.ends_block
    )
    blocks = (
        " ".join("".join(token.text for token in run).split()) for _, run in token_runs
    )
    return "\n".join(filter(None, blocks))
