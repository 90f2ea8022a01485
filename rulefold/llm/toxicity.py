"""A toxicity classifier trained to be invariant to the identity terms in a sentence.

Abusive text often names its targets, so a naive classifier learns that identity terms themselves
are toxic. To counter this, each labelled sentence containing an identity term is paired with copies
that substitute other terms, and the difference between the two logits is penalised (counterfactual
logit pairing, Garg et al. 2019).

The model is a lasso logistic regression on word and stem frequencies. Stems let it generalize to
forms of an insult that are absent from the training data. It is fitted on a bounded sample and
scores the corpus in one pass without a shuffle.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.llm.batches import (
    hash_distinct,
    lookup_values,
    normalize_texts,
    split_words,
    iter_text_chunks,
)
from rulefold.llm.corpus import (
    select_id_and_text,
    sample_labelled_rows,
    materialize_step,
    clean_text_column,
)
from rulefold.llm.logistic import fit_lasso, sigmoid
from rulefold.llm.tally import Tally
from rulefold.operators.relational import broadcast_if_small
from rulefold.session import release

# English identity terms. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
)
THRESHOLD = 0.5

_SENTENCE_END = re.compile(r"[.!?\n]+")
_SWAPS_PER_SENTENCE = 3
# Fixed-length prefixes approximate a short and a long stem without a language-specific stemmer.
_STEM_LENGTHS = (4, 6)
# Smoothing term added to each text's word count, so one word in a very short text cannot dominate.
_LENGTH_PADDING = 30
_RIDGE = 0.002
_WILSON_Z_SCORE = 2
_EXAMPLE_SCHEMA = "label int, words array<bigint>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the intercept and the nonzero word and stem weights, indexed by hash."""

    intercept: float
    weights: pd.Series

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic, from the intercept alone if null or empty."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            margins = np.concatenate(
                [[], *(self._margins(chunk["text"]) for chunk in chunks)]
            )
            return pa.array(sigmoid(margins))

        return toxicity(clean_text_column(column))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        return docs.where(self.score() < threshold)

    def _margins(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(texts, only=self.weights.index)
        weights = lookup_values(
            self.weights.index, self.weights.to_numpy(), features.keys[1], 0
        )
        sums = np.bincount(features.keys[0], weights * features.amounts[0], len(texts))
        return self.intercept + sums


def train(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    lasso: float = 0.01,
    max_rows: int = 10_000,
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a ``toxic`` value of 0 or 1 in ``labels``.

    Texts are deduplicated before training. If no rows are labelled, the model scores every text
    as 0.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        labels: Labels with ``doc_id`` and ``toxic`` columns.
        identity_terms: Groups of interchangeable lowercase identity terms.
        pairing: Weight of a counterfactual pair relative to a labelled text; 0 disables pairing.
        lasso: L1 penalty on word weights; higher values give a sparser model.
        max_rows: Limit on the number of labelled texts and, separately, of counterfactual pairs.
    """
    sample = sample_labelled_rows(select_id_and_text(docs), labels, "toxic", max_rows)
    examples = materialize_step(
        sample.groupBy("text")
        .agg(F.max("label").alias("label"))
        .mapInArrow(
            lambda batches: _build_examples(batches, identity_terms), _EXAMPLE_SCHEMA
        )
    )
    hashed_examples = examples.withColumn(
        "example", F.xxhash64("label", "words", "values")
    )
    pairs = materialize_step(
        hashed_examples.where("label IS NULL").orderBy("example").limit(max_rows)
    )
    model = _fit(
        hashed_examples.where("label IS NOT NULL").union(pairs), pairing, lasso
    )
    release(examples, pairs)
    return model


def _fit(examples: DataFrame, pairing: float, lasso: float) -> ToxicityModel:
    """Fit the model. Each counterfactual pair is a feature difference with a target logit of 0."""
    example_counts = (
        examples.groupBy("example", "label").count().toArrow().sort_by("example")
    )
    if not len(example_counts):
        return ToxicityModel(-np.inf, pd.Series([], np.arange(0), float))
    targets = example_counts["label"].cast(pa.float64()).fill_null(0.5).to_numpy()
    labelled_rows = np.flatnonzero(targets != 0.5)

    features = examples.selectExpr(
        "example", "label", "inline(arrays_zip(words, values))"
    )
    features = features.toDF("example", "label", "word", "value")
    scales = materialize_step(
        _select_toxic_words(
            features, float(targets[labelled_rows].sum() + 1) / (len(labelled_rows) + 2)
        )
    )
    scaled = features.join(broadcast_if_small(scales), "word")
    scaled = (
        scaled.selectExpr("example", "word", "value * scale AS value")
        .distinct()
        .toArrow()
    )
    scaled = scaled.sort_by([("word", "ascending"), ("example", "ascending")])

    columns, words = pd.factorize(scaled["word"].to_numpy())
    weights = fit_lasso(
        rows=np.append(
            np.searchsorted(example_counts["example"], scaled["example"]), labelled_rows
        ),
        columns=np.append(columns, np.full(len(labelled_rows), len(words))),
        values=np.append(scaled["value"], np.ones(len(labelled_rows))),
        targets=targets,
        row_weights=np.where(targets == 0.5, pairing, 1.0)
        * example_counts["count"].to_numpy(),
        lasso=np.append(np.full(len(words), lasso), 0),
        ridge=_RIDGE,
    )
    scale_by_word = scales.toArrow().to_pandas().set_index("word")["scale"]
    nonzero = np.flatnonzero(weights[:-1])
    release(scales)
    return ToxicityModel(weights[-1], scale_by_word[words[nonzero]] * weights[nonzero])


def _select_toxic_words(features: DataFrame, base_rate: float) -> DataFrame:
    """Select the words whose toxicity rate has a Wilson lower bound above ``base_rate``.

    ``scale`` is the log odds ratio of that bound to the base rate. Scaling the features by it
    (Wang and Manning, 2012) makes regularization prefer words that are toxic in many texts over
    rare words that would let the model memorize individual examples.
    """
    n_toxic = F.sum("label")
    n_texts = F.count("label")
    z = _WILSON_Z_SCORE
    spread = z * F.sqrt(n_toxic * (n_texts - n_toxic) / n_texts + z**2 / 4)
    lower_bound = ((n_toxic + z**2 / 2 - spread) / (n_texts + z**2)).alias("share")
    word_bounds = features.where("label IS NOT NULL").groupBy("word").agg(lower_bound)
    odds_ratio = F.expr("share / (1 - share)") * (1 - base_rate) / base_rate
    return word_bounds.where(F.col("share") > base_rate).select(
        "word", F.log(odds_ratio).alias("scale")
    )


def _extract_features(texts: pa.Array, only: pd.Index | None = None) -> Tally:
    """Return the square root of each smoothed term frequency, keyed by text index and term hash.

    Terms are words and stems. If ``only`` is given, the result is restricted to those hashes.
    """
    words, word_counts = split_words(normalize_texts(texts))
    encoded = words.dictionary_encode()
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    word_indices = encoded.indices.to_numpy()
    key_blocks = []
    for hashes, vocab_mask in _hash_words_and_stems(encoded.dictionary):
        if only is not None:
            vocab_mask &= only.get_indexer(hashes) >= 0
        word_mask = vocab_mask[word_indices]
        key_blocks.append([text_indices[word_mask], hashes[word_indices[word_mask]]])
    keys = np.hstack(key_blocks)
    counts = Tally(keys, np.ones((1, keys.shape[1]))).summed()
    return Tally(
        counts.keys,
        np.sqrt(counts.amounts / (word_counts[counts.keys[0]] + _LENGTH_PADDING)),
    )


def _hash_words_and_stems(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes for whole words, then each stem length, with a mask of the words long enough."""
    word_lengths = pc.utf8_length(words).to_numpy()
    for stem_length in (0, *_STEM_LENGTHS):
        terms = pc.utf8_slice_codeunits(words, 0, stem_length) if stem_length else words
        hashes, positions = hash_distinct(terms)
        yield hashes[positions] ^ stem_length, word_lengths >= stem_length


def _build_examples(
    batches: Iterable[pa.RecordBatch], identity_terms: Sequence[Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Yield one example per labelled text and one unlabelled example per counterfactual pair."""
    term_groups = [group for group in identity_terms if len(group) > 1]
    substitutes = {
        term: [t for t in group if t != term] for group in term_groups for term in group
    }
    for chunk in iter_text_chunks(batches):
        yield _to_record_batch(chunk["label"], _extract_features(chunk["text"]))
        if pairs := list(_generate_counterfactuals(chunk["text"], substitutes)):
            original, counterfactual = (
                _extract_features(pa.array(side)) for side in zip(*pairs)
            )
            keys = [original.keys, counterfactual.keys]
            amounts = [original.amounts, -counterfactual.amounts]
            diffs = Tally(np.hstack(keys), np.hstack(amounts)).summed()
            diffs = diffs.take(np.flatnonzero(diffs.amounts[0]))
            yield _to_record_batch(pa.nulls(len(pairs), pa.int32()), diffs)


def _generate_counterfactuals(
    texts: pa.Array, substitutes: dict[str, list[str]]
) -> Iterator[tuple]:
    """Yield (original, counterfactual) pairs for each sentence that contains an identity term."""
    sentences = [
        part for text in texts.to_pylist() for part in _SENTENCE_END.split(text)
    ]
    for sentence in normalize_texts(pa.array(sentences)).to_pylist():
        if not substitutes.keys().isdisjoint(words := sentence.split()):
            offset = zlib.crc32(sentence.encode())
            for index in range(offset, offset + _SWAPS_PER_SENTENCE):
                options_per_word = (substitutes.get(word, [word]) for word in words)
                yield sentence, " ".join(
                    options[index % len(options)] for options in options_per_word
                )


def _to_record_batch(labels: pa.Array, features: Tally) -> pa.RecordBatch:
    features = features.take(np.argsort(features.keys[0], kind="stable"))
    offsets = np.searchsorted(features.keys[0], np.arange(len(labels) + 1))
    flat_columns = [features.keys[1], features.amounts[0].astype(np.float32)]
    columns = [
        labels,
        *(pa.ListArray.from_arrays(offsets, values) for values in flat_columns),
    ]
    return pa.record_batch(columns, ["label", "words", "values"])
