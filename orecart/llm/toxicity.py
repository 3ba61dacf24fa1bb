"""Toxicity classification using an SVM with a subsequence string kernel and the Nystroem approximation.

The SVM classifies sentences. The kernel between two sentences is the sum of ``string_kernel`` over their word pairs,
so a sentence's margin is a sum over its words and each distinct word is compared with the landmarks once per worker.
A document's score is the calibrated evidence in its most toxic passage, so additional clean text cannot dilute it.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    exp,
    log1p,
    regexp_replace,
    struct,
    xxhash64,
)

from orecart.llm import arrays
from orecart.llm import documents as docs
from orecart.llm.staging import stage_to_parquet
from orecart.llm.string_kernel import SEGMENT_LENGTH, LandmarkKernel
from orecart.llm.workers import cache_per_worker
from orecart.operators.joins import union_all
from orecart.runtime import get_parallelism, repartition_small_scan

MAX_TEXTS_PER_CLASS = 3000
NUM_LANDMARKS = 256
SENTENCES_PER_TEXT = 5
SVM_COST = 0.25
NUM_REFITS = 2

# Unpunctuated text is split into sentences of SENTENCE_WORDS words. Evidence is summed within each passage.
SENTENCE_WORDS = 40
PASSAGE_WORDS = 300

# A sentence's evidence is its margin in excess of this threshold. Clean sentences are fitted to -1 or less.
CANDIDATE_MARGIN = -0.5

MAX_REMEMBERED_BYTES = 16 << 20
_TEXT_BYTES_AT_ONCE = 4 << 20

# A word's initial weight is the toxic fraction of its texts, smoothed by the pseudocount and raised to this power.
_CLEAN_PSEUDOCOUNT = 3
_INITIAL_KERNEL_POWER = 6


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` and ``bias`` define a sentence's margin; ``slope`` and ``intercept`` map evidence to log odds."""

    landmarks: LandmarkKernel
    weights: np.ndarray
    bias: float = -1.0
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    labelled_df: DataFrame,
    max_texts_per_class: int = MAX_TEXTS_PER_CLASS,
    num_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train a model on ``text`` (sentences or whole documents) and ``toxic`` (0 or 1).

    Samples at most ``max_texts_per_class`` distinct texts per class by hash, which bounds the solver's input size.
    Every sentence of a clean text is labelled clean. In a toxic text, the sentences that the current model scores
    highest are labelled toxic, and the model is refitted. Rows with a null or invalid label are skipped. If either
    class is missing, every text gets the same score, which exceeds 0.5 only if there are toxic examples.
    """
    sample_df = _sample(labelled_df, max_texts_per_class)
    class_counts = dict(sample_df.groupBy("toxic").count().collect())
    seed_words = (
        _find_toxic_seed_words(sample_df, class_counts, num_landmarks)
        if len(class_counts) == 2
        else {}
    )
    if not seed_words:
        odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1.5)
        return ToxicityModel(
            LandmarkKernel([""]), np.zeros(2, np.float32), intercept=float(np.log(odds))
        )
    # Before the first fit, score sentences by the seed words they contain.
    seed_weights = np.array(list(seed_words.values()), np.float32)
    model = ToxicityModel(
        LandmarkKernel(list(seed_words)),
        np.concatenate((0 * seed_weights, 4 * seed_weights / seed_weights.max())),
    )
    whitening = model.landmarks.whitening()
    for _ in range(NUM_REFITS):
        weights, bias = _fit_svm(*_build_sentence_examples(sample_df, model), whitening)
        model = replace(model, weights=weights, bias=bias)
    scored = _with_evidence(sample_df, model).toArrow()
    slope, intercept = _fit_platt_scaling(
        np.log1p(scored["evidence"].to_numpy()), scored["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``) for each input row.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty text gets the lowest
    score, and null ids are passed through. Other columns are ignored. Empty input produces an empty result.
    """
    texts_df = repartition_small_scan(
        documents.select(docs.doc_id(), docs.text())
    ).withColumn("text", _collapse_spaced_letters())
    scored_df = _with_evidence(texts_df, model).select("doc_id", _toxicity_score(model))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, preserving all columns."""
    nested_df = repartition_small_scan(documents).select(
        struct("*").alias("row"), _collapse_spaced_letters()
    )
    return (
        _with_evidence(nested_df, model)
        .filter(_toxicity_score(model) < 0.5)
        .select("row.*")
    )


def _collapse_spaced_letters() -> Column:
    """Remove the spaces from spaced-out words in the text, so that "w o r d" becomes "word"."""
    return regexp_replace(
        docs.text(), r" (?=\p{L}(?!\p{L}))(?<=(?<![\p{L}'])\p{L} )", ""
    ).alias("text")


def _toxicity_score(model: ToxicityModel) -> Column:
    return (1 / (1 + exp(-model.intercept - model.slope * log1p("evidence")))).alias(
        "score"
    )


class _Sentences(NamedTuple):
    """Tokenized sentences for a batch of texts. Each is a set of words with non-alphanumeric characters removed."""

    vocabulary: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        sentences = pc.split_pattern_regex(pc.utf8_lower(texts), r"[.!?]\s|\n")
        tokens = pc.utf8_split_whitespace(sentences.flatten())
        encoded_tokens = pc.dictionary_encode(tokens.flatten())
        words = pc.dictionary_encode(
            pc.replace_substring_regex(
                encoded_tokens.dictionary, r"[^\p{L}\p{M}\p{N}]+", ""
            )
        )
        lengths = tokens.value_lengths().to_numpy()
        chunk_offsets = arrays.lengths_to_offsets(-(-lengths // SENTENCE_WORDS))
        sentence_ids = (
            np.repeat(chunk_offsets[:-1], lengths)
            + arrays.concat_ranges(0, lengths) // SENTENCE_WORDS
        )
        pairs = np.sort(
            sentence_ids << 32
            | words.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
        )
        pairs = pairs[arrays.changes(pairs)]
        word_offsets = np.searchsorted(pairs, np.arange(chunk_offsets[-1] + 1) << 32)
        return cls(
            words.dictionary,
            pairs.astype(np.int32),
            word_offsets,
            chunk_offsets[sentences.offsets.to_numpy()],
        )

    def spelled(self, sentence_idx: int) -> list[str]:
        start, stop = self.word_offsets[sentence_idx : sentence_idx + 2]
        return self.vocabulary.take(self.words[start:stop]).to_pylist()


class _ToxicityScorer:
    """Scores sentences with a model, caching each word's contribution to the margin."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known = pa.array([], pa.string())
        self.scores = np.empty(0)

    def margins(self, sentences: _Sentences) -> np.ndarray:
        if self.known.nbytes > MAX_REMEMBERED_BYTES:
            self.known, self.scores = self.known[:0], self.scores[:0]
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self.known, sentences.vocabulary.cast(pa.string())])
        )
        num_cached, self.known = len(self.known), encoded.dictionary
        new_similarities = self.model.landmarks.similarities(
            self.known[num_cached:].to_pylist()
        )
        self.scores = np.concatenate(
            [self.scores, *(batch @ self.model.weights for batch in new_similarities)]
        )
        scores = self.scores[encoded.indices.to_numpy()[num_cached:]]
        return self.model.bias + np.add.reduceat(
            scores[sentences.words], sentences.word_offsets[:-1]
        )

    def evidence(self, sentences: _Sentences) -> np.ndarray:
        """Sum sentence evidence within each passage and return the maximum for each text."""
        prefix_sums = np.concatenate(
            ([0], np.cumsum(np.maximum(self.margins(sentences) - CANDIDATE_MARGIN, 0)))
        )
        passage_ends = np.searchsorted(
            sentences.word_offsets, sentences.word_offsets[:-1] + PASSAGE_WORDS
        )
        stops = np.minimum(
            passage_ends,
            np.repeat(sentences.text_offsets[1:], np.diff(sentences.text_offsets)),
        )
        return np.maximum.reduceat(
            prefix_sums[stops] - prefix_sums[:-1], sentences.text_offsets[:-1]
        )


def _with_evidence(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` column with its toxicity ``evidence``."""
    get_scorer = cache_per_worker(df.sparkSession, lambda: _ToxicityScorer(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "text", _TEXT_BYTES_AT_ONCE):
            evidence = get_scorer().evidence(_Sentences.of(batch["text"]))
            yield batch.drop_columns("text").append_column(
                "evidence", pa.array(evidence)
            )

    return df.mapInArrow(
        score_batches, df.drop("text").schema.add("evidence", "double")
    )


def _sample(labelled_df: DataFrame, max_per_class: int) -> DataFrame:
    valid_df = labelled_df.filter(col("toxic").cast("int").isin(0, 1))
    valid_df = valid_df.select(
        col("toxic").cast("boolean"), xxhash64(docs.text()).alias("draw"), "text"
    )
    hashes = stage_to_parquet(valid_df.select("toxic", "draw").distinct())
    sampled_hashes = union_all(
        hashes.filter(col("toxic") == label).orderBy("draw").limit(max_per_class)
        for label in (False, True)
    )
    sample_df = valid_df.join(
        broadcast(sampled_hashes), ["toxic", "draw"]
    ).dropDuplicates(["toxic", "draw"])
    return stage_to_parquet(
        sample_df.repartition(get_parallelism(labelled_df.sparkSession), "draw").select(
            "toxic", "draw", _collapse_spaced_letters()
        )
    )


def _find_toxic_seed_words(
    sample_df: DataFrame, class_counts: dict[bool, int], num_words: int
) -> dict[str, float]:
    """Return the words that best explain the toxic labels, mapped to their mean attribution per text.

    Each toxic text distributes one unit of attribution (``blame``) across its words, in proportion to their weights
    (``guilt``) from the previous pass. This downweights words that merely occur in many near-duplicates of one toxic
    text.
    """

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "text", _TEXT_BYTES_AT_ONCE):
            sentences = _Sentences.of(batch["text"])
            row_indices = np.repeat(
                np.arange(len(batch)),
                np.diff(sentences.word_offsets[sentences.text_offsets]),
            )
            pairs = pc.unique(row_indices << 32 | sentences.words).to_numpy()
            words = pc.utf8_slice_codeunits(
                sentences.vocabulary, 0, SEGMENT_LENGTH - 2
            ).take(pairs.astype(np.int32))
            yield batch.select(["toxic", "draw"]).take(pairs >> 32).append_column(
                "word", words
            )

    occurrences = stage_to_parquet(
        sample_df.mapInArrow(explode_words, "toxic boolean, draw bigint, word string")
    )
    toxic_count = count_if("toxic")
    clean_count = count_if(~col("toxic")) * max(
        class_counts[True] / class_counts[False], 1.0
    )
    smoothed_count = toxic_count + clean_count + _CLEAN_PSEUDOCOUNT
    word_stats = occurrences.groupBy("word").agg(
        smoothed_count.alias("texts"),
        ((toxic_count / smoothed_count) ** _INITIAL_KERNEL_POWER).alias("guilt"),
    )
    occurrences = occurrences.filter("toxic").join(word_stats, "word")
    attribution = col("guilt") / F.sum("guilt").over(Window.partitionBy("draw"))
    updated_weight = (
        F.sum("blame").over(Window.partitionBy("word"))
        / col("texts")
        * col("guilt") ** 0.5
    )
    occurrences = (
        occurrences.withColumn("blame", attribution)
        .withColumn("guilt", updated_weight)
        .withColumn("blame", attribution)
    )
    word_totals = occurrences.groupBy("word", "texts").agg(
        F.round(F.sum("blame"), 9).alias("blame")
    )
    return {
        row.word: row.blame / row.texts
        for row in word_totals.orderBy(desc("blame"), "word").take(num_words)
    }


def _build_sentence_examples(
    sample_df: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return similarities and labels for each text's top-scoring sentences and an obfuscated copy of the top one."""

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _ToxicityScorer(model)
        for batch in arrays.split_batches_by_size(batches, "text", _TEXT_BYTES_AT_ONCE):
            sentences, selected, row_indices = _Sentences.of(batch["text"]), [], []
            margins = scorer.margins(sentences)
            for row_idx, (toxic, text_hash) in enumerate(
                zip(batch["toxic"].to_pylist(), batch["draw"].to_pylist())
            ):
                start, stop = sentences.text_offsets[row_idx : row_idx + 2]
                top_idx, *other_indices = (
                    start
                    + np.argsort(-margins[start:stop].round(3), kind="stable")[
                        :SENTENCES_PER_TEXT
                    ]
                )
                words = sorted(sentences.spelled(top_idx))
                candidates = [
                    sentences.spelled(idx)
                    for idx in other_indices
                    if margins[idx] > CANDIDATE_MARGIN
                ]
                text_examples = [words, _obfuscate_words(words, text_hash), *candidates]
                selected += text_examples
                row_indices += [row_idx] * len(text_examples)
            example_ids = np.repeat(
                np.arange(len(selected)), [len(words) for words in selected]
            )
            sums = np.zeros((len(selected), len(model.weights)), np.float32)
            offset = 0
            for values in model.landmarks.similarities(
                [word for words in selected for word in words]
            ):
                unique_ids, starts = np.unique(
                    example_ids[offset : offset + len(values)], return_index=True
                )
                sums[unique_ids] += np.add.reduceat(values, starts)
                offset += len(values)
            packed = arrays.to_binary_array(
                sums.ravel(), np.arange(len(sums) + 1) * sums.shape[1]
            )
            yield batch.select(["toxic", "draw"]).take(row_indices).append_column(
                "similarities", packed
            )

    examples = sample_df.mapInArrow(
        extract_examples, "toxic boolean, draw bigint, similarities binary"
    ).toArrow()
    order = np.argsort(examples["draw"].to_numpy(), kind="stable")
    labels = examples["toxic"].to_numpy()
    # Copy row by row: sorting the table and concatenating its chunks would hold three copies in memory.
    similarities = np.empty((len(examples), len(model.weights)), np.float32)
    for position, packed in zip(np.argsort(order), examples["similarities"]):
        similarities[position] = np.frombuffer(packed.as_buffer(), np.float32)
    return similarities, labels[order]


def _obfuscate_words(words: list[str], seed: int) -> list[str]:
    """Insert a repeated character or an underscore at a random position in each word."""
    rng = random.Random(seed)
    positions = [rng.randint(1, max(len(word) - 1, 1)) for word in words]
    return [
        word[:pos] + rng.choice([word[pos - 1 : pos], "_"]) + word[pos:]
        for word, pos in zip(words, positions)
    ]


def _fit_svm(
    similarities: np.ndarray, is_toxic: np.ndarray, whitening: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss over the Nystroem features using Newton's method (Keerthi and DeCoste, 2005).

    The returned weights apply to the raw similarities, not to the whitened features.
    """
    features = np.column_stack(
        (similarities @ whitening, np.ones(len(is_toxic), np.float32))
    )
    features[~is_toxic] *= -1
    penalty = np.append(np.ones(len(whitening)), 1e-3) / (2 * SVM_COST)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - features @ weights.astype(np.float32), 0)

    def loss(weights: np.ndarray) -> float:
        return penalty @ weights**2 + np.square(slack(weights)).sum(dtype=float)

    weights = np.zeros(len(penalty))
    while True:
        support_vectors = features[slack(weights) > 0]
        gradient = penalty * weights - slack(weights) @ features
        step = np.linalg.solve(
            np.diag(penalty) + support_vectors.T @ support_vectors, gradient
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(next_weights) > (1 - 1e-6) * loss(weights):
            return (whitening @ weights[:-1]).astype(np.float32), float(weights[-1])
        weights = next_weights


def _fit_platt_scaling(scores: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with balanced class weights and return the slope and intercept."""
    class_counts = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    targets = np.where(is_toxic, class_counts + 1, 1) / (class_counts + 2)
    sample_weights = 1 / class_counts
    design = np.column_stack((scores, np.ones(len(scores))))
    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (
            sample_weights * probs * (1 - probs)
        ) @ design + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (probs - targets))
        )
    return float(coefs[0]), float(coefs[1])
