"""Toxicity scoring of deobfuscated text.

The score is a noisy-OR over the words of the deobfuscated text, where each word has its own odds of
making a text toxic. Benign words have zero weight, so long clean texts do not drift towards toxic.
Long texts are more likely to contain a borderline word by chance, however, so the odds are scaled
down by the number of distinct words. A strongly toxic word is still enough to flag a long text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, exp, explode, struct

from tillbook.llm import arrays
from tillbook.llm.deobfuscation import CharacterModel, fit_character_model
from tillbook.llm.frames import sample_by_hash, with_fields
from tillbook.operators.joins import skew_join
from tillbook.sources.workspace import materialize

# Prior probability that a word is toxic.
TOXIC_WORD_PRIOR = 0.001
# Clean texts are expected to be this many times rarer among those with a toxic word than overall.
CLEAN_RARITY = 9
# A word's odds scale inversely with the text's distinct word count, clipped to this range.
# Odds above 100 therefore make a text of any length toxic.
SHORT_TEXT_WORDS, LONG_TEXT_WORDS = 40, 4_000

_MIN_TOXIC_PROBABILITY = 0.005
_SHINGLE_WORDS = 4
_NUM_MIN_HASHES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, the ``odds`` of each toxic word, and the base score of texts with none."""

    characters: CharacterModel
    odds: dict[str, float]
    base: float = 0.0

    def scorer(self) -> arrays.ArrayFunction:
        """Build a per-task function that maps texts to toxicity scores."""
        deobfuscate = self.characters.restorer()
        toxic_words = pa.array(list(self.odds), pa.string())
        odds = np.array([*self.odds.values(), 0.0])

        def score(texts: pa.Array) -> pa.Array:
            words, offsets = _get_distinct_words(deobfuscate(texts))
            dictionary_to_odds = pc.index_in(words.dictionary, toxic_words).fill_null(
                len(toxic_words)
            )
            odds_indices = dictionary_to_odds.take(words.indices).to_numpy()
            text_indices = arrays.offsets_to_segment_ids(offsets)
            length_scales = SHORT_TEXT_WORDS / np.diff(offsets).clip(
                SHORT_TEXT_WORDS, LONG_TEXT_WORDS
            )
            evidence = np.bincount(
                text_indices,
                np.log1p(odds[odds_indices] * length_scales[text_indices]),
                len(texts),
            )
            # Round off floating-point noise, which depends on the order the words were first seen.
            return pa.array((1 - (1 - self.base) * np.exp(-evidence)).round(12))

        return score


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 200_000,
    max_words: int = 50_000,
) -> ToxicityModel:
    """Fit the character model on all documents and the word odds on the labelled ones.

    ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with nulls are ignored, and an id with
    conflicting labels counts as toxic. The classifier is fitted on the ``max_examples`` labelled
    ids with the lowest hashes, and keeps the ``max_words`` most toxic words. If there are no toxic
    examples, every text scores 0.
    """
    char_model = fit_character_model(docs_df)
    texts = docs_df.select("doc_id", "text")
    doc_labels_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels_df = doc_labels_df.join(texts.select("doc_id").distinct(), "doc_id")
    sample_df = materialize(
        sample_by_hash(doc_labels_df, doc_labels_df.count(), max_examples)
    )
    weights_df = _downweight_near_duplicates(texts.join(broadcast(sample_df), "doc_id"))
    toxic_weight, clean_weight = weights_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_weight:
        return ToxicityModel(char_model, {})

    examples_df = texts.join(broadcast(weights_df), "doc_id")
    clean_rate = (clean_weight + 1) / (toxic_weight + clean_weight + 2)
    model = ToxicityModel(
        char_model, _estimate_word_odds(examples_df, char_model, clean_rate, max_words)
    )
    residual_sum = F.sum(col("toxic") * (1 - col("score")))
    (residual_weight,) = (
        score_toxicity(examples_df.filter("toxic > 0"), model).agg(residual_sum).first()
    )
    return replace(model, base=residual_weight / (residual_weight + clean_weight + 1))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Only the text column is read. Texts with no known toxic word, including null and empty ones, get
    the model's base score, which is the toxic rate among training examples with no such word.
    """
    score = arrays.map_text_chunks(model.scorer, "double")
    scored_df = with_fields(docs_df, struct(score.alias("score")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _downweight_near_duplicates(examples_df: DataFrame) -> DataFrame:
    """Give each id a ``toxic`` or ``clean`` weight of 1 / the size of its largest MinHash bucket.

    Otherwise every rare word in a heavily duplicated toxic text would itself look toxic.
    """
    min_hash = explode(
        arrays.map_text_chunks(lambda: _compute_min_hashes, "array<long>")
    ).alias("hash")
    hashes_df = materialize(
        examples_df.select("doc_id", col("toxic").cast("int"), min_hash)
    )
    bucket_sizes_df = skew_join(hashes_df, hashes_df.groupBy("hash").count(), "hash")
    duplicate_counts_df = bucket_sizes_df.groupBy("doc_id", "toxic").agg(
        F.max("count").alias("copies")
    )
    weight_exprs = ("(1 - toxic) / copies AS clean", "toxic / copies AS toxic")
    return materialize(duplicate_counts_df.selectExpr("doc_id", *weight_exprs))


def _estimate_word_odds(
    examples_df: DataFrame,
    char_model: CharacterModel,
    clean_rate: float,
    max_words: int,
) -> dict[str, float]:
    """Estimate each word's probability of making a text toxic, and return the highest as odds.

    The estimate is the toxic rate of the texts containing the word, times the posterior probability
    that the word is toxic rather than a benign word that appeared in a few toxic texts by chance.
    """

    def make_word_extractor() -> arrays.ArrayFunction:
        deobfuscate = char_model.restorer()

        def extract_words(texts: pa.Array) -> pa.Array:
            words, offsets = _get_distinct_words(deobfuscate(texts))
            return arrays.to_list_array(words.dictionary_decode(), offsets)

        return extract_words

    toxic = col("toxic")
    clean = col("clean")
    expected_toxic_rate = 1 - clean_rate / CLEAN_RARITY
    log_likelihood_ratio = toxic * np.log(
        expected_toxic_rate / (1 - clean_rate)
    ) - clean * np.log(CLEAN_RARITY)
    posterior = 1 / (1 + exp(-log_likelihood_ratio) / TOXIC_WORD_PRIOR)
    word_col = explode(
        arrays.map_text_chunks(make_word_extractor, "array<string>")
    ).alias("word")
    word_probs_df = (
        examples_df.select("toxic", "clean", word_col)
        .groupBy("word")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .select(
            "word",
            (posterior * (toxic + expected_toxic_rate) / (toxic + clean + 1)).alias(
                "chance"
            ),
        )
        .filter(col("chance") >= _MIN_TOXIC_PROBABILITY)
    )
    top_words = (
        word_probs_df.orderBy(desc("chance"), "word")
        .limit(max_words)
        .toArrow()
        .to_pydict()
    )
    return {word: prob / (1 - prob) for word, prob in zip(*top_words.values())}


def _get_distinct_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the distinct words of each text, and each text's offsets into them."""
    words, offsets = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    text_word_pairs = np.sort(
        arrays.offsets_to_segment_ids(offsets) << 32 | encoded.indices.to_numpy()
    )
    text_word_pairs = text_word_pairs[arrays.find_run_offsets(text_word_pairs)[:-1]]
    distinct_words = pa.DictionaryArray.from_arrays(
        text_word_pairs.astype(np.int32), encoded.dictionary
    )
    return distinct_words, np.searchsorted(
        text_word_pairs >> 32, np.arange(len(texts) + 1)
    )


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    """Return the MinHashes of each text's word shingles. Near-duplicates likely share one."""
    words, offsets = arrays.split_words(pc.binary_join_element_wise(texts, "end", " "))
    encoded = words.dictionary_encode()
    text_indices = arrays.offsets_to_segment_ids(offsets)
    shingle_hashes = word_hashes = arrays.hash_words(encoded.dictionary)[
        encoded.indices
    ]
    has_next_word = np.append(text_indices[1:] == text_indices[:-1], False)
    for _ in range(1, _SHINGLE_WORDS):
        shingle_hashes = arrays.splitmix64_mix(
            word_hashes + np.roll(shingle_hashes, -1) * has_next_word
        )
    min_hashes = [
        np.minimum.reduceat(
            arrays.splitmix64_mix(shingle_hashes + np.uint64(seed)), offsets[:-1]
        )
        for seed in range(_NUM_MIN_HASHES)
    ]
    flat_hashes = np.column_stack(min_hashes).ravel().view(np.int64)
    return arrays.to_list_array(
        flat_hashes, np.arange(len(texts) + 1) * _NUM_MIN_HASHES
    )
