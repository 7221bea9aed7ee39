"""Hierarchical language identification: predict the family first, then the language within it.

Each level uses one-vs-one voting among linear support vector machines (SVMs). An SVM that separates
two closely related languages is trained only on those two, so its weights focus on the features
that distinguish them. The features are hashed byte n-grams of a text's letters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    posexplode,
    rank,
    substring,
    xxhash64,
)

from tillbook.llm import arrays
from tillbook.llm.frames import sanitized_text, with_fields
from tillbook.operators.joins import skew_join
from tillbook.sources.workspace import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# Caps the model size at 128 MB, since it is collected and broadcast.
MAX_CLASSIFIERS = 4_096

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
_TEXT_BATCH_SIZE = 128
_EXCERPT_LENGTHS = (12, 48)
_SVM_C = 4.0
_EPOCHS = 12
# Converts a margin to a confidence score: a margin of 1 maps to 0.99.
_SIGMOID_SLOPE = 4.6


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Pairwise linear SVMs over ``contenders`` classes, with one weight row per pair, in order."""

    contenders: int
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and a confidence based on its minimum pairwise margin.

        The class with the most votes wins. Ties are broken by confidence, then by lowest index.
        """
        margins = np.full((len(features), self.contenders, self.contenders), np.inf)
        first, second = np.triu_indices(self.contenders, 1)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(_SIGMOID_SLOPE / 2 * margins.min(axis=2))) / 2
        predictions = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, a family classifier, and one language classifier per family."""

    families: list[list[str]]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        valid_rows = np.flatnonzero(has_letter & bool(self.families))
        for start in range(0, len(valid_rows), _TEXT_BATCH_SIZE):
            rows = valid_rows[start : start + _TEXT_BATCH_SIZE]
            features = extract_ngram_features(texts.take(rows))
            families, scores[rows] = self.between.decide(features)
            for family in np.unique(families):
                in_family = families == family
                predictions, confidence = self.within[family].decide(
                    features[in_family]
                )
                languages[rows[in_family]] = np.array(self.families[family], object)[
                    predictions
                ]
                scores[rows[in_family]] *= confidence
        # Round off floating-point noise, which depends on which texts were batched together.
        return arrays.to_struct_array(
            lang_pred=pa.array(languages, pa.string()), score=scores.round(9)
        )


def fit_language_model(
    examples: DataFrame,
    max_per_language: int = 1_000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``max_per_language`` texts per language.

    The sample consists of the distinct texts with the lowest hashes. Rows with a null language or
    no letters are ignored. The SVMs are trained in parallel, each within a single task.
    """
    labelled = examples.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    sample, languages = _sample_per_language(labelled, max_per_language)

    family_by_code = {code: name for name, codes in families.items() for code in codes}
    codes_by_family: dict[tuple[bool, str], list[str]] = {}
    for code in languages:
        codes_by_family.setdefault(
            (code in family_by_code, family_by_code.get(code, code)), []
        ).append(code)
    family_codes = list(codes_by_family.values())
    class_sets = [
        family_codes,
        *([[code] for code in family] for family in family_codes),
    ]
    class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
    weights = _train_pairwise_svms(
        sample, [pair for pairs in class_pairs for pair in pairs]
    )
    weight_blocks = np.split(
        weights, np.cumsum([len(pairs) for pairs in class_pairs])[:-1]
    )
    between, *within = (
        OneVsOneClassifier(len(classes), block)
        for classes, block in zip(class_sets, weight_blocks)
    )
    return LanguageModel(family_codes, between, within)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, the product of both levels' confidence.

    Only the ``text`` column is read. Null texts and texts without letters get ``und`` and 0, as do
    all texts if the model has no languages. See ``OneVsOneClassifier.decide`` for tie-breaking.
    """
    result = arrays.map_text_chunks(
        lambda: model.predict, "lang_pred string, score double"
    )
    return with_fields(docs, result)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's n-gram frequencies, as a unit-length vector.

    Case is ignored, and any run of non-letter ASCII characters is collapsed to one space.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data = arrays.to_byte_array(padded)
    offsets = arrays.sizes_to_offsets(arrays.byte_lengths(padded))
    is_letter = (data >= 128) | (data >= ord("a")) & (data <= ord("z"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    data = np.where(is_letter, data, ord(" "))[keep_mask].astype(np.uint32)
    row_offsets = arrays.offsets_to_segment_ids(offsets)[keep_mask] << _FEATURE_BITS

    counts = np.zeros(len(texts) << _FEATURE_BITS)
    ngrams = data
    for shift in range(_MAX_NGRAM_LENGTH):
        if shift:
            ngrams = ngrams[:-1] << 8 | data[shift:]
        indices = row_offsets[shift:] + (
            ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        )
        counts += np.bincount(
            indices[row_offsets[shift:] == row_offsets[: len(indices)]],
            minlength=len(counts),
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _sample_per_language(
    labelled: DataFrame, sample_size: int
) -> tuple[DataFrame, list[str]]:
    """Return a hash-based sample of each language's texts, and the sorted language codes.

    Only hashes are ranked to find each language's cutoff, so unsampled texts are never shuffled.
    Each language's hashes are prefiltered to about twice the sample size, however many there are.
    """
    hashed = labelled.withColumn("draw", pmod(xxhash64("text"), lit(1 << 62)))
    distinct_hashes = materialize(hashed.select("lang", "draw").distinct())
    with_counts = skew_join(
        distinct_hashes, distinct_hashes.groupBy("lang").count(), "lang"
    )
    prefiltered = with_counts.filter(
        col("draw") / (1 << 62) * col("count") < 2 * sample_size + 100
    )
    ranked = prefiltered.withColumn(
        "place", rank().over(Window.partitionBy("lang").orderBy("draw"))
    )
    cutoffs = (
        ranked.filter(col("place") <= sample_size)
        .groupBy("lang")
        .agg(F.max("draw").alias("last"))
    )
    # Truncating is safe: this many languages need over MAX_CLASSIFIERS SVMs, which training rejects.
    cutoff_table = cutoffs.limit(MAX_CLASSIFIERS + 2).toArrow()
    with_cutoffs = hashed.join(
        broadcast(labelled.sparkSession.createDataFrame(cutoff_table)), "lang"
    )
    sample = (
        with_cutoffs.filter("draw <= last").select("lang", "text", "draw").distinct()
    )
    return sample, sorted(cutoff_table["lang"].to_pylist())


def _train_pairwise_svms(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]]
) -> np.ndarray:
    """Return one weight row per pair of language sets, with the first set as the positive class."""
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(class_pairs)} pairs are too many; group the languages into families"
        )
    if not class_pairs:
        return np.zeros((0, 1 << _FEATURE_BITS), np.float32)
    label_rows = [
        {"lang": code, "machine": svm_id, "sign": label}
        for svm_id, pair in enumerate(class_pairs)
        for label, codes in zip((1, -1), pair)
        for code in codes
    ]
    # Augment each full text with excerpts, so that the SVMs also learn to classify short texts.
    start = pmod("draw", F.length("text")).cast("int") + 1
    augmented_texts = array(
        "text", *(substring("text", start, length) for length in _EXCERPT_LENGTHS)
    )
    sparse_schema = "cells array<short>, values array<float>"
    features = arrays.map_text_chunks(lambda: _extract_sparse_features, sparse_schema)
    trained = (
        sample.select("lang", "draw", posexplode(augmented_texts).alias("view", "text"))
        .transform(with_fields, features)
        .drop("text")
        .join(
            broadcast(
                sample.sparkSession.createDataFrame(pa.Table.from_pylist(label_rows))
            ),
            "lang",
        )
        .groupBy("machine")
        .applyInArrow(_train_svm, "machine long, weights array<float>")
    )
    weights = trained.toArrow().sort_by("machine")["weights"].combine_chunks()
    return weights.flatten().to_numpy().reshape(len(class_pairs), -1)


def _extract_sparse_features(texts: pa.Array) -> pa.Array:
    chunks = []
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        dense = extract_ngram_features(texts[start : start + _TEXT_BATCH_SIZE])
        offsets = arrays.sizes_to_offsets(np.count_nonzero(dense, axis=1))
        indices = arrays.to_list_array(np.nonzero(dense)[1].astype(np.int16), offsets)
        values = arrays.to_list_array(dense[dense > 0].astype(np.float32), offsets)
        chunks.append(arrays.to_struct_array(cells=indices, values=values))
    return pa.concat_arrays(chunks)


def _train_svm(examples: pa.Table) -> pa.Table:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., ICML 2008).

    Class weights are balanced, so errors on the minority class cost more.
    """
    indices = [row.values.to_numpy() for row in examples["cells"]]
    values = [row.values.to_numpy() for row in examples["values"]]
    labels = examples["sign"].to_pylist()
    upper_bounds = {
        label: _SVM_C * len(labels) / (2 * labels.count(label)) for label in set(labels)
    }
    sort_keys = [(name, "ascending") for name in ("draw", "view", "lang")]
    order = pc.sort_indices(examples, sort_keys).to_numpy()
    rng = np.random.default_rng(0)
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    for _ in range(_EPOCHS):
        for row in rng.permutation(order).tolist():
            margin_violation = 1 - labels[row] * float(
                weights[indices[row]] @ values[row]
            )
            dual = min(
                max(duals[row] + margin_violation, 0.0), upper_bounds[labels[row]]
            )
            if dual != duals[row]:
                weights[indices[row]] += (dual - duals[row]) * labels[row] * values[row]
                duals[row] = dual
    row = arrays.to_list_array(weights, [0, len(weights)])
    return pa.table({"machine": examples["machine"][:1], "weights": row})
