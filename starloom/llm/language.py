"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-versus-one linear SVMs over hashed byte trigrams. Each second-stage SVM is
trained on only two related languages, so it learns just the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import balanced_slices, flatten_bytes, lengths_to_offsets
from starloom.llm.corpus import configure_text_session, text_or_empty
from starloom.operators.skew import lookup
from starloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# ISO 639-1 codes by branch. Unlisted languages fall back to the family "other".
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 12
_FEATURES = 1 << _FEATURE_BITS
# Lower-cases ASCII letters, maps other ASCII bytes to a space, and leaves all other bytes as is.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower() if chr(byte).isalpha() else " ") for byte in range(128)]
    + list(range(128, 256)),
    np.uint32,
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CELLS_PER_BATCH = 1 << 18
# Confidence rises from 0 at an SVM's decision boundary to 0.96 at its margin.
_CONFIDENCE_SLOPE = 2.0
_PENALTY = 10.0
_EPOCHS = 30


@dataclass(frozen=True)
class OneVersusOne:
    """A classifier with one weight vector per label pair. Positive margins favour the first."""

    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray) -> "OneVersusOne":
        labels, weights = np.unique(targets), []
        for positive_label, negative_label in combinations(labels, 2):
            signs = (targets == positive_label).astype(int) - (
                targets == negative_label
            )
            weights.append(_fit_linear_svm(features, signs))
        return cls(labels, np.array(weights, np.float32).reshape(-1, features.shape[1]))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the label with the most pairwise votes and its minimum pairwise confidence.

        Ties are broken by the larger minimum margin, then by label order.
        """
        num_labels = len(self.labels)
        margins = np.full((len(features), num_labels, num_labels), np.inf)
        first, second = np.triu_indices(num_labels, 1)
        margins[:, first, second] = np.einsum("nf,pf->np", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        confidence = np.tanh(_CONFIDENCE_SLOPE * margins.min(axis=2))
        predicted = ((margins > 0).sum(axis=2) + confidence / 4).argmax(axis=1)
        return self.labels[predicted], confidence[
            np.arange(len(features)), predicted
        ].clip(min=0)


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family."""

    families: OneVersusOne
    members: Mapping[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `family`, `lang_pred` and `score` for each text."""
        family, language = (np.full(len(texts), UNDETERMINED, object) for _ in range(2))
        score = np.zeros(len(texts))
        for batch in _batch_slices(texts) if self.members else ():
            features = trigram_features(texts[batch])
            family[batch], score[batch] = self.families.decide(features)
            for name, classifier in self.members.items():
                rows = (family[batch] == name).nonzero()[0]
                language[batch][rows], confidence = classifier.decide(features[rows])
                score[batch][rows] = np.minimum(score[batch][rows], confidence)
        fields = (
            pa.array(family, pa.string()),
            pa.array(language, pa.string()),
            pa.array(score),
        )
        return pa.StructArray.from_arrays(
            fields, names=["family", "lang_pred", "score"]
        )


def fit_language_model(
    labelled: DataFrame,
    max_training_texts: int = 3000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang`, ignoring rows with a null language or no letters.

    The model is fitted on at most `max_training_texts` distinct, untruncated texts, sampled by hash
    and roughly balanced across languages. Only their feature vectors (8 KB each) are collected to
    the driver.
    """
    features, languages = _training_sample(labelled, max_training_texts)
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    targets = np.array(
        [family_by_lang.get(language, "other") for language in languages], object
    )
    classifiers = {
        name: OneVersusOne.fit(features[targets == name], languages[targets == name])
        for name in set(targets)
    }
    return LanguageModel(OneVersusOne.fit(features, targets), classifiers)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `family`, `lang_pred` and a `score` from 0 to 1, using only the full `text` as input.

    The score is the minimum of the two stages' confidences. Texts that are null or have no letters
    get `und` with score 0, as do all texts if the model had no training data. All rows are kept,
    including duplicates, without a shuffle. Existing columns with these names are replaced.
    """
    configure_text_session(documents.sparkSession)

    @F.arrow_udf("family string, lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    defaults = {"family": UNDETERMINED, "lang_pred": UNDETERMINED, "score": 0.0}
    prediction = F.when(_has_letter(), predict_language("text")).otherwise(
        F.struct(*(F.lit(value).alias(name) for name, value in defaults.items()))
    )
    return documents.drop(*defaults).select("*", F.inline(F.array(prediction)))


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of hashed byte trigram relative frequencies."""
    data, offsets = flatten_bytes(texts)
    padded = _CASE_FOLD_TABLE.take(np.insert(data, offsets.repeat(2), ord(" ")))
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    row_offsets = (np.arange(len(texts)) * _FEATURES).repeat(np.diff(offsets) + 2)
    flat_indices = row_offsets + (trigrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS)
    counts = np.bincount(flat_indices, minlength=len(texts) * _FEATURES).reshape(
        -1, _FEATURES
    )
    return np.sqrt(
        counts.astype(np.float32) / (np.diff(offsets) + 2).astype(np.float32)[:, None]
    )


def _batch_slices(texts: pa.Array) -> list[slice]:
    """Split texts into batches to limit the memory used by their bytes and feature vectors."""
    cumulative_sizes = lengths_to_offsets(np.diff(flatten_bytes(texts)[1]) + _FEATURES)
    return list(balanced_slices(cumulative_sizes, _CELLS_PER_BATCH))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


@scratch_scope()
def _training_sample(labelled: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to `size` texts and return their feature vectors and language labels."""

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = (
            vec
            for batch in _batch_slices(texts)
            for vec in trigram_features(texts[batch])
        )
        return pa.array(
            (vector.astype(np.float16).tobytes() for vector in vectors), pa.binary()
        )

    configure_text_session(labelled.sparkSession)
    valid_df = labelled.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    valid_df = valid_df.withColumn("draw", F.xxhash64("text") / 2.0**64)
    language_stats = materialize(
        valid_df.groupBy("lang").agg(
            F.approx_count_distinct("draw").alias("texts"),
            F.min("draw").alias("least_draw"),
        )
    )
    # Approximate each text's hash rank within its language to avoid a per-language sort.
    rank = (F.col("draw") - F.col("least_draw")) * F.col("texts")
    sample_df = materialize(
        lookup(valid_df, language_stats, "lang", "inner")
        .select("lang", "text", rank.alias("rank"))
        .filter(F.col("rank") < size / max(language_stats.count(), 1))
        .distinct()
        .select("lang", "rank", extract_features("text").alias("features"))
    )
    rows = sample_df.orderBy("rank", "lang").take(size)
    features = np.empty((len(rows), _FEATURES), np.float32)
    for vector, row in zip(features, rows):
        vector[:] = np.frombuffer(row.features, np.float16)
    return features, np.array([row.lang for row in rows], object)


def _fit_linear_svm(features: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Fit a linear SVM to the unit-norm rows labelled 1 or -1, using dual coordinate descent.

    Follows Hsieh et al. (ICML 2008) for the hinge loss. There is no intercept, so a text that
    resembles neither class gets a margin near zero.
    """
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        previous_duals = duals.copy()
        for row in rng.permutation(signs.nonzero()[0]):
            negative_gradient = 1 - signs[row] * (weights @ features[row])
            if (
                step := min(max(duals[row] + negative_gradient, 0), _PENALTY)
                - duals[row]
            ):
                duals[row] += step
                weights += np.float32(step * signs[row]) * features[row]
        if np.abs(duals - previous_duals).max() < 0.01:
            break
    return weights
