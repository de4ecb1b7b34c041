"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each
language is clustered into several centroids, since one average may not represent all its kinds of
text. A text is assigned the language of the nearest centroid by cosine similarity, and is rejected
if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.staging import broadcast_if_small, materialize
from candlewick.llm.tasks import map_groups, map_rows

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS

# A text is rejected if its cosine similarity is both below this fraction of the mean for training
# texts of similar length, and this many standard deviations below that mean. The threshold depends
# on length because short texts are far from every centroid.
REJECT_SHARE = 0.5
REJECT_DEVIATIONS = 4.0

_KMEANS_ITERATIONS = 10
_SAMPLE_SALT_BUCKETS = 256
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str | None) -> SparseVector:
    """Return the full text's hashed n-grams and their counts. A run of non-letters is one separator."""
    code_points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = (code_points * is_letter)[is_letter | np.append(True, is_letter[:-1])]
    hashes = code_points * _HASH_MULTIPLIER
    ngrams = [hashes[code_points > 0]]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[offset:] + offset
        ) * _HASH_MULTIPLIER
        ngrams.append(hashes)
    return np.unique(np.concatenate(ngrams) >> (32 - FEATURE_BITS), return_counts=True)


def _tfidf_unit_vector(text: str | None, idf: np.ndarray) -> SparseVector:
    features, counts = count_ngrams(text)
    weights = (1 + np.log(counts)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Run spherical k-means from a round-robin split. Return a unit column per non-empty cluster."""
    labels = [index % num_clusters for index in range(len(vectors))]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((NUM_FEATURES, num_clusters))
        for (features, weights), cluster in zip(vectors, labels, strict=True):
            sums[features, cluster] += weights
        sums = sums.compress(sums.any(axis=0), axis=1)
        centroids = sums / np.linalg.norm(sums, axis=0)
        prev_labels = labels
        labels = [
            _cosine_similarities(vector, centroids).argmax() for vector in vectors
        ]
        if labels == prev_labels:
            break
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier with length-dependent rejection thresholds.

    ``centroids`` has one column per entry of ``languages``. ``radii`` holds the maximum accepted
    cosine distance for each size bucket in ``sizes``. A text's size bucket is the bit length of its
    number of distinct features.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    sizes: tuple[int, ...] = (0,)
    radii: tuple[float, ...] = (1.0,)

    def judge(self, text: str | None) -> tuple[str, float, bool, int]:
        """Classify a text and return (language, cosine similarity, rejected, size bucket)."""
        vector = _tfidf_unit_vector(text, self.idf)
        size_bucket = len(vector[0]).bit_length()
        if not size_bucket or not self.languages:
            return UNDETERMINED, 0.0, not size_bucket, size_bucket
        similarities = _cosine_similarities(vector, self.centroids)
        score = min(float(similarities.max()), 1.0)
        is_rejected = 1 - score > float(np.interp(size_bucket, self.sizes, self.radii))
        return self.languages[similarities.argmax()], score, is_rejected, size_bucket


def fit(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Document frequencies and rejection thresholds are computed from all remaining rows. Centroids
    are fitted on at most ``sample_per_language`` distinct, untruncated texts per language, sampled
    by hash so that the model does not depend on row order.
    """
    has_letter = F.col("text").rlike(r"\p{L}")
    train_df = labelled_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & has_letter
    )
    idf = _compute_idf(train_df.select("text"))

    def fit_centroids(language: str, rows: list[tuple]) -> Iterator[tuple]:
        vectors = [_tfidf_unit_vector(text, idf) for _, text in sorted(rows)]
        for index, centroid in enumerate(
            _spherical_kmeans(vectors, centroids_per_language).T
        ):
            yield language, index, centroid.tobytes()

    sample = _sample_per_language(train_df, sample_per_language)
    centroid_rows = sorted(
        map_groups(
            sample, fit_centroids, "lang string, n int, centroid binary"
        ).collect()
    )
    centroids = np.frombuffer(b"".join(row.centroid for row in centroid_rows)).reshape(
        -1, NUM_FEATURES
    )
    model = LanguageModel(
        idf, [row.lang for row in centroid_rows], np.ascontiguousarray(centroids.T)
    )
    return (
        _fit_rejection_radii(model, train_df.select("text")) if centroid_rows else model
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-task partial counts. An extra feature holds the document count."""

    def count_doc_frequencies(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for (text,) in rows:
            counts[count_ngrams(text)[0]] += 1
            counts[NUM_FEATURES] += 1
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_rows(
        texts, count_doc_frequencies, "feature array<bigint>, texts array<bigint>"
    )
    by_feature = partial_counts.select(
        F.inline(F.arrays_zip("feature", "texts"))
    ).groupBy("feature")
    counts = np.zeros(NUM_FEATURES + 1)
    for feature, total in by_feature.sum("texts").collect():
        counts[feature] = total
    return 1 + np.log((1 + counts[NUM_FEATURES]) / (1 + counts[:NUM_FEATURES]))


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample each language's distinct texts with the lowest hashes.

    Only the hashes are ranked, in two stages: within salted buckets, then per language.
    """
    hashed = df.select("lang", F.xxhash64("text").alias("draw"), "text")
    sample_keys = hashed.select("lang", "draw").distinct()
    for partition_cols in (
        ["lang", F.pmod("draw", F.lit(_SAMPLE_SALT_BUCKETS))],
        ["lang"],
    ):
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        sample_keys = sample_keys.withColumn("place", rank).filter(
            F.col("place") <= sample_size
        )
    sample_keys = broadcast_if_small(
        materialize(sample_keys.drop("place"), "language-sample")
    )
    return hashed.join(sample_keys, ["lang", "draw"], "left_semi").distinct()


def _fit_rejection_radii(model: LanguageModel, texts: DataFrame) -> LanguageModel:
    def score_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            _, score, _, size_bucket = model.judge(text)
            yield size_bucket, score

    mean = F.avg("score")
    stddev = F.stddev_pop("score")
    min_score = F.least(mean * REJECT_SHARE, mean - stddev * REJECT_DEVIATIONS)
    scores = map_rows(texts, score_texts, "size int, score double")
    radii_by_size = scores.groupBy("size").agg(F.round(1 - min_score, 6))
    sizes, radii = zip(*sorted(radii_by_size.collect()), strict=True)
    return replace(model, sizes=sizes, radii=radii)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` per row.

    Predictions depend only on the full ``text``. A rejected text still reports its nearest
    language, and ties are broken alphabetically. A text that is null or has no letters is labelled
    ``und``, scores 0 and is rejected. A model trained on no data labels every text ``und`` and
    rejects only null or letterless texts. Null and duplicate ids pass through, and other columns
    are ignored.
    """

    def predict(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *model.judge(text)[:3]

    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return map_rows(docs.select("doc_id", "text"), predict, schema)
