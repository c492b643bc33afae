"""Document quality scoring with pooled random-indexing vectors and a calibrated two-layer MLP."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm import tasks
from ringledger.llm.lookups import prepare_lookup_table
from ringledger.llm.network import MLPClassifier, fit_network
from ringledger.llm.random_indexing import (
    POOLED_FEATURE_WEIGHTS,
    pool_word_vectors,
    train_word_vectors,
)
from ringledger.llm.sampling import sample_by_hash
from ringledger.llm.tasks import Batches
from ringledger.sources.workspace import ScratchSpace

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3

_EXAMPLES_SCHEMA = "draw long, label double, features binary"
# Half precision is enough: its rounding error is far smaller than the input noise added in training.
_FEATURE_DTYPE = np.dtype("<f2")


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier whose only input is the document text."""

    vectors: Broadcast
    network: MLPClassifier

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null text or text with no words scores 0."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice in tasks.slices(texts):
                scores[row_slice] = self.network.probabilities(
                    pool_word_vectors(self.vectors.value, texts[row_slice])
                )
            return pc.if_else(
                pc.match_substring_regex(texts, r"[^\x00-\x20]").fill_null(False),
                scores,
                0.0,
            )

        return quality_score(tasks.sanitize_utf8(column))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    hidden_units: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all of ``docs``, and the classifier on those with a ``quality`` in ``labels``.

    The classifier is fitted on at most ``max_training_rows`` labelled documents, sampled by hash, so
    the model does not depend on partitioning. Exclude any holdout labels before calling.

    Labels that are not 0 or 1, or have a null or unknown ``doc_id``, are ignored. Multiple labels for a
    document are averaged, and only one row per ``doc_id`` is used for training. Unless both classes are
    present, all texts containing a word get the same score (0.5 if there are no labels). Other columns
    are ignored.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(train_word_vectors(docs, seed))
    quality = F.col("quality").try_cast("double")
    doc_labels_df = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_labels_df = scratch.table(
            doc_labels_df.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        )
        hashed_df = doc_labels_df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        sample_df = prepare_lookup_table(
            sample_by_hash(hashed_df, F.col("draw"), max_training_rows)
        )

    train_df = docs.select("doc_id", tasks.sanitize_utf8("text")).join(
        sample_df, "doc_id"
    )
    features_df = tasks.map_batches(
        train_df.drop("doc_id"), partial(_extract_features, vectors), _EXAMPLES_SCHEMA
    )
    features, targets = _collect_training_data(
        features_df.groupBy("draw", "label").agg(F.min("features")), max_training_rows
    )
    return QualityModel(
        vectors,
        fit_network(
            features, targets, hidden_units, steps, seed, POOLED_FEATURE_WEIGHTS
        ),
    )


def _extract_features(vectors: Broadcast, batches: Batches) -> Batches:
    for batch in tasks.split_batches(batches, "text"):
        features = pool_word_vectors(vectors.value, batch["text"]).astype(
            _FEATURE_DTYPE
        )
        yield batch.select(["draw", "label"]).append_column(
            "features", pa.array(map(np.ndarray.tobytes, features))
        )


def _collect_training_data(
    examples_df: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels to the driver, sorted by their sampling hash (``draw``)."""
    features = np.empty((max_rows, len(POOLED_FEATURE_WEIGHTS)), _FEATURE_DTYPE)
    labels = np.empty(max_rows)
    hashes = []
    for i, (sample_hash, label, feature_bytes) in enumerate(
        tasks.fetch_rows(examples_df)
    ):
        features[i], labels[i] = np.frombuffer(feature_bytes, _FEATURE_DTYPE), label
        hashes.append(sample_hash)
    order = np.argsort(hashes)
    return features[order], labels[order]


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with all columns. Requires no shuffle."""
    return docs.filter(model.score() >= threshold)
