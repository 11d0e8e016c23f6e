"""Document quality scoring with a byte-level convolutional network.

Overlapping chunks cover the whole text, so every filter is applied to every byte n-gram. Activations
are max-pooled within a chunk and averaged across chunks, so one outlier line does not dominate the
score of a long text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.convnet import (
    Architecture,
    ByteConvNet,
    TrainingSettings,
    fit_network,
)
from ebbwatch.llm.documents import text_or_empty

ARCHITECTURE = Architecture(
    window=128, stride=120, widths=(3, 6), filters_per_width=8, repeat_reach=32
)
ACCEPTANCE_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> ByteConvNet:
    """Train a ``labels.quality`` classifier on the texts of at most ``training.max_rows`` documents.

    Labels other than 0 and 1, and labels for unknown or null ids, are ignored. A document with
    multiple labels yields one example per label. With no labels, the model scores every text 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    examples = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    return fit_network(docs, examples, ARCHITECTURE, training, classes=(0, 1))


def score_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of quality 1) and ``predicted`` (0 or 1) per row.

    The score depends only on the text. Null text is scored as an empty string.
    """
    scored = docs.select(
        "doc_id", model.probabilities(text_or_empty())[1].alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Keep the rows whose quality score is at least ``threshold``, preserving all columns."""
    return docs.filter(model.probabilities(text_or_empty())[1] >= threshold)
