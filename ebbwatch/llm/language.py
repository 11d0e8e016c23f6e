"""Document language identification with a byte-level convolutional network.

Filters of two, three and five bytes capture letters, syllables and short words in any script. All
windows of a text are weighted equally, so a header in another language does not dominate.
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
    window=64, stride=64, widths=(2, 3, 5), filters_per_width=16
)
TRAINING = TrainingSettings(max_rows=6000, texts_per_step=96, windows_per_text=2)
UNDETERMINED = "und"


def fit_language_model(
    docs: DataFrame, training: TrainingSettings = TRAINING
) -> ByteConvNet:
    """Train a ``lang`` classifier on the texts of at most ``training.max_rows`` documents.

    The sample is balanced across languages so that rare ones are represented. Rows with a null id
    or language are ignored.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    return fit_network(docs, labels, ARCHITECTURE, training, balanced=True)


def identify_language(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its probability ``score`` per row.

    Ties resolve to the language that sorts first. Null texts and texts without letters get ``und``
    with a score of 0, as do all texts if the model had no training data.
    """
    has_letter = text_or_empty().rlike(r"\p{L}")
    scored = docs.select(
        "doc_id",
        (has_letter & F.lit(bool(model.classes))).alias("is_known"),
        model.probabilities(text_or_empty()).alias("chances"),
    )
    max_probability = F.array_max("chances")
    languages = F.lit(list(model.classes)).cast("array<string>")
    predicted_lang = F.get(
        languages, (F.array_position("chances", max_probability) - 1).cast("int")
    )
    return scored.select(
        "doc_id",
        F.when(F.col("is_known"), predicted_lang)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("is_known"), max_probability).otherwise(0.0).alias("score"),
    )
