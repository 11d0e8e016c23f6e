"""PII detection and redaction with gradient-boosted trees over candidate spans.

Generators produce overlapping candidate spans, which the trees score by format and context. A span
is selected if it is a base span or its score meets the threshold calibrated for its kind. The trees
compile to ``CASE`` expressions, so detection is one pass of built-in functions with no shuffle.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import materialise, text_or_empty
from ebbwatch.llm.pii_candidates import KINDS, features, kind_no, generate_candidates
from ebbwatch.llm.spans import running_max_end, let, replace_spans
from ebbwatch.model.boosting import export_trees
from ebbwatch.model.trees import Tree

_CALIBRATION_FOLDS = 4
_SCORE_STEPS = 100
_UNREACHABLE_THRESHOLD = float("inf")


@dataclass(frozen=True)
class PiiDetector:
    """A tree ensemble that predicts a span's log-odds, with a score threshold for each PII kind.

    A kind without a threshold yields only its base spans.
    """

    trees: tuple[Tree, ...]
    thresholds: Mapping[str, float]

    def score(self, span_features: Column) -> Column:
        """Return the probability that a span with these features is PII."""

        def log_odds(values: Column) -> Column:
            used_inputs = {
                node.input_no
                for tree in self.trees
                for node in tree
                if not node.is_leaf
            }
            inputs = {input_no: values[input_no] for input_no in used_inputs}
            return sum((_leaf_value(tree, inputs) for tree in self.trees), F.lit(0.0))

        return 1 / (1 + F.exp(-let(span_features, log_odds)))


def fit_detector(
    examples: DataFrame,
    precision: float = 0.98,
    rounds: int = 8,
    max_candidates: int = 100_000,
) -> PiiDetector:
    """Fit a detector on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Uses at most ``max_candidates`` candidates. Candidates from a quarter of the texts are held out
    to calibrate each kind's threshold: the lowest one, at or above 0.5, that achieves ``precision``.
    Null ``spans`` are treated as empty. With no candidates, the detector finds only base spans.
    """
    text, span = text_or_empty(), F.col("span")
    is_positive = F.exists(
        "spans",
        lambda true_span: (true_span["kind"] == span["kind"])
        & (true_span["start"] == span["start"])
        & (true_span["end"] == span["end"]),
    )
    candidates = examples.select(
        F.xxhash64(text).alias("lot"),
        "spans",
        F.explode(generate_candidates(text)).alias("span"),
    )
    labelled = candidates.filter(~span["is_base"]).select(
        "lot",
        "span.kind",
        features(span).alias("features"),
        F.coalesce(is_positive.cast("double"), F.lit(0.0)).alias("label"),
    )
    sample = materialise(
        labelled.orderBy(labelled.columns).limit(max_candidates), "pii-candidates"
    )
    is_held_out = F.pmod("lot", F.lit(_CALIBRATION_FOLDS)) == 0
    train = sample.filter(~is_held_out).withColumn(
        "features", array_to_vector("features")
    )
    if train.isEmpty():
        return PiiDetector((), {})

    classifier = GBTClassifier(
        maxIter=rounds, maxDepth=6, stepSize=0.5, minInstancesPerNode=10
    )
    model = classifier.setSeed(0).fit(train)
    detector = PiiDetector(export_trees(examples.sparkSession, model), {})
    score_bin = F.floor(detector.score(F.col("features")) * _SCORE_STEPS).alias("step")
    holdout_bins = (
        sample.filter(is_held_out)
        .select("kind", score_bin, "label")
        .groupBy("kind", "step")
    )
    bin_counts = holdout_bins.agg(F.sum("label"), F.count("*")).collect()
    thresholds = {
        kind: _find_lowest_threshold(
            (row[1:] for row in bin_counts if row.kind == kind), precision
        )
        for kind in KINDS
    }
    return replace(detector, thresholds=thresholds)


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``redacted`` text with ``<KIND>`` placeholders.

    A span has ``kind``, ``start``, ``end``, ``is_base`` and ``score``. Spans are sorted by start,
    then longest first. Base spans are always included, with a score of 1; other spans are dropped if
    a selected span covers them. Null text is treated as empty, and duplicate rows get equal results.
    """
    thresholds = F.lit(
        [detector.thresholds.get(kind, _UNREACHABLE_THRESHOLD) for kind in KINDS]
    )

    def score_span(span: Column) -> Column:
        """Return the scored span as a struct whose leading fields are the output sort keys."""
        score = F.when(span["is_base"], 1.0).otherwise(detector.score(features(span)))
        sort_keys = span["start"], -span["end"], ~span["is_base"]
        return F.struct(
            *sort_keys, span["kind"], span["end"], span["is_base"], score.alias("score")
        )

    def is_selected(span: Column) -> Column:
        threshold = F.element_at(thresholds, kind_no(span["kind"]).cast("int"))
        return span["is_base"] | (span["score"] >= threshold)

    def drop_covered(spans: Column, max_ends: Column) -> Column:
        retained = F.filter(
            spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
        )
        field_names = "kind", "start", "end", "is_base", "score"
        return F.transform(
            retained, lambda span: F.struct(*(span[name] for name in field_names))
        )

    text = F.col("text")
    selected = F.sort_array(
        F.filter(F.transform(generate_candidates(text), score_span), is_selected)
    )
    spans = let(
        selected,
        lambda sorted_spans: let(
            running_max_end(sorted_spans),
            lambda max_ends: drop_covered(sorted_spans, max_ends),
        ),
    )
    annotated = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "spans", spans
    )
    redacted = replace_spans(
        text,
        F.col("spans"),
        lambda span: F.format_string("<%s>", F.upper(span["kind"])),
    )
    return annotated.select("doc_id", "spans", redacted.alias("redacted"))


def _leaf_value(
    tree: Tree, inputs: Mapping[int, Column], node_no: int = 0
) -> Column | float:
    node = tree[node_no]
    if node.is_leaf:
        return node.leaf_value
    left, right = (
        _leaf_value(tree, inputs, child) for child in (node.left_no, node.right_no)
    )
    return F.when(inputs[node.input_no] <= node.threshold, left).otherwise(right)


def _find_lowest_threshold(
    bin_counts: Iterable[tuple[int, float, int]], precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``precision``, or infinity if none.

    ``bin_counts`` holds (score bin, positive count, total count) tuples.
    """
    bin_counts = list(bin_counts)
    for min_bin in range(_SCORE_STEPS // 2, _SCORE_STEPS + 1):
        selected = [
            (positives, total)
            for score_bin, positives, total in bin_counts
            if score_bin >= min_bin
        ]
        if (
            selected
            and sum(positives - precision * total for positives, total in selected) >= 0
        ):
            return min_bin / _SCORE_STEPS
    return _UNREACHABLE_THRESHOLD
