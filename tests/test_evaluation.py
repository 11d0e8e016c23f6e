import math

import pytest
from ebbwatch.model.scoring import score
from ebbwatch.queries.dataset import Dataset
from ebbwatch.queries.evaluation import approx_segment_auc
from ebbwatch.schemas import CATEGORY_COLUMNS, DOUBLE, INT, STRING, build_schema
from ebbwatch.session import create_dataframe
from tests.support import reference_auc, collect_sorted_rows


def make_scores_df(spark, *rows: tuple[int, float]):
    schema = build_schema(model_id=STRING, user_id=STRING, churn=INT, log_odds=DOUBLE)
    return create_dataframe(
        spark, [("m", str(i), *row) for i, row in enumerate(rows)], schema
    )


@pytest.mark.usefixtures("either_route")
def test_segment_auc_matches_pairwise_reference(spark, awkward_tables):
    dataset = Dataset(spark, awkward_tables)
    scores_pdf = (
        score(dataset.training_users(), dataset.models.load())
        .toArrow()
        .to_pandas()
        .fillna("unknown")
    )
    expected = {
        (dimension, name): (
            len(group),
            group.churn.sum(),
            reference_auc(group.log_odds, group.churn),
        )
        for dimension in CATEGORY_COLUMNS
        for name, group in scores_pdf.groupby(dimension)
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_segment_auc(spark, awkward_tables))
    }
    assert actual == {
        segment: pytest.approx(values) for segment, values in expected.items()
    }
