from stintwise.operators import error_analysis
from tests.helpers import assert_records_equal, collect_records, settings


def test_large_input_ranks_all_segmentations_in_one_shuffle(spark, monkeypatch):
    scores_df = spark.range(3000).selectExpr(
        "get(array('fine', 'coarse', 'constant'), int(id % 3)) AS run_name",
        "string(nullif(id % 11, 0)) AS race",
        "int(2022 + id % 2) AS race_year",
        "if(id < 2, 'WET', NULL) AS compound",
        "int(id % 7) AS stint",
        "int(id % 20) AS track_position",
        "rand(1) AS race_progress",
        "int(rand(2) < 0.3) AS y_true",
        "CASE WHEN id % 97 = 0 THEN NULL WHEN id % 3 = 0 THEN rand(3)"
        " WHEN id % 3 = 1 THEN round(rand(4), 1) ELSE 0.5 END AS y_score",
    )
    expected = collect_records(error_analysis.segment_metrics(scores_df))
    monkeypatch.setattr(error_analysis, "rank_metrics", None)
    with settings(
        spark, {"spark.stintwise.maxWindowRows": 50, "spark.stintwise.maxTaskRows": 200}
    ):
        assert_records_equal(
            collect_records(error_analysis.segment_metrics(scores_df)), expected
        )
