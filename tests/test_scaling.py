"""Reports whose plans must not multiply their input."""

from stockwave import schemas
from stockwave.operators import cascades


def test_message_counts_take_one_row_for_each_edge(spark):
    rows = [(1, 2, 9), (1, 2, 9), (1, None, 9), (None, 3, 9), (4, 3, 9), (4, 3, None), (None, None, 8)]
    counts = cascades.message_retweet_counts(spark.createDataFrame(rows, schemas.RETWEETS))
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == [(8, 1, 0, 0), (9, 5, 2, 2)]
