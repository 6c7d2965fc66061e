import random
from collections import Counter

from pyspark.sql import functions as F

from ridemart.llm.running import running_totals
from ridemart.session import create_local_dataframe


def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    groups = rng.choices(["hot", "rare", None], [30, 1, 8], k=2000)
    rows = [
        (group, position, rng.randint(-5, 9)) for position, group in enumerate(groups)
    ]
    totals_by_group, expected = Counter(), set()
    for group, position, amount in rows:
        totals_by_group[group] += amount
        expected.add((group, position, amount, totals_by_group[group]))

    input_df = create_local_dataframe(spark, rows, "kind string, at int, amount int")
    result_df = running_totals(input_df, ["at"], {"total": F.col("amount")}, ["kind"])
    assert set(result_df.collect()) == expected
