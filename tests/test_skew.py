"""One filing with half of all lines is worked on by several tasks. All records are made up for the test."""

from civicledger.operators import ledger as L
from civicledger.scratch import settings, stored
from tests.builders import filing, frames, line, roster_row

# Sizes at which Spark splits a partition, lowered to the size of the test; small tables are not broadcast.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_a_hot_filing_is_split_in_both_joins_of_the_ledger(spark):
    ids = [str(i) for i in range(60)]
    rows = [line("0" if i % 2 else ids[i // 2 % 60], "A", f"T{i}", None, "F460A", amount=1) for i in range(20_000)]
    f = frames(spark, [filing(i, "A", "460", "2024-01-01", "2024-01-31", "2024-02-01") for i in ids], rows,
               [("A", None, {"CA SOS": "9"})], [roster_row("9")])
    lines, _ = stored(f["transactions"].repartition(12), "lines")
    with settings(spark, SMALL):
        ledger = L.ledger_from_raw(f["roster"], f["filers"], f["filings"], lines, f["codes"])
        ledger.collect()
        plan = ledger._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert final.count("SortMergeJoin(skew=true)") >= 2
