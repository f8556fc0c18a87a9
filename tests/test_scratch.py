"""Settings for large inputs, and results that are worked out once and read back."""

import pytest

from civicledger.plans import publish
from civicledger.scratch import SHARE, more_partitions, settings, steady_tasks

PARTITIONS = "spark.sql.shuffle.partitions"


def test_partitions_grow_with_the_input(spark):
    few = int(spark.conf.get(PARTITIONS))
    assert more_partitions(spark, 1) == {PARTITIONS: str(few)}
    assert more_partitions(spark, 50 * few * SHARE)[PARTITIONS] == str(50 * few)
    with settings(spark, steady_tasks(spark, 3 * few * SHARE)):
        assert spark.conf.get(PARTITIONS) == str(3 * few)
    assert spark.conf.get(PARTITIONS) == str(few)


@pytest.mark.parametrize("module, job, sink", [
    (publish, publish.build_contributions, "publish_keeping_previous"),
    (publish, publish.build_expenditures, "publish_keeping_previous")])
def test_tables_are_written_with_partitions_for_their_input(spark, data_root, monkeypatch, module, job, sink):
    monkeypatch.setattr("civicledger.scratch.SHARE", 4 << 10)
    found, write = [], getattr(module, sink)
    monkeypatch.setattr(module, sink, lambda df, *more: (found.append(int(spark.conf.get(PARTITIONS))), write(df, *more)))
    before = int(spark.conf.get(PARTITIONS))
    assert job(spark, f"{data_root}/sf0.001").count() > 0
    assert found[0] > before
