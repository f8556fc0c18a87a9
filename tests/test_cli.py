"""The command-line publish job writes the three tables."""

import os
import tempfile

from civicledger import cli
from civicledger.session import sized_conf


def test_publish_command(spark, data_root):
    out = tempfile.mkdtemp(prefix="civicledger-cli-")
    cli.main(["publish", "--root", f"{data_root}/sf0.001", "--out", out, "--as-of", "2024-10-24"])
    assert {"ledger", "contributions", "expenditures", "quarantine"} <= set(os.listdir(out))
    assert spark.read.option("header", "true").csv(f"{out}/contributions").count() > 0


def test_sized_conf_scales_partitions():
    assert sized_conf(10 << 20)["spark.sql.shuffle.partitions"] == "200"
    assert int(sized_conf(100 << 40)["spark.sql.shuffle.partitions"]) == 409600
