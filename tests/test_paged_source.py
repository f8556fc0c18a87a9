"""The paged data source over saved responses: offsets, indexed pages, caps, form filter, per-key reads."""

import json
import os
import tempfile
from urllib.parse import urlencode

import pytest
from pyspark.sql import functions as F

from civicledger import schemas
from civicledger.sources.paged import fetch_by_key, read_collection, register
from tests.builders import filing, line


def _save(root, collection, pages, key="results", paging="offset", before=(), after=()):
    """Store responses under the names of their requests, where the HTTP transport finds them by a file address."""
    total = sum(len(p) for p in pages)
    for n, records in enumerate(pages):
        envelope = {key: records, "totalCount": total, "totalMatchingPages": len(pages), "limit": 2,
                    "offset": 2 * n, "count": len(records), "hasNextPage": n < len(pages) - 1}
        request = urlencode([*before, (paging, n if paging == "page" else 2 * n), ("limit", 2), *after])
        with open(os.path.join(root, f"{collection}?{request}"), "w", encoding="utf-8") as f:
            json.dump(envelope, f)


def _filing_json(nid, form):
    row = filing(nid, "N1", form, "2024-01-01", "2024-01-31", "2024-02-01")
    return {"filingNid": row[0], "calculatedDate": row[1], "specificationRef": {"name": row[2][0]},
            "filerMeta": {"filerId": "N1", "commonName": "Committee", "strings": {"RegType1": "RCP"}},
            "filingMeta": dict(zip(["amendmentType", "amendmentSequence", "startDate", "endDate",
                                    "legalFilingDate", "legalFilingDateTime"], row[4]))}


@pytest.fixture(scope="module")
def saved():
    # Made-up saved responses of the disclosure service.
    root = tempfile.mkdtemp(prefix="civicledger-pages-")
    filings = [_filing_json(f"F{i}", 460 if i % 2 else 497) for i in range(5)]
    _save(root, "filings", [filings[0:2], filings[2:4], filings[4:5]])
    _save(root, "filings", [[filings[1], filings[3]]], after=[("SpecificationForm", "FPPC460")])
    _save(root, "filers", [[{"filerNid": "N1", "candidateName": None, "registrations": {"CA SOS": ""}}]],
          key="filers", paging="page")
    for nid in ("F1", "F3"):
        lines = [dict(zip(["filingNid", "filerNid", "allNames", "calculatedAmount", "calTransactionType"],
                          line(nid, "N1", f"{nid}-{k}", "2024-01-05", "F460A", amount="3")[:5])) for k in range(3)]
        for rec in lines:
            rec["calculatedAmount"] = 3.0
            rec["transaction"] = {"tranId": rec["allNames"], "entityCd": "IND", "tranDate": "2024-01-05",
                                  "tranCode": None, "tranDscr": None, "recType": "RCPT"}
            rec["addresses"] = []
        _save(root, "lines", [lines[0:2], lines[2:3]], before=[("filingNid", nid)])
    return f"file://{root}"


def test_offset_paging_reads_every_record(spark, saved):
    df = read_collection(spark, saved, "filings", schemas.FILINGS, limit=2)
    assert sorted(r.filingNid for r in df.collect()) == ["F0", "F1", "F2", "F3", "F4"]
    assert df.where(F.col("degraded")).count() == 0


def test_page_cap_and_indexed_pages(spark, saved):
    assert read_collection(spark, saved, "filings", schemas.FILINGS, limit=2, maxPages=2).count() == 4
    filers = read_collection(spark, saved, "filers", schemas.FILERS, limit=2, paging="page").collect()
    assert filers[0].registrations == {"CA SOS": ""}


def test_form_filter_is_pushed_to_the_source(spark, saved):
    register(spark)
    df = (spark.read.format("disclosure_pages").option("base", saved).option("collection", "filings")
          .option("limit", "2").option("pushFilters", "true").load().where(F.col("form") == "FPPC460"))
    assert sorted(r.form for r in df.collect()) == ["FPPC460", "FPPC460"]


def test_child_records_by_key(spark, saved):
    keys = spark.createDataFrame([("F1",), ("F3",), ("F1",), (None,)], "filingNid string")
    got = fetch_by_key(keys, "filingNid", "lines", schemas.TRANSACTIONS, {"base": saved, "limit": 2},
                       concurrency=2).collect()
    assert sorted((r.key, r.transaction.tranId) for r in got) == [
        ("F1", "Name F1-0"), ("F1", "Name F1-1"), ("F1", "Name F1-2"),
        ("F3", "Name F3-0"), ("F3", "Name F3-1"), ("F3", "Name F3-2")]


def test_failed_detail_page_is_read_again_without_parts(spark, saved):
    # No response with details is stored, so asking for them fails.
    df = read_collection(spark, saved, "filings", schemas.FILINGS, limit=2, parts="All", retries=0)
    rows = df.collect()
    assert len(rows) == 5 and all(r.degraded for r in rows)


def test_reads_when_executors_cannot_import_the_package(saved):
    """Python workers rebuild the source from a pickle without the package on their path."""
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from civicledger import schemas\n"
        "from civicledger.session import build_session\n"
        "from civicledger.sources.paged import read_collection\n"
        "spark = build_session('local[2]', conf={'spark.ui.enabled': 'false'})\n"
        f"print('records', read_collection(spark, {saved!r}, 'filings', schemas.FILINGS, limit=2).count())\n"
        "spark.stop()\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    elsewhere = tempfile.mkdtemp(prefix="civicledger-cwd-")
    done = subprocess.run([sys.executable, "-c", script], cwd=elsewhere, env=env, capture_output=True, text=True,
                          timeout=300)
    assert "records 5" in done.stdout, done.stderr[-2000:]
