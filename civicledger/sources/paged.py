"""The paged disclosure service as a Spark data source.

Collections are read page by page. ``partitions()`` asks for the first page
only to learn the collection's size, then cuts the collection into page
offsets, so executors fetch pages in parallel rather than one loop on one
machine. Each record is returned as JSON text and parsed by Spark with the
declared schema (``from_json``), so parsing stays in the JVM.

Two paging styles exist: ``offset`` (``offset``/``limit`` with
``totalCount`` and ``hasNextPage``) and ``page`` (zero-based ``page`` with
``totalMatchingPages``; ``maxPages=0`` reads all). A failed page of
transaction details is asked for once more without detail parts and its
records are flagged ``degraded``. A form filter on the ``form`` column is
pushed to the service as a request parameter.

A transport turns ``(collection, params)`` into the decoded response. The
HTTP transport calls the service.
"""

from __future__ import annotations

import base64
import json
import math
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, InputPartition

RECORD_SCHEMA = "collection string, page_offset bigint, degraded boolean, form string, record string"


class HttpTransport:
    """GET ``<base>/<collection>`` with query parameters; retries with backoff."""

    def __init__(self, base: str, user: str | None = None, password: str | None = None, timeout: float = 7.0,
                 retries: int = 5, backoff: float = 2.0, agency: str | None = None):
        self.base, self.user, self.password = base.rstrip("/"), user, password
        self.timeout, self.retries, self.backoff, self.agency = timeout, retries, backoff, agency

    def get(self, collection: str, params: dict) -> dict:
        query = {**({"aid": self.agency} if self.agency else {}), **params}
        url = f"{self.base}/{collection}?{urllib.parse.urlencode(query)}"
        request = urllib.request.Request(url)
        if self.user:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            request.add_header("Authorization", f"Basic {token}")
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return json.load(response)
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(self.backoff * (2 ** attempt))
        raise RuntimeError("unreachable")


def records_key(envelope: dict) -> str:
    for key in ("results", "filings", "filers"):
        if key in envelope:
            return key
    return "results"


def make_transport(options: dict):
    """``transport`` is ``http`` (default), or ``module:Class`` taking the options."""
    options = {k.lower(): v for k, v in options.items()}
    kind = options.get("transport", "http")
    if ":" in kind:
        import importlib
        module, _, cls = kind.partition(":")
        return getattr(importlib.import_module(module), cls)(options)
    return HttpTransport(options["base"], options.get("user"), options.get("password"),
                         float(options.get("timeout", 7)), int(options.get("retries", 5)), agency=options.get("agency"))


class _Page(InputPartition):
    def __init__(self, offset: int, page: int):
        self.offset, self.page = offset, page


class DisclosurePagesReader(DataSourceReader):
    def __init__(self, options: dict):
        # Spark hands options over with lower-cased keys.
        self.options = {k.lower(): v for k, v in dict(options).items()}
        self.form: str | None = self.options.get("form")

    def _params(self, offset: int, page: int, details: bool) -> dict:
        limit = int(self.options.get("limit", 1000))
        if self.options.get("paging", "offset") == "page":
            params = {"page": page, "limit": limit}
        else:
            params = {"offset": offset, "limit": limit}
        if details and self.options.get("parts"):
            params["parts"] = self.options["parts"]
        if self.form is not None:
            params["SpecificationForm"] = self.form
        return params

    def partitions(self):
        transport = make_transport(self.options)
        collection = self.options["collection"]
        limit = int(self.options.get("limit", 1000))
        first = transport.get(collection, self._params(0, 0, False))
        paged = self.options.get("paging", "offset") == "page"
        count = first.get("totalMatchingPages" if paged else "totalCount")
        if first.get("hasNextPage") is False:
            pages = 1
        elif count is None:
            raise ValueError(f"{collection}: the first page says neither how many follow nor that it is the last")
        else:
            pages = max(1, int(count) if paged else math.ceil(int(count) / limit))
        cap = int(self.options.get("maxpages", 0))
        if cap > 0:
            pages = min(pages, cap)
        return [_Page(p * limit, p) for p in range(pages)]

    def read(self, partition: _Page) -> Iterator[tuple]:
        transport = make_transport(self.options)
        collection = self.options["collection"]
        degraded = False
        try:
            envelope = transport.get(collection, self._params(partition.offset, partition.page, True))
        except Exception:
            if not self.options.get("parts"):
                raise
            envelope = transport.get(collection, self._params(partition.offset, partition.page, False))
            degraded = True
        for record in envelope.get(records_key(envelope), []):
            form = (record.get("specificationRef") or {}).get("name") if isinstance(record, dict) else None
            if self.form is not None and form != self.form:
                continue
            yield (collection, partition.offset, degraded, form, json.dumps(record))


class FormPagesReader(DisclosurePagesReader):
    """Asks the service for one form only. Spark takes this reader only where it may push filters to sources."""

    def pushFilters(self, filters):
        for f in filters:
            asked = isinstance(f, EqualTo) and f.attribute == ("form",) and isinstance(f.value, str)
            if asked and self.form in (None, f.value):
                self.form = f.value
            else:
                yield f


class DisclosurePages(DataSource):
    """``spark.read.format("disclosure_pages")``: one row per record of a paged collection."""

    @classmethod
    def name(cls) -> str:
        return "disclosure_pages"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        pushing = {k.lower(): v for k, v in dict(self.options).items()}.get("pushfilters") == "true"
        return (FormPagesReader if pushing else DisclosurePagesReader)(self.options)


def register(spark: SparkSession) -> None:
    """Register ``disclosure_pages`` with the session.

    Python workers rebuild the source and the per-key fetch function from
    pickles. This module needs only the standard library and PySpark, so it
    is pickled by value: executors read pages without the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(DisclosurePages)


def read_collection(spark: SparkSession, base: str, collection: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read one collection into its declared schema, plus ``degraded`` and ``page_offset``."""
    register(spark)
    pushing = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    reader = spark.read.format("disclosure_pages").option("base", base).option("collection", collection).option(
        "pushFilters", pushing)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    raw = reader.load()
    return raw.select(F.from_json("record", schema).alias("r"), "degraded", "page_offset").select(
        "r.*", "degraded", "page_offset")


def fetch_by_key(keys: DataFrame, key: str, collection: str, schema: T.StructType, options: dict,
                 concurrency: int = 16, param: str = "filingNid") -> DataFrame:
    """For each distinct parent key, read its child records (e.g. the lines of each filing).

    Keys are de-duplicated first and spread over ``concurrency`` tasks, which
    bounds the number of concurrent requests to the service. Options are those
    of the source: ``paging`` ``page`` counts pages instead of records, and
    ``parts`` asks for details.
    """
    register(keys.sparkSession)
    opts = {k.lower(): v for k, v in options.items()}
    limit = int(opts.get("limit", 1000))
    paged = opts.get("paging") == "page"
    parts = {"parts": opts["parts"]} if opts.get("parts") else {}

    def fetch(batches):
        import pandas as pd
        transport = make_transport(opts)
        for batch in batches:
            out_keys, out_records = [], []
            for k in batch[key]:
                page = 0
                while True:
                    place = {"page": page} if paged else {"offset": page * limit}
                    envelope = transport.get(collection, {param: k, **place, "limit": limit, **parts})
                    records = envelope.get(records_key(envelope), [])
                    out_keys += [k] * len(records)
                    out_records += [json.dumps(r) for r in records]
                    page += 1
                    pages = envelope.get("totalMatchingPages")
                    total = envelope.get("totalCount")
                    more = envelope.get("hasNextPage")
                    if more is None and pages is not None:
                        more = page < int(pages)
                    elif more is None and total is not None:
                        more = page * limit < int(total)
                    elif more is None:
                        more = len(records) == limit
                    if not more or not records:
                        break
            yield pd.DataFrame({"key": out_keys, "record": out_records})

    distinct = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct().repartition(concurrency)
    fetched = distinct.mapInPandas(fetch, "key string, record string")
    return fetched.select("key", F.from_json("record", schema).alias("r")).select("key", "r.*")
