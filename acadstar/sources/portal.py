"""A client for the finance portal, as a Spark data source with one partition per term.

The function that fetches a term's answer is an argument, so tests replay
recorded answers and a site can add its own credentials or retries. It takes a
term id and returns the HTTP status and the body. An OSError, which all
network failures are, counts as no answer.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from acadstar.session import materialize
from acadstar.sources import feeds

Fetch = Callable[[str], tuple[int, str]]


def http_fetch(url: str, timeout: float = 30) -> Fetch:
    """Fetch over HTTP: a GET of `url` with the term as its parameter term_id."""
    def fetch(term_id: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(f"{url}?{urllib.parse.urlencode({'term_id': term_id})}", timeout=timeout) as answer:
                return answer.status, answer.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, ""
    return fetch


@dataclass
class TermRequest(InputPartition):
    term_id: str


def portal_source(fetch: Fetch) -> type[DataSource]:
    """The data source `finance_portal` over one way to fetch. Its option `terms` is a JSON list of term ids."""
    class Reader(DataSourceReader):
        def __init__(self, terms: list[str]):
            self.terms = terms

        def partitions(self) -> list[TermRequest]:
            return [TermRequest(term) for term in self.terms]

        def read(self, partition: TermRequest) -> Iterator[tuple]:
            try:
                yield (partition.term_id, *fetch(partition.term_id))
            except OSError:
                yield partition.term_id, None, None

    class Portal(DataSource):
        @classmethod
        def name(cls) -> str:
            return "finance_portal"

        def schema(self) -> str:
            return "requested_term string, status int, body string"

        def reader(self, schema: StructType) -> DataSourceReader:
            return Reader(json.loads(self.options["terms"]))

    return Portal


def fetch_finance(spark: SparkSession, fetch: Fetch, term_files: dict[str, str], files: DataFrame) -> DataFrame:
    """Finance records of every term in `term_files`, from the portal or else from the named file's rows in `files`.

    Each term is asked for once: the answers are stored before anything reads
    them. A body is an envelope, a bare array or JSON Lines.
    """
    if not term_files:
        return feeds.finance_answers(spark.createDataFrame([], f"requested_term string, fallback_file string, status int, "
                                                               f"data array<{feeds.FINANCE_ITEM.simpleString()}>"), files)
    spark.dataSource.register(portal_source(fetch))
    answers = materialize(
        spark.read.format("finance_portal").option("terms", json.dumps(list(term_files))).load(), "finance-portal")
    named = spark.createDataFrame(list(term_files.items()), "requested_term string, fallback_file string")
    data = F.transform(feeds.json_objects(F.col("body")), lambda item: F.from_json(item, feeds.FINANCE_ITEM))
    return feeds.finance_answers(answers.join(named, "requested_term").withColumn("data", data), files)
