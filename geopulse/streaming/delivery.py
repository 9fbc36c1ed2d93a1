"""Delivery of documents with a journal of what the endpoint accepted.

Each attempt at a batch asks the journal first and sends only the documents that are
still missing.  A refused document doesn't stop the others; the attempt is written to the journal and then fails,
so that the batch is tried again.
"""

from __future__ import annotations

import http.client
import urllib.parse
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sends some documents (doc_id, document, refused: earlier refusals) and tells for each whether it was accepted.
Endpoint = Callable[[pd.DataFrame], list[bool]]


class DeliveryRefused(RuntimeError):
    """Some documents of a batch were refused; the journal has the others."""


def retried(run: Callable[[], None], tries: int) -> None:
    """Run a streaming job again from its checkpoint while documents are refused, ``tries`` times at most."""
    for left in reversed(range(tries)):
        try:
            return run()
        except Exception as err:  # a query wraps the errors of its batches
            if DeliveryRefused.__name__ not in str(err) or not left:
                raise


class HttpEndpoint:
    """Puts each document to ``<url>/<doc_id>``; any answer of 2xx accepts it."""

    def __init__(self, url: str, method: str = "PUT", timeout: float = 30.0):
        self.parts, self.method, self.timeout = urllib.parse.urlsplit(url), method, timeout

    def __call__(self, docs: pd.DataFrame) -> list[bool]:
        secure = self.parts.scheme == "https"
        kind = http.client.HTTPSConnection if secure else http.client.HTTPConnection
        connection, accepted = kind(self.parts.netloc, timeout=self.timeout), []
        try:
            for doc_id, document in zip(docs["doc_id"], docs["document"], strict=True):
                target = f"{self.parts.path.rstrip('/')}/{urllib.parse.quote(doc_id, safe='')}"
                try:
                    connection.request(self.method, target, document.encode(), {"Content-Type": "application/json"})
                    answer = connection.getresponse()
                    answer.read()
                    accepted.append(200 <= answer.status < 300)
                except (OSError, http.client.HTTPException):
                    connection.close()  # the next request opens a new one
                    accepted.append(False)
        finally:
            connection.close()
        return accepted


class DeliveryJournal:
    """Sends the documents of each batch until the endpoint has accepted every one.

    The journal is a table of ``doc_id, accepted`` with one folder for each attempt at a batch.  It
    outlives the job, so a restart goes on where the last attempt ended.  An attempt is recorded once all of it has been
    sent.  If an executor is lost in between, its documents are sent again under the same ids.
    """

    def __init__(self, spark: SparkSession, path: str, endpoint: Endpoint):
        self.spark, self.path, self.endpoint = spark, path.rstrip("/"), endpoint

    def attempts(self, batch_id: int | None = None) -> DataFrame:
        """What was sent so far: ``doc_id, accepted, batch_id, attempt``."""
        folder = self.path if batch_id is None else f"{self.path}/batch_id={batch_id}"
        schema = "doc_id string, accepted boolean, batch_id int, attempt int"
        try:
            return self.spark.read.schema(schema).option("basePath", self.path).parquet(folder)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def send(self, docs: DataFrame, batch_id: int) -> None:
        """Send the documents (``doc_id, document``) of a batch that the endpoint hasn't accepted yet.

        Raises ``DeliveryRefused`` if some are still missing afterwards.
        """
        sent = self.attempts(batch_id)
        attempt = (sent.agg(F.max("attempt")).first()[0] or 0) + 1
        known = sent.groupBy("doc_id").agg(
            F.max("accepted").alias("done"), F.count_if(~F.col("accepted")).alias("refused")
        )
        missing = docs.select("doc_id", "document").join(known, "doc_id", "left").where("done IS NOT TRUE").select(
            "doc_id", "document", F.coalesce("refused", F.lit(0)).alias("refused")
        )
        endpoint = self.endpoint

        def request(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"doc_id": batch["doc_id"], "accepted": endpoint(batch)})

        folder = f"{self.path}/batch_id={batch_id}/attempt={attempt}"
        missing.mapInPandas(request, "doc_id string, accepted boolean").write.parquet(folder)
        refused = self.spark.read.parquet(folder).where("NOT accepted").count()
        if refused:
            raise DeliveryRefused(f"{refused} documents of batch {batch_id} were refused in attempt {attempt}")
