"""Polling station endpoints from executors and publishing their bodies.

A poll cycle spreads the station registry over tasks and fetches each
station's endpoint inside ``mapInPandas``, with a bounded pool of threads per
task, so that slow stations do not hold up the others.  Threads keep their
connections, as most stations share a few hosts.  Any function from URL
and timeout to status, error and body can take the place of the HTTP request.  Every attempt
gives a row with its status, error and latency; each body that is JSON
(documents and JSON error bodies alike) is published unchanged as one unkeyed
message on the raw topic.  A body that is not JSON is recorded but not
published.  What is JSON is decided as in the parse job.
"""

from __future__ import annotations

import datetime as dt
import http.client
import ssl
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import SplitResult, urlsplit, urlunsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from gaugeflow.config import IngestConfig
from gaugeflow.functions import jsonv as J
from gaugeflow.sources.topics import publish

#: From a URL and a timeout in seconds to an HTTP status, an error text and a body.
Fetch = Callable[[str, float], tuple[int | None, str | None, bytes]]

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("station_reference", T.StringType()),
        T.StructField("endpoint_url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)


def fetch_url(url: str, timeout: float) -> tuple[int | None, str | None, bytes]:
    """GET ``url``: (status, error, body).  No response gives a null status and the error text."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            body = response.read()
            # A file endpoint (recorded documents) has no HTTP status; reading it is a success.
            return response.status or (200 if url.startswith("file:") else None), None, body
    except urllib.error.HTTPError as e:
        return e.code, None, e.read() or b""
    except Exception as e:
        return None, f"{type(e).__name__}: {e}", b""


class KeptConnections(threading.local):
    """GET requests over one open connection per thread and host.

    Other schemes, proxies and redirects are left to ``fetch_url``.  A
    connection that the host has closed meanwhile is opened once more.  Threads
    share ``tls``, as loading the trusted certificates takes far longer than a failed request.
    """

    def __init__(self, tls: ssl.SSLContext | None = None):
        self.tls = tls or ssl.create_default_context()
        self.open: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def _get(self, parts: SplitResult, timeout: float) -> http.client.HTTPResponse:
        host = parts.scheme, parts.netloc
        if host not in self.open:
            if parts.scheme == "https":
                self.open[host] = http.client.HTTPSConnection(parts.netloc, timeout=timeout, context=self.tls)
            else:
                self.open[host] = http.client.HTTPConnection(parts.netloc, timeout=timeout)
        target = urlunsplit(("", "", parts.path or "/", parts.query, ""))
        self.open[host].request("GET", target, headers={"Accept": "application/json"})
        return self.open[host].getresponse()

    def __call__(self, url: str, timeout: float) -> tuple[int | None, str | None, bytes]:
        parts = urlsplit(url)
        if parts.scheme not in ("http", "https") or parts.scheme in urllib.request.getproxies():
            return fetch_url(url, timeout)
        host = parts.scheme, parts.netloc
        for known in (host in self.open, False):
            try:
                response = self._get(parts, timeout)
                body = response.read()
                return fetch_url(url, timeout) if response.status in (301, 302, 303, 307, 308) else (response.status, None, body)
            except Exception as e:
                if host in self.open:
                    self.open.pop(host).close()
                if not known or isinstance(e, TimeoutError):
                    return None, f"{type(e).__name__}: {e}", b""


def fetcher(timeout: float, fetch: Fetch | None = None, threads: int = 16) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The per-partition function for ``mapInPandas``: up to ``threads`` requests at a time, over kept connections unless ``fetch`` is given."""

    def attempt(get: Fetch, station: str, url: str) -> tuple:
        started = dt.datetime.now(dt.timezone.utc)
        clock = time.monotonic()
        status, error, body = get(url, timeout)
        elapsed = int((time.monotonic() - clock) * 1000)
        return station, url, started, status, error, elapsed, len(body), body.decode("utf-8", errors="replace") if body else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = fetch or KeptConnections(ssl.create_default_context())
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                rows = list(pool.map(partial(attempt, get), batch["station_reference"], batch["endpoint_url"]))
                yield pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields])

    return run


def poll_once(stations: DataFrame, tasks: int, timeout: float = 10.0, fetch: Fetch | None = None) -> DataFrame:
    """One poll of every station with an endpoint, spread round-robin over ``tasks`` tasks."""
    targets = stations.where(F.col("endpoint_url").isNotNull()).select("station_reference", "endpoint_url")
    attempts = targets.repartition(tasks).mapInPandas(fetcher(timeout, fetch), FETCH_SCHEMA)
    return attempts.withColumn("body", F.when(J.parse("body").isNotNull(), F.col("body")))


def recorded_poll(stations: DataFrame, answers: DataFrame, poll_no: int) -> DataFrame:
    """The JSON bodies (``value``) that one poll of every station gets from recorded endpoint answers."""
    bodies = answers.where((F.col("poll_no") == poll_no) & J.parse("body").isNotNull()).dropDuplicates(["endpoint_url"])
    return stations.select("endpoint_url").join(bodies, "endpoint_url").select(F.col("body").alias("value"))


def poll_and_publish(
    spark: SparkSession,
    stations: DataFrame,
    cfg: IngestConfig,
    tasks: int,
    timeout: float = 10.0,
    batch: str | None = None,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Poll every station once, publish each JSON body to the raw topic and return the attempts.

    The attempts are computed once (persisted) so that the publish and the
    returned log describe the same requests; the caller releases them.
    """
    attempts = poll_once(stations, tasks, timeout, fetch).persist()
    publish(attempts.where(F.col("body").isNotNull()).select(F.col("body").alias("value")), cfg, cfg.raw_topic, batch)
    return attempts


class PollNumbers(DataSource):
    """A stream of poll numbers from 0 on, one a micro-batch, up to option ``polls`` (without end by default).

    The number is the stream's offset, so a restarted query goes on with the next poll.
    """

    @classmethod
    def name(cls) -> str:
        return "poll_numbers"

    def schema(self) -> str:
        return "poll long"

    def simpleStreamReader(self, schema: T.StructType) -> SimpleDataSourceStreamReader:
        return PollNumberReader(int(self.options.get("polls", 1 << 62)))


class PollNumberReader(SimpleDataSourceStreamReader):
    def __init__(self, polls: int):
        self.polls = polls

    def initialOffset(self) -> dict:
        return {"poll": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        following = min(start["poll"] + 1, self.polls)
        return self.readBetweenOffsets(start, {"poll": following}), {"poll": following}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(poll,) for poll in range(start["poll"], end["poll"])])


def poll_stream(
    spark: SparkSession,
    stations_path: str,
    cfg: IngestConfig,
    tasks: int,
    timeout: float = 10.0,
    attempts_path: str | None = None,
    interval_seconds: int | None = None,
    fetch: Fetch | None = None,
    polls: int | None = None,
):
    """Poll every registered station every ``cfg.poll_seconds`` seconds, ``polls`` times in all or without end.

    Each micro-batch is one poll: it reads the current registry, polls it and
    publishes the bodies.  With ``attempts_path`` each poll's attempt log is written there too (one folder per poll, replaced
    on a retry).  Returns the started query; after the last poll it idles, and ``processAllAvailable`` waits for that.
    """
    spark.dataSource.register(PollNumbers)
    numbers = spark.readStream.format(PollNumbers.name())
    numbers = numbers.option("polls", polls).load() if polls is not None else numbers.load()

    def each(batch: DataFrame, _: int) -> None:
        for (poll,) in batch.collect():
            registry = spark.read.parquet(stations_path)
            attempts = poll_and_publish(spark, registry, cfg, tasks, timeout, f"poll-{poll}", fetch)
            if attempts_path:
                attempts.drop("body").write.mode("overwrite").parquet(f"{attempts_path}/batch={poll}")
            attempts.unpersist()

    return (
        numbers.writeStream.queryName("station_poll")
        .foreachBatch(each)
        .option("checkpointLocation", cfg.checkpoint("station_poll"))
        .trigger(processingTime=f"{interval_seconds or cfg.poll_seconds} seconds")
        .start()
    )
