"""Spark batch and streaming data source for a paginated JSON resource of unknown size.

A few probe requests find the end offset. The offsets before it are partitioned into ranges, one per task. Only an empty
response marks the end: after a partial page the task requests the remainder, and an offset that keeps failing is
reported as missing and skipped. Every offset is therefore accounted for exactly once, regardless of the server's page
size. Streaming offsets are record offsets, and probing resumes from the latest one.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablework.session import materialize
from tablework.sources.downloads import BadAnswer, Client, LoadError, iter_body_chunks
from tablework.sources.tables import BIGINT, INT, TEXT, build_schema
from tablework.sources.tasks import flat_map_rows
from tablework.storage.store import Store, Transaction

FORMAT = "paged_json"

PAGE_SCHEMA = build_schema(
    page_offset=BIGINT, n_records=INT, http_status=INT, body=TEXT, error=TEXT
)

# If a service has not returned an empty response by this offset, assume it never will.
_MAX_OFFSET = 1 << 44

# During an outage only every Nth request backs off between retries; otherwise skipping a long outage would take days.
_FAILURES_PER_PAUSE = 100

# Target pages per task, unless that would leave cores idle or create too many tasks for Spark to plan efficiently.
_PAGES_PER_TASK, _MOST_TASKS = 64, 100_000


class Page(NamedTuple):
    """A response whose first ``n_records`` records are used or, if ``error`` is set, a single failed offset."""

    page_offset: int
    n_records: int
    http_status: int | None
    body: str | None
    error: str | None


@dataclass(frozen=True)
class PagedResource:
    """An offset-paginated endpoint that returns a JSON array of records.

    ``url`` must contain ``{offset}``, may contain ``{limit}``, and must request a stable sort order. More than
    ``longest_outage`` consecutive failed offsets mean that the service is down, which raises an error.
    """

    url: str
    page_size: int = 1000
    longest_outage: int = 100_000
    client: Client = Client()

    def __post_init__(self) -> None:
        if "{offset}" not in self.url or self.page_size < 1:
            raise ValueError(
                "A paged resource needs {offset} in its address, and a page size of 1 or more"
            )

    def find_end(self, limit: int | None = None, start: int = 0) -> int:
        """Return the first offset at or after ``start`` that has no records, capped at ``limit``.

        Uses exponential search followed by binary search. A failed probe is not treated as the end. If probes fail just
        before the end, an exponential search runs backwards: if it finds a record, the failed offsets count as part of
        the resource.
        """
        probe_cache, n_failures = {}, 0

        def probe(offset: int) -> bool | None:
            nonlocal n_failures
            if offset not in probe_cache:
                probe_cache[offset] = self._holds(offset, n_failures)
                n_failures = n_failures + 1 if probe_cache[offset] is None else 0
            return probe_cache[offset]

        if limit is not None and (limit <= start or probe(limit - 1)):
            return limit
        low, high = start, limit
        for offset in (start + 4**step - 1 for step in count()):
            if high is not None and offset >= high:
                break
            if offset > _MAX_OFFSET:
                raise LoadError(
                    f"The end of the resource is unknown: no position from {low} on gave an empty answer"
                )
            if probe(offset) is not None:
                low, high = (offset + 1, high) if probe(offset) else (low, offset)
        while True:
            high = low + bisect_left(
                range(low, high), True, key=lambda offset: probe(offset) is False
            )
            lookback = 1
            while lookback <= high - start and probe(high - lookback) is None:
                if lookback > self.longest_outage:
                    raise LoadError(
                        f"The end of the resource is unknown: no answer from {high - lookback} to {high - 1}"
                    )
                lookback *= 2
            if lookback > high - start or probe(high - lookback):
                return high
            low, high = min(low, high - lookback), high - lookback

    def read(self, start: int, stop: int) -> Iterator[Page]:
        """Yield the pages covering an offset range, in order.

        One bad record can fail a whole page, so the request size drops to 1 after a failure and then doubles with each
        success, up to ``page_size``.
        """
        offset = start
        request_size = self.page_size
        n_failures = 0
        while offset < stop:
            n_requested = min(request_size, stop - offset)
            page = self._ask(offset, n_requested, n_failures, may_be_empty=False)
            request_size = 1 if page.error else min(2 * request_size, self.page_size)
            if page.error and n_requested > 1:
                continue
            n_failures = n_failures + 1 if page.error else 0
            if n_failures > self.longest_outage:
                raise LoadError(
                    f"The service has failed at {n_failures} positions up to {offset}: {page.error}"
                )
            yield page
            offset += page.n_records

    def _holds(self, offset: int, n_failures: int) -> bool | None:
        """Return whether an offset is within the resource, or None if the request failed.

        An empty response is treated as transient if the next offset has a record.
        """
        page = self._ask(offset, 1, n_failures)
        if page.error or page.n_records:
            return None if page.error else True
        next_page = self._ask(offset + 1, 1, n_failures)
        return not next_page.error and next_page.n_records > 0

    def _ask(
        self, offset: int, n_requested: int, n_failures: int, may_be_empty: bool = True
    ) -> Page:
        def parse_response(response) -> tuple[int, str]:
            body = b"".join(iter_body_chunks(response)).decode(
                "utf-8-sig", errors="replace"
            )
            if not (n_records := _count_records(body)) and not may_be_empty:
                raise BadAnswer("no records, though the resource goes on")
            return min(n_records, n_requested), body

        url = self.url.replace("{offset}", str(offset)).replace(
            "{limit}", str(n_requested)
        )
        client = (
            replace(self.client, pause_secs=0)
            if n_failures % _FAILURES_PER_PAUSE
            else self.client
        )
        status, result, error = client.request(url, parse_response, retry_refusals=True)
        n_records, body = result or (1, None)
        return Page(offset, n_records, status, body, error)


def _count_records(body: str) -> int:
    with suppress(ValueError, RecursionError):
        # NaN and Infinity are not valid JSON; parsing them with int rejects them with a ValueError.
        records = json.loads(body, parse_constant=int)
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            return len(records)
    raise BadAnswer("no JSON array of records")


@dataclass
class PositionRange(InputPartition):
    """The offset range ``[start, stop)`` read by one task."""

    start: int
    stop: int


class PagedJsonSource(DataSource):
    """Data source that returns one row per :class:`Page` of a resource. Add it to a session with :func:`register`.

    The options ``url``, ``page_size`` and ``longest_outage`` are passed to :class:`PagedResource`. Offsets are read
    from ``start`` up to ``end``, in at least ``min_tasks`` partitions. If ``end`` is omitted it is found by probing, up
    to ``limit``. With ``stop_at_error`` a partition stops at its first failed offset.

    In streaming mode ``end`` is ignored, and each micro-batch contains the records appended since the previous one.
    """

    client = Client()

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return PAGE_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _PagedStreamReader(self.reader(schema))

    def reader(self, schema: StructType) -> _RangeReader:
        def get_int_options(*names: str) -> dict[str, int]:
            return {
                name: int(self.options[name])
                for name in names
                if self.options.get(name) is not None
            }

        resource = PagedResource(
            self.options["url"],
            client=self.client,
            **get_int_options("page_size", "longest_outage"),
        )
        stop_at_error = self.options.get("stop_at_error", "false").lower() == "true"
        return _RangeReader(
            resource,
            stop_at_error,
            **get_int_options("start", "end", "limit", "min_tasks"),
        )


@dataclass
class _RangeReader(DataSourceReader):
    resource: PagedResource
    stop_at_error: bool
    start: int = 0
    end: int | None = None
    limit: int | None = None
    min_tasks: int = 1

    def partitions(self) -> list[PositionRange]:
        end = self.resource.find_end(self.limit) if self.end is None else self.end
        offsets = range(self.start, end, self.resource.page_size)
        n_tasks = min(
            max(self.min_tasks, len(offsets) // _PAGES_PER_TASK),
            len(offsets),
            _MOST_TASKS,
        )
        starts = [
            offsets[len(offsets) * task // n_tasks] for task in range(n_tasks)
        ] or [end]
        return list(map(PositionRange, starts, [*starts[1:], end]))

    def read(self, partition: PositionRange) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(PAGE_SCHEMA)
        for page in self.resource.read(partition.start, partition.stop):
            # Yield Arrow batches: with plain rows, Spark would buffer 10,000 response bodies before sending any.
            yield pa.RecordBatch.from_pylist([page._asdict()], arrow_schema)
            if page.error and self.stop_at_error:
                return


class _PagedStreamReader(DataSourceStreamReader):
    """Tails a resource. A service that lags behind the highest end offset seen is treated as having no new data."""

    def __init__(self, range_reader: _RangeReader):
        self._ranges = range_reader
        self._end = range_reader.start

    def initialOffset(self) -> dict:
        return {"position": self._ranges.start}

    def latestOffset(self) -> dict:
        self._end = max(
            self._end, self._ranges.resource.find_end(self._ranges.limit, self._end)
        )
        return {"position": self._end}

    def partitions(self, start: dict, end: dict) -> list[PositionRange]:
        start_offset = start["position"]
        end_offset = end["position"]
        if end_offset < start_offset:
            raise LoadError(
                f"The resource has shrunk from {start_offset} to {end_offset} records"
            )
        self._end = max(self._end, end_offset)
        return replace(
            self._ranges, start=max(start_offset, self._ranges.start), end=end_offset
        ).partitions()

    def read(self, partition: PositionRange) -> Iterator[pa.RecordBatch]:
        return self._ranges.read(partition)


def register(spark: SparkSession, client: Client = Client()) -> None:
    """Register the ``paged_json`` data source to use ``client``, without exposing the client in query plans or logs."""
    spark.dataSource.register(
        type(PagedJsonSource.__name__, (PagedJsonSource,), {"client": client})
    )


def scan_pages(
    spark: SparkSession, resource: PagedResource, **options: int | bool
) -> DataFrame:
    """Read a resource with the ``options`` of :class:`PagedJsonSource`. Every Spark action resends the requests."""
    return _load(spark, spark.read, resource, options)


def stream_pages(
    spark: SparkSession, resource: PagedResource, **options: int | bool
) -> DataFrame:
    """Stream an append-only resource with the ``options`` of :class:`PagedJsonSource`."""
    return _load(spark, spark.readStream, resource, options)


def _load(
    spark: SparkSession, reader, resource: PagedResource, options: dict
) -> DataFrame:
    register(spark, resource.client)
    n_tasks = resource.client.n_tasks(spark)
    resource_options = {
        "url": resource.url,
        "page_size": resource.page_size,
        "longest_outage": resource.longest_outage,
    }
    return (
        reader.format(FORMAT)
        .options(**resource_options, min_tasks=n_tasks, **options)
        .load()
        .coalesce(n_tasks)
    )


def explode_numbered_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per ``record``, a map of strings, with its offset as ``record_no``."""
    parse_error = F.raise_error(
        F.format_string("Spark cannot parse the page at position %s", "page_offset")
    )
    records = F.slice(
        F.coalesce(F.from_json("body", "array<map<string, string>>"), parse_error),
        1,
        F.col("n_records"),
    )
    exploded = pages.where(F.isnull("error")).select(
        "page_offset", F.posexplode(records).alias("place", "record")
    )
    return exploded.selectExpr("page_offset + place AS record_no", "record")


def missing_positions(pages: DataFrame) -> DataFrame:
    """Return the ``record_no``, ``last_status`` and ``error`` of every offset that could not be read."""
    failed_pages = pages.where(F.isnotnull("error"))
    return failed_pages.selectExpr(
        "page_offset AS record_no", "http_status AS last_status", "error"
    )


def mirror_resource(
    resource: PagedResource,
    store: Store,
    limit: int | None = None,
    pages_per_commit: int = 50_000,
) -> None:
    """Incrementally load an append-only resource into the ``records`` table (see :func:`explode_numbered_records`).

    Failed offsets are tracked in ``missing_positions``. Both tables are committed atomically every ``pages_per_commit``
    pages, so an interrupted run loses at most that much work. Later runs request only the missing offsets and those
    that no run has reached.
    """
    end = resource.find_end(limit, _get_next_offset(store, "records"))
    start = get_mirror_end_offset(store)
    batch_size = pages_per_commit * resource.page_size
    for batch_start in range(start, end, batch_size) or [start]:
        pages = scan_pages(
            store.spark,
            resource,
            start=batch_start,
            end=min(batch_start + batch_size, end),
        )
        with store.transaction() as txn:
            if end < start and end != limit:
                # Offsets past a limit stay marked as missing, but those past the actual end do not exist, so drop them.
                txn.replace(
                    "missing_positions",
                    store.read("missing_positions").where(F.col("record_no") < end),
                )
            ingest_pages(
                resource,
                pages,
                txn,
                retried=F.col("record_no") < end if batch_start == start else None,
            )


def get_mirror_end_offset(store: Store) -> int:
    """Return the first offset that the store has neither ingested nor marked as missing."""
    return max(
        _get_next_offset(store, "records"), _get_next_offset(store, "missing_positions")
    )


def _get_next_offset(store: Store, table: str) -> int:
    return (
        (store.read(table).agg(F.max("record_no") + 1).first()[0] or 0)
        if table in store
        else 0
    )


def ingest_pages(
    resource: PagedResource, pages: DataFrame, txn: Transaction, retried: Column | None
) -> DataFrame:
    """Append new pages to a resource's mirror, and refetch the missing offsets that match the ``retried`` predicate.

    Returns the newly appended records, as stored.
    """
    pages = materialize(pages, "pages")
    if retried is not None and "missing_positions" in txn.tables:
        missing = txn.read("missing_positions")
        pages = pages.union(_refetch_offsets(resource, missing.where(retried)))
        txn.replace(
            "missing_positions", missing.where(~retried).union(missing_positions(pages))
        )
    else:
        txn.append("missing_positions", missing_positions(pages))
    return txn.append("records", explode_numbered_records(pages))


def _refetch_offsets(resource: PagedResource, missing_offsets: DataFrame) -> DataFrame:
    """Refetch the given offsets, batching consecutive ones into ranges."""

    def read_block(offsets: list[int]) -> Iterator[Page]:
        for _, run in groupby(enumerate(offsets), lambda pair: pair[1] - pair[0]):
            consecutive_offsets = [offset for _, offset in run]
            yield from resource.read(
                consecutive_offsets[0], consecutive_offsets[-1] + 1
            )

    by_block = missing_offsets.groupBy(
        F.expr(f"record_no DIV {resource.page_size} AS block")
    )
    blocks = resource.client.distribute(
        by_block.agg(F.sort_array(F.collect_list("record_no")).alias("numbers"))
    )
    return materialize(
        flat_map_rows(blocks, ["numbers"], read_block, PAGE_SCHEMA, ["block"]).drop(
            "block"
        ),
        "pages",
    )
