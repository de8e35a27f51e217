"""An API as a Spark data source: ``spark.read.format("api_pages")``.

::

    spark.dataSource.register(ApiPages)
    pages = (spark.read.format("api_pages")
             .options(**scan_options(presets.products(), [{"chain_id": 1, "url": ".../products/category/shoes"}]))
             .load())

Each request chain is an input partition, so chains are fetched in parallel and a lost task
fetches its chain again. With ``concurrency``, an offset-paged chain is split into so many
strided walks. The rows are those of :func:`shredline.sources.scan.scan`, which takes its chains
from a DataFrame instead; use that for more chains than fit an option.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from .scan import PAGE_SCHEMA, Auth, Endpoint, HttpTransport, Pagination, RetryPolicy, walk_chain

_COLUMNS = [column.split()[0] for column in PAGE_SCHEMA.split(", ")]


def scan_options(endpoint: Endpoint, chains: list[dict], retry: RetryPolicy = RetryPolicy(), concurrency: int = 1) -> dict[str, str]:
    """The settings of a scan as reader options. ``chains`` are seeds with a ``chain_id``."""
    return {"endpoint": json.dumps(asdict(endpoint)), "chains": json.dumps(chains), "retry": json.dumps(asdict(retry)),
            "concurrency": str(concurrency)}


def _endpoint(text: str) -> Endpoint:
    fields = json.loads(text)
    auth, pagination = fields.pop("auth"), fields.pop("pagination")
    pagination["stop_statuses"] = tuple(pagination["stop_statuses"])
    fields["secret_params"] = tuple(fields["secret_params"])
    return Endpoint(**fields, auth=Auth(**auth) if auth else None, pagination=Pagination(**pagination))


@dataclass
class Chain(InputPartition):
    seed: dict
    phase: int
    stride: int


class ApiPages(DataSource):
    """Pages of an API; override :meth:`transport` to send requests another way."""

    @classmethod
    def name(cls) -> str:
        return "api_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def transport(self) -> Callable[[dict], dict]:
        return HttpTransport()

    def reader(self, schema) -> DataSourceReader:
        return ChainReader(self)


class ChainReader(DataSourceReader):
    def __init__(self, source: ApiPages):
        options = source.options
        self.source = source
        self.endpoint = _endpoint(options["endpoint"])
        retry = json.loads(options["retry"])
        self.retry = RetryPolicy(**retry | {"statuses": tuple(retry["statuses"])})
        self.chains = json.loads(options["chains"])
        self.stride = int(options.get("concurrency", "1")) if self.endpoint.pagination.kind == "offset" else 1

    def partitions(self) -> list[Chain]:
        return [Chain(seed, phase, self.stride) for seed in self.chains for phase in range(self.stride)]

    def read(self, partition: Chain) -> Iterator[tuple]:
        seed = partition.seed | {"phase": partition.phase, "stride": partition.stride}
        for page in walk_chain(self.endpoint, seed, self.source.transport(), self.retry):
            page["page_no"] = (page["page_no"] - 1) * partition.stride + partition.phase + 1
            page["chain_id"] = seed["chain_id"]
            yield tuple(page[column] for column in _COLUMNS)
