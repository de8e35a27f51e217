"""API scans that run on executors and produce a page table.

A scan starts from a DataFrame of *seeds*: one row per request chain (an account, a
category, a place, a driving input row). Chains are spread over partitions and walked
in parallel; within a chain, each request depends on the previous answer, so a chain is
walked in order by one task. Every answer becomes one row of the page table::

    chain_id LONG, page_no LONG, url STRING, request_body STRING, status INT,
    body STRING, next_token STRING, attempts INT, fetched_at TIMESTAMP

Requests go through a *transport*: any picklable callable ``transport(request) ->
response`` where ``request`` is a dict (method, url, headers, body) and ``response`` a
dict (status, headers, body). :class:`HttpTransport` talks HTTP with the standard
library; tests pass a function that replays recorded answers.

Fetching is a side effect: land the page table (write it) before anything reads it, and
derive resume state from landed pages, never from inside a task.
"""

from __future__ import annotations

import base64
import email.utils
import itertools
import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import url_component

PAGE_SCHEMA = (
    "chain_id long, page_no long, url string, request_body string, status int, body string, "
    "next_token string, attempts int, fetched_at timestamp"
)

# HTTP statuses (and connection resets, 104) that are retried.
RETRY_STATUSES = (104, 408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class Auth:
    """``basic`` (user, password) or ``bearer`` (token) credentials."""

    kind: str
    user: str = ""
    secret: str = ""

    def header(self) -> dict[str, str]:
        if self.kind == "basic":
            raw = f"{self.user}:{self.secret}".encode()
            return {"Authorization": "Basic " + base64.b64encode(raw).decode()}
        if self.kind == "bearer":
            return {"Authorization": f"Bearer {self.secret}"}
        raise ValueError(f"unknown auth {self.kind!r}")


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 5
    backoff: float = 1.0
    jitter: float = 0.2
    statuses: tuple[int, ...] = RETRY_STATUSES

    def delay(self, attempt: int, retry_after: float | None = None) -> float:
        if retry_after is not None:
            return retry_after
        return max(0.0, random.uniform(self.backoff - self.jitter, self.backoff + self.jitter)) * (2 ** attempt)


def retry_after_seconds(value: str | None, now: float | None = None) -> float | None:
    """``Retry-After`` as seconds: whole seconds or an HTTP date in the future."""
    if not value:
        return None
    value = value.strip()
    if value.isdigit():
        return float(value)
    try:
        when = email.utils.parsedate_to_datetime(value)
    except (TypeError, ValueError):
        return None
    now = time.time() if now is None else now
    return when.timestamp() - now if when.timestamp() > now else None


class HttpTransport:
    """Plain HTTP with the standard library; one instance per task."""

    def __init__(self, connect_timeout: float = 5.0, read_timeout: float = 10.0):
        self.timeout = max(connect_timeout, read_timeout)

    def __call__(self, request: dict) -> dict:
        data = request.get("body")
        req = urllib.request.Request(
            request["url"],
            data=data.encode() if data is not None else None,
            method=request.get("method", "GET"),
            headers=request.get("headers") or {},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return {"status": resp.status, "headers": dict(resp.headers), "body": resp.read().decode("utf-8")}
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return {"status": err.code, "headers": dict(err.headers or {}), "body": body}


def send(transport: Callable[[dict], dict], request: dict, retry: RetryPolicy, sleep=time.sleep) -> tuple[dict, int]:
    """One request with retries on retryable statuses and connection errors.

    A 429 or 503 with ``Retry-After`` waits as told. Returns the last response and the
    number of attempts; exhausted retries return the last failed response.
    """
    last: dict = {"status": None, "headers": {}, "body": None}
    for attempt in range(retry.attempts):
        try:
            last = transport(request)
        except (TimeoutError, ConnectionError, urllib.error.URLError, OSError):
            last = {"status": 104, "headers": {}, "body": None}
        status = last.get("status")
        if status not in retry.statuses:
            return last, attempt + 1
        if attempt + 1 < retry.attempts:
            ra = None
            if status in (429, 503):
                hdrs = {k.lower(): v for k, v in (last.get("headers") or {}).items()}
                ra = retry_after_seconds(hdrs.get("retry-after"))
            sleep(retry.delay(attempt, ra))
    return last, retry.attempts


class RequestFailed(RuntimeError):
    """A request got no usable answer, so its chain is incomplete."""


def answered_items(text: str | None, entrypoint: str | None) -> tuple[object, list]:
    """The document and the items of a status-200 answer.

    Only an empty body has no items by right. One that is cut off, is not JSON at all or lacks
    the entrypoint would end a chain too early, so it raises :class:`RequestFailed`.
    """
    if text is None or not text.strip():
        return None, []
    try:
        doc = json.loads(text)
    except ValueError:
        raise RequestFailed("the answer is not JSON") from None
    if isinstance(doc, dict) and doc.get("errors"):
        raise RequestFailed("GraphQL errors")
    at = doc
    for key in entrypoint.split(".") if entrypoint else ():
        if not isinstance(at, dict) or key not in at:
            raise RequestFailed(f"the answer has no {entrypoint!r}")
        at = at[key]
    return doc, items_of(doc, entrypoint)


def path_value(doc, path: str | None):
    """Value at a dotted path (``a.b``, ``data[-1].id``); None when absent."""
    if doc is None:
        return None
    if not path:
        return doc
    cur = doc
    for part in path.split("."):
        key, _, rest = part.partition("[")
        if key:
            if not isinstance(cur, dict) or key not in cur:
                return None
            cur = cur[key]
        while rest:
            idx, _, rest = rest.partition("]")
            rest = rest.lstrip("[")
            if not isinstance(cur, list):
                return None
            i = int(idx)
            if not -len(cur) <= i < len(cur):
                return None
            cur = cur[i]
    return cur


def items_of(doc, entrypoint: str | None) -> list:
    v = path_value(doc, entrypoint)
    if v is None:
        return []
    return v if isinstance(v, list) else [v]


def with_params(url: str, params: dict) -> str:
    if not params:
        return url
    parts = urllib.parse.urlsplit(url)
    q = urllib.parse.parse_qsl(parts.query, keep_blank_values=True)
    q = [(k, v) for k, v in q if k not in params] + [(k, str(v)) for k, v in params.items()]
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(q, quote_via=urllib.parse.quote)))


@dataclass(frozen=True)
class Pagination:
    """How a chain continues.

    * ``single``: one request.
    * ``offset``: ``offset_param``/``limit_param`` pages; stop after a page with fewer
      than ``limit`` items (an empty page included).
    * ``cursor``: ``cursor_param`` = value at ``next_cursor_key`` (``data[-1].id``).
    * ``next_url``: follow the URL at ``next_url_key``.
    * ``graphql_cursor``: POST ``{query, variables}`` with ``variables[cursor_param]`` = value at
      ``next_cursor_key``, null at first, and ``variables[limit_param]``.
    * ``graphql_page``: POST ``{query, variables}`` with ``variables[page_var]`` = 1, 2, ...
    * ``page_number``: ``page_param`` = 1, 2, ... until a page has no items.

    One of ``stop_statuses`` ends a ``cursor`` or ``next_url`` chain; anywhere else it is a failure.
    """

    kind: str = "single"
    limit: int | None = None
    limit_param: str = "limit"
    offset_param: str = "skip"
    start_offset: int = 0
    cursor_param: str = "starting_after"
    next_cursor_key: str = "data[-1].id"
    initial_value: str | None = None
    next_url_key: str = "next_url"
    page_var: str = "page"
    page_param: str = "page"
    stop_statuses: tuple[int, ...] = (400,)


@dataclass(frozen=True)
class Endpoint:
    url: str
    entrypoint: str | None = None
    method: str = "GET"
    params: dict = field(default_factory=dict)
    headers: dict = field(default_factory=dict)
    auth: Auth | None = None
    graphql_query: str | None = None
    #: Query parameters that are sent but left out of the landed URL.
    secret_params: tuple[str, ...] = ()
    pagination: Pagination = Pagination()
    #: Seconds before the first repeat of a request, where the API asks for another pace than usual.
    backoff: float | None = None


def without_params(url: str, names: tuple[str, ...]) -> str:
    """The URL without the named query parameters."""
    if not names:
        return url
    parts = urllib.parse.urlsplit(url)
    kept = [p for p in parts.query.split("&") if urllib.parse.unquote_plus(p.split("=")[0]) not in names]
    return urllib.parse.urlunsplit(parts._replace(query="&".join(kept)))


def walk_chain(endpoint: Endpoint, seed: dict, transport, retry: RetryPolicy, sleep=time.sleep) -> Iterator[dict]:
    """All pages of one chain, in order. ``seed`` may carry ``url``, ``params``, ``token``
    and ``variables``. Raises :class:`RequestFailed` after a page that is neither good nor a regular end."""
    p = endpoint.pagination
    if endpoint.backoff is not None:
        retry = replace(retry, backoff=endpoint.backoff)
    headers = dict(endpoint.headers)
    if endpoint.auth is not None:
        headers.update(endpoint.auth.header())
    origin = urllib.parse.urlsplit(endpoint.url).netloc
    params = {**endpoint.params, **(seed.get("params") or {})}
    if p.limit is not None and p.kind != "graphql_cursor":
        params[p.limit_param] = p.limit
    url = seed.get("url") or endpoint.url
    token = p.initial_value if seed.get("token") is None else seed["token"]
    offset = int(token) if p.kind == "offset" and token is not None else p.start_offset
    # strided offset scans: this walk reads pages phase, phase + stride, ... of the chain
    stride = int(seed.get("stride") or 1)
    if p.kind == "offset" and p.limit is not None:
        offset += int(seed.get("phase") or 0) * p.limit
    page = int(token) if p.kind in ("graphql_page", "page_number") and token is not None else 1
    seen: set[str] = set()
    for page_no in itertools.count(1):
        body = None
        req_url = url
        if p.kind == "offset":
            req_url = with_params(url, {**params, p.offset_param: offset})
        elif p.kind == "cursor":
            req_url = with_params(url, {**params, **({p.cursor_param: token} if token is not None else {})})
        elif p.kind == "next_url":
            req_url = with_params(url, params) if page_no == 1 and not seed.get("url") else url
        elif p.kind == "graphql_page":
            req_url = url
            body = json.dumps({"query": endpoint.graphql_query, "variables": {**(seed.get("variables") or {}), p.page_var: page}})
        elif p.kind == "graphql_cursor":
            variables = {**(seed.get("variables") or {}), p.limit_param: p.limit, p.cursor_param: token}
            body = json.dumps({"query": endpoint.graphql_query, "variables": variables})
        elif p.kind == "page_number":
            req_url = with_params(url, {**params, p.page_param: page})
        else:
            req_url = with_params(url, params)
            if endpoint.graphql_query is not None:
                body = json.dumps({"query": endpoint.graphql_query, "variables": seed.get("variables") or {}})
        method = "POST" if body is not None else endpoint.method
        same_origin = urllib.parse.urlsplit(req_url).netloc == origin
        req_headers = headers if same_origin else {k: v for k, v in headers.items() if k != "Authorization"}
        resp, attempts = send(transport, {"method": method, "url": req_url, "headers": req_headers, "body": body},
                              retry, sleep)
        status = resp.get("status")
        text = resp.get("body")
        shown = without_params(req_url, endpoint.secret_params)
        ended = status in p.stop_statuses and p.kind in ("cursor", "next_url")
        doc, items, problem = None, [], None
        if status == 200:
            try:
                doc, items = answered_items(text, endpoint.entrypoint)
            except RequestFailed as exc:
                problem = str(exc)
        elif not ended:
            problem = f"status {status}"
        nxt = None
        if status == 200 and items:
            if p.kind in ("cursor", "graphql_cursor"):
                nxt = path_value(doc, p.next_cursor_key)
            elif p.kind == "next_url":
                nxt = path_value(doc, p.next_url_key)
            elif p.kind == "offset":
                nxt = offset + len(items)
            elif p.kind in ("graphql_page", "page_number"):
                nxt = page + 1
        yield {
            "page_no": page_no, "url": shown, "request_body": body, "status": status, "body": text,
            "next_token": None if nxt is None else str(nxt), "attempts": attempts,
            "fetched_at": datetime.now(timezone.utc),
        }
        if problem:
            raise RequestFailed(f"{problem} after {attempts} attempts: {shown}")
        if ended or p.kind == "single":
            return
        if p.kind == "offset" and (not items or (p.limit is not None and len(items) < p.limit)):
            return
        if not items or nxt is None:
            return
        key = str(nxt)
        if key in seen:
            raise RuntimeError(f"repeating pagination token {key!r}")
        seen.add(key)
        if p.kind in ("cursor", "graphql_cursor"):
            token = key
        elif p.kind == "next_url":
            url = key
        elif p.kind == "offset":
            offset = int(nxt) if stride == 1 else offset + stride * (p.limit or len(items))
        elif p.kind in ("graphql_page", "page_number"):
            page = int(nxt)


def scan(
    seeds: DataFrame,
    endpoint: Endpoint,
    transport: Callable[[dict], dict] | None = None,
    retry: RetryPolicy = RetryPolicy(),
    partitions: int | None = None,
) -> DataFrame:
    """Walk every seed's chain on executors; returns the page table.

    ``seeds`` has ``chain_id`` and optionally ``url``, ``token``, ``params`` and ``variables`` (JSON
    objects as text). A request without a usable answer fails the scan. Each partition walks its chains one after another, so the number
    of partitions caps the requests in flight against the API.
    """
    cols = [c for c in ("chain_id", "url", "token", "params", "variables", "phase", "stride") if c in seeds.columns]
    s = seeds.select(*cols)
    if partitions:
        s = s.repartition(partitions, "chain_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tr = transport or HttpTransport()
        for pdf in batches:
            for row in pdf.to_dict("records"):
                seed = {
                    "url": row.get("url"),
                    "token": row.get("token"),
                    "params": json.loads(row["params"]) if row.get("params") else None,
                    "variables": json.loads(row["variables"]) if row.get("variables") else None,
                    "phase": row.get("phase"),
                    "stride": row.get("stride"),
                }
                stride = int(row.get("stride") or 1)
                for page in walk_chain(endpoint, seed, tr, retry):
                    if stride > 1:
                        # page numbers of the whole chain, not of this strided walk
                        page["page_no"] = (page["page_no"] - 1) * stride + int(row.get("phase") or 0) + 1
                    yield pd.DataFrame([{"chain_id": row["chain_id"], **page}])

    return s.mapInPandas(run, PAGE_SCHEMA)


def offset_scan(
    seeds: DataFrame,
    endpoint: Endpoint,
    concurrency: int = 5,
    transport: Callable[[dict], dict] | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """An offset-paged scan with ``concurrency`` requests in flight per chain.

    Each chain is split into ``concurrency`` strided walks (pages ``i``, ``i + n``,
    ``i + 2n``, ...) run by separate tasks; each walk stops at its first short or empty
    page. Against a well-behaved API this returns the same pages as a sequential walk,
    for at most one extra request per walk.
    """
    strided = (
        seeds.select("*", F.explode(F.sequence(F.lit(0), F.lit(concurrency - 1))).alias("phase"))
        .withColumn("stride", F.lit(concurrency))
        .repartition("chain_id", "phase")
    )
    return scan(strided, endpoint, transport, retry)


def path_requests(driving: DataFrame, template: str) -> DataFrame:
    """One request per driving row, ``{column}`` slots in the URL filled with the row's
    values, each percent-encoded as a path component."""
    parts: list = []
    rest = template
    while "{" in rest:
        pre, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        parts.append(F.lit(pre))
        parts.append(url_component(F.col(name).cast("string")))
    parts.append(F.lit(rest))
    return driving.withColumn("url", F.concat(*parts))


def param_requests(driving: DataFrame, base_url: str, columns: list[str]) -> DataFrame:
    """One request per driving row, each column sent as a query parameter."""
    pairs = [F.concat(F.lit(f"{c}="), url_component(F.col(c).cast("string"))) for c in columns]
    sep = "&" if "?" in base_url else "?"
    return driving.withColumn("url", F.concat(F.lit(base_url + sep), F.concat_ws("&", *pairs)))
