"""Endpoint settings of the bundled APIs, ready for :func:`shredline.sources.scan.scan`.

Credentials are arguments; nothing here reads them from the environment. Seeds supply
what varies per request chain: a category URL, an account, a place or a user id.
"""

from __future__ import annotations

from .scan import Auth, Endpoint, Pagination

# Query of the characters endpoint: one page of results per request.
CHARACTERS_QUERY = (
    "query ($page: Int) { characters(page: $page) { results { id name status species } } }"
)

# Query of the refunds listing: a page of an account's refunds after a cursor.
REFUNDS_QUERY = (
    "query ($account: ID!, $first: Int, $after: ID) { refunds(account: $account, first: $first, after: $after) "
    "{ nodes { id charge amount currency status reason created } next_cursor } }"
)


def products(base: str = "https://api.shopfront.example") -> Endpoint:
    """Catalogue pages of ten; seeds carry ``url`` = ``{base}/products/category/<name>``."""
    return Endpoint(f"{base}/products", "products",
                    pagination=Pagination("offset", limit=10, limit_param="limit", offset_param="skip"))


def charges(token: str, base: str = "https://api.payhub.example") -> Endpoint:
    """Charges of an account, 100 per page, continued by the last charge id."""
    return Endpoint(f"{base}/v1/charges", "data", auth=Auth("bearer", secret=token),
                    pagination=Pagination("cursor", limit=100, cursor_param="starting_after",
                                          next_cursor_key="data[-1].id"))


def refunds(token: str, base: str = "https://api.payhub.example") -> Endpoint:
    """Refunds of an account by GraphQL POST, ten per page; seeds carry ``variables`` with ``account``."""
    return Endpoint(f"{base}/graphql", "data.refunds.nodes", auth=Auth("bearer", secret=token), graphql_query=REFUNDS_QUERY,
                    pagination=Pagination("graphql_cursor", limit=10, limit_param="first", cursor_param="after",
                                          next_cursor_key="data.refunds.next_cursor"))


def tickers(token: str, base: str = "https://api.quotefeed.example") -> Endpoint:
    """Reference tickers, 1000 per page, continued by ``next_url``."""
    return Endpoint(f"{base}/v3/reference/tickers", "results", auth=Auth("bearer", secret=token),
                    pagination=Pagination("next_url", limit=1000, next_url_key="next_url"))


def onecall(key: str, base: str = "https://api.skycast.example") -> Endpoint:
    """One forecast per place; seeds carry ``params`` with ``lat`` and ``lon``."""
    return Endpoint(f"{base}/data/3.0/onecall", None, params={"units": "imperial", "appid": key},
                    secret_params=("appid",))


def posts(base: str = "https://api.blogline.example") -> Endpoint:
    """Posts of one user per request; seeds carry ``params`` with ``userId``."""
    return Endpoint(f"{base}/posts", None)


def characters(base: str = "https://api.toonbase.example") -> Endpoint:
    """Characters by GraphQL POST, one page variable per request."""
    return Endpoint(f"{base}/graphql", "data.characters.results", graphql_query=CHARACTERS_QUERY,
                    pagination=Pagination("graphql_page", page_var="page"))


def invoices(token: str, base: str = "https://api.ledgerly.example") -> Endpoint:
    """Invoices by page number until a page is empty."""
    return Endpoint(f"{base}/v2/invoices", "invoices", auth=Auth("bearer", secret=token),
                    pagination=Pagination("page_number", page_param="page"))


def geo_lookup(base: str = "https://api.geoprobe.example") -> Endpoint:
    """One lookup per IP; seeds carry the request ``url`` built by ``path_requests`` or
    ``param_requests`` from the driving rows."""
    return Endpoint(base, "result")
