"""HTTP transport for GraphQL requests."""

from __future__ import annotations

import http.client
import json
import os
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache
from http import HTTPStatus
from typing import Any, NamedTuple
from urllib.parse import urlsplit

ENDPOINT_ENV_VAR = "ADLEDGER_ENDPOINT"
API_KEY_ENV_VAR = "ADLEDGER_API_KEY"


class TransportResponse(NamedTuple):
    """An HTTP status and body. Both are None if no response arrived, and `error` may say why."""

    http_status: int | None
    body: str | None
    error: str | None = None

    @property
    def is_transient(self) -> bool:
        """Whether this is a retryable failure: no response, a rate limit, or a server error."""
        status = self.http_status
        return status is None or status == HTTPStatus.TOO_MANY_REQUESTS or status >= 500


# Executes a query with its variables. Runs on the executors and may raise any exception.
Transport = Callable[[str, Mapping[str, Any]], TransportResponse]


@cache
def _get_connection(
    endpoint: str, timeout_seconds: float
) -> http.client.HTTPConnection:
    """Return this process's cached connection to `endpoint`. It reopens on use after `close`."""
    url = urlsplit(endpoint)
    connection_cls = (
        http.client.HTTPSConnection
        if url.scheme == "https"
        else http.client.HTTPConnection
    )
    proxy = urllib.request.getproxies().get(url.scheme)
    if not proxy or urllib.request.proxy_bypass(url.hostname):
        return connection_cls(url.hostname, url.port, timeout=timeout_seconds)
    connection = connection_cls(
        urlsplit(proxy).hostname, urlsplit(proxy).port, timeout=timeout_seconds
    )
    connection.set_tunnel(url.hostname, url.port)
    return connection


@dataclass(frozen=True)
class HttpTransport:
    """Sends POST requests with a bearer token. All requests in a task reuse one connection."""

    endpoint: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30

    def __post_init__(self):
        if urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError("the endpoint must be an http or https URL")
        # A malformed-header error would leak the key, since error messages are persisted.
        if not (self.api_key.isascii() and self.api_key.isprintable()):
            raise ValueError("the API key must be printable ASCII")

    @classmethod
    def from_environment(cls) -> HttpTransport:
        """Create a transport from `ADLEDGER_ENDPOINT` and `ADLEDGER_API_KEY`."""
        missing_vars = [
            name for name in (ENDPOINT_ENV_VAR, API_KEY_ENV_VAR) if not os.getenv(name)
        ]
        if missing_vars:
            raise ValueError(
                f"set {' and '.join(missing_vars)} to reach the reporting service"
            )
        return cls(os.environ[ENDPOINT_ENV_VAR], os.environ[API_KEY_ENV_VAR])

    def __call__(self, query: str, variables: Mapping[str, Any]) -> TransportResponse:
        payload = json.dumps({"query": query, "variables": variables}).encode()
        connection = _get_connection(self.endpoint, self.timeout_seconds)
        was_open = connection.sock is not None
        try:
            return self._post(connection, payload)
        except ConnectionError:
            if not was_open:
                raise
            # The server closed the idle keep-alive connection, so reconnect and retry once.
            return self._post(connection, payload)

    def _post(
        self, connection: http.client.HTTPConnection, payload: bytes
    ) -> TransportResponse:
        request_path = (
            urlsplit(self.endpoint)._replace(scheme="", netloc="").geturl() or "/"
        )
        headers = {
            "Content-Type": "application/json",
            "Accept": "application/json",
            "Authorization": f"Bearer {self.api_key}",
        }
        try:
            connection.request("POST", request_path, payload, headers)
            response = connection.getresponse()
            return TransportResponse(
                response.status, response.read().decode(errors="replace")
            )
        except Exception:
            connection.close()
            raise
