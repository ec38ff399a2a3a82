"""HTTP enrichment: POST a JSON body per row and append values found in the reply.

Runs as ``mapInPandas``: each task opens one client, sends one request per row
(UTF-8 JSON, ``Content-Language: en-US``) with a timeout, and records either the
joined values of ``key`` in the reply or an error text. Requests are not
idempotent under task retries, so a service that counts calls sees at-least-once
delivery. The transport is pluggable: anything with
``post(url, body: bytes, headers: dict, timeout: float) -> (status, text)``.
"""

from __future__ import annotations

import http.client
import json
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

import eventide.operators.enrich as _this
from eventide.functions.json_values import find_values, join_values, parse_document

cloudpickle.register_pickle_by_value(_this)

HEADERS = {"Content-Type": "application/json; charset=UTF-8", "Content-Language": "en-US"}


class HttpTransport:
    """Blocking HTTP client that keeps its connection open between requests; one per task."""

    def __init__(self):
        self.place = None
        self.connection = None

    def post(self, url: str, body: bytes, headers: dict, timeout: float) -> tuple[int, str]:
        parts = urlsplit(url)
        fresh = self.place != (parts.scheme, parts.netloc)
        if fresh:
            if self.connection is not None:
                self.connection.close()
            kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
            self.connection, self.place = kind(parts.netloc, timeout=timeout), (parts.scheme, parts.netloc)
        target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        try:
            return self._send(target, body, headers)
        except ConnectionError:
            # The service may have closed an idle connection; a new one is tried once.
            if fresh:
                raise
            return self._send(target, body, headers)

    def _send(self, target: str, body: bytes, headers: dict) -> tuple[int, str]:
        try:
            self.connection.request("POST", target, body, headers)
            reply = self.connection.getresponse()
            return reply.status, reply.read().decode("utf-8", "replace")
        except Exception:
            self.connection.close()  # the next request opens it again
            raise


def subject_body(subject: str | None) -> bytes:
    """Request body naming the subject."""
    return json.dumps({"subject": subject, "fields": ["segment"], "lang": "en-US"}).encode("utf-8")


def enrich_reply(status: int | None, text: str | None, key: str, sep: str) -> tuple[str | None, str | None]:
    """(enriched, error) from one reply."""
    if status != 200:
        return None, f"http status {status}"
    try:
        doc = parse_document(text or "")
    except (ValueError, RecursionError):
        return None, "reply is not valid JSON"
    return join_values(find_values(doc, key), sep), None


def request_each(client, url: str, subjects: Iterable, key: str, sep: str, timeout_s: float,
                 body: Callable[[object], bytes] = subject_body) -> tuple[list, list]:
    """(enriched, errors) from one POST for each subject."""
    enriched, errors = [], []
    for subject in subjects:
        try:
            status, text = client.post(url, body(subject), dict(HEADERS), timeout_s)
            e, err = enrich_reply(status, text, key, sep)
        except Exception as exc:  # timeouts, refused connections: recorded per row
            e, err = None, f"{type(exc).__name__}: {exc}"
        enriched.append(e)
        errors.append(err)
    return enriched, errors


def http_enrich(
    df: DataFrame,
    url: str,
    subject_col: str,
    key: str = "segment",
    sep: str = "@@",
    transport_factory: Callable[[], object] | None = None,
    timeout_s: float = 5.0,
    body: Callable[[object], bytes] = subject_body,
    enriched_col: str = "enriched",
    error_col: str = "error",
) -> DataFrame:
    """Append ``enriched`` and ``error`` to each row from one POST per row.

    Select only the columns you need first: every column crosses to Python.
    """
    factory = transport_factory or HttpTransport
    out_schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(enriched_col, T.StringType()), T.StructField(error_col, T.StringType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = factory()
        for pdf in batches:
            enriched, errors = request_each(client, url, pdf[subject_col], key, sep, timeout_s, body)
            yield pdf.assign(**{enriched_col: enriched, error_col: errors})

    return df.mapInPandas(run, out_schema)
