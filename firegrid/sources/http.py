"""REST source: one HTTP GET per manifest row, with bounded parallelism.

The manifest is spread over ``parallelism`` partitions, so at most that many
requests run at once across the cluster.  The transport is injected: a
callable from URL to ``(status, body)``.  URLs carry a ``{KEY}`` placeholder;
the default transport replaces it with the secret read from an environment
variable of the executor (set through ``spark.executorEnv.*``), so the secret
never appears in a column, a plan or a log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from firegrid.config import KEY_PLACEHOLDER
from firegrid.sources.schemas import PAYLOAD_SCHEMA

Transport = Callable[[str], tuple]


class UrllibTransport:
    """GET with the standard library; the secret comes from an environment variable."""

    def __init__(self, secret_env: str | None = None, timeout_seconds: float = 60.0):
        self.secret_env = secret_env
        self.timeout_seconds = timeout_seconds

    def __call__(self, url: str):
        import os
        import urllib.error
        import urllib.request

        if self.secret_env:
            url = url.replace(KEY_PLACEHOLDER, os.environ.get(self.secret_env, ""))
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")
        except Exception:
            return None, None


#: Characters of bodies that a task holds before it passes them on.
_HELD_CHARS = 4_000_000


def fetch_payloads(manifest: DataFrame, transport: Transport, parallelism: int = 8) -> DataFrame:
    """Add ``status`` and ``body`` to each manifest row (region, url, object_key).

    A request that gets no answer has null status and body.  The result is
    lazy and each evaluation fetches again, so evaluate it once (save it).
    Bodies are passed on every few megabytes, not once per batch of requests.
    """

    def fetch(batches):
        import pandas as pd

        def frame(rows: list[tuple]):
            return pd.DataFrame(rows, columns=PAYLOAD_SCHEMA.names).astype({"status": "Int32"})

        for batch in batches:
            rows, held = [], 0
            for request in batch.itertuples(index=False):
                status, body = transport(request.url)
                rows.append((request.region, request.url, request.object_key, status, body))
                held += len(body or "")
                if held >= _HELD_CHARS:
                    yield frame(rows)
                    rows, held = [], 0
            if rows:
                yield frame(rows)

    return (
        manifest.select("region", "url", "object_key")
        .repartition(int(parallelism))
        .mapInPandas(fetch, PAYLOAD_SCHEMA)
    )
