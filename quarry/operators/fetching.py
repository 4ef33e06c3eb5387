"""Fetching web pages for a table of URLs, one result row per URL.

The fetcher is a caller's function ``url -> (status, body)`` built once per
task by a factory; the default uses the standard library with a timeout.
A failure (exception, non-2xx status or an unsupported scheme) is recorded
in ``error`` for that URL and the batch goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FETCHED = "struct<status:int,html:string,error:string>"


def http_fetcher(timeout: float = 10.0) -> Callable[[str], tuple[int, str]]:
    import urllib.request

    def fetch(url: str) -> tuple[int, str]:
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError("unsupported scheme")
        req = urllib.request.Request(url, headers={"User-Agent": "quarry-fetch/1.0"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            body = resp.read()
            charset = resp.headers.get_content_charset() or "utf-8"
            return int(resp.status), body.decode(charset, errors="replace")

    return fetch


def fetch_col(url: Column, factory: Callable[[], Callable[[str], tuple[int, str]]] = http_fetcher) -> Column:
    def run(it: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fetch = factory()
        for s in it:
            rows = []
            for u in s:
                try:
                    status, html = fetch(u)
                    if not 200 <= status < 300:
                        rows.append((status, None, f"http status {status}"))
                    else:
                        rows.append((status, html, None))
                except Exception as exc:
                    code = getattr(exc, "code", None)
                    rows.append((int(code) if isinstance(code, int) else None, None, f"{type(exc).__name__}: {exc}"[:300]))
            yield pd.DataFrame(rows, columns=["status", "html", "error"])

    return F.pandas_udf(run, FETCHED)(url)
