"""Small per-value Python helpers, applied through Arrow-batched pandas UDFs.

They cover what native expressions cannot state exactly: RFC-4180 CSV
records with quoted line breaks, YAML front matter, and strict JSON
parsing (Spark's parser accepts single quotes and trailing text).
"""

from __future__ import annotations

import csv
import io
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_RECORDS = "array<array<string>>"


def csv_records(text: str | None) -> list[list[str]] | None:
    """CSV records of a text (CRLF or LF ends records; quotes may hold commas and breaks)."""
    if text is None:
        return None
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))  # a field may be as long as the text
    return [list(r) for r in csv.reader(io.StringIO(text, newline=""))]


def csv_text(records: list[list[str]]) -> str:
    """Records written back as CSV with ``\\n`` line ends and minimal quoting."""
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerows(records)
    return buf.getvalue()


def csv_head(text: str | None, max_records: int = 2000) -> str | None:
    """Header plus the first ``max_records`` records, re-written as CSV."""
    recs = csv_records(text)
    if recs is None:
        return None
    return csv_text(recs[: max_records + 1])


def _series(fn, s: pd.Series) -> pd.Series:
    return pd.Series([fn(x) for x in s], dtype=object)


def csv_records_col(c: Column) -> Column:
    return F.pandas_udf(lambda s: _series(csv_records, s), CSV_RECORDS)(c)


def csv_head_col(c: Column, max_records: int = 2000) -> Column:
    return F.pandas_udf(lambda s: _series(lambda t: csv_head(t, max_records), s), "string")(c)


def yaml_mapping(text: str | None) -> dict | None:
    """Top-level mapping of a YAML document with values as strings; {} when not a mapping."""
    import yaml

    if text is None:
        return None
    try:
        data = yaml.safe_load(text)
    except yaml.YAMLError:
        return {}
    if not isinstance(data, dict):
        return {}
    return {str(k): str(v) for k, v in data.items()}


def yaml_mapping_col(c: Column) -> Column:
    return F.pandas_udf(lambda s: _series(yaml_mapping, s), "map<string,string>")(c)


MANIFEST_LINE = "struct<is_object:boolean,url:string,text:string,has_source:boolean,source:string>"


def manifest_line(line: str | None) -> dict:
    """Route fields of one stripped manifest line; ``is_object`` false for blank or bad lines."""
    out = {"is_object": False, "url": None, "text": None, "has_source": False, "source": None}
    if not line:
        return out
    try:
        obj = json.loads(line)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    out["is_object"] = True
    url, text = obj.get("url"), obj.get("text")
    out["url"] = url if isinstance(url, str) and url else None
    out["text"] = text if isinstance(text, str) and text else None
    if "source" in obj:
        out["has_source"] = True
        src = obj["source"]
        out["source"] = src if src is None or isinstance(src, str) else json.dumps(src)
    return out


def manifest_line_col(c: Column) -> Column:
    def run(s: pd.Series) -> pd.DataFrame:
        cols = ["is_object", "url", "text", "has_source", "source"]
        return pd.DataFrame([manifest_line(x) for x in s], columns=cols)

    return F.pandas_udf(run, MANIFEST_LINE)(c)


NO_FACTS = "No real-time facts found."
SNIPPETS = "struct<kind:string,text:string>"


def search_response_text(body: str | None, n_results: int = 3, content_chars: int = 1000, max_chars: int = 6000) -> dict | None:
    """Context text of a stored web-search response; None when it is not a JSON object."""
    if body is None:
        return None
    try:
        data = json.loads(body)
    except ValueError:
        return None
    if not isinstance(data, dict):
        return None
    if "organic_results" in data:
        items = data.get("organic_results") or []
        snips = [
            r["snippet"]
            for r in items
            if isinstance(r, dict) and isinstance(r.get("snippet"), str)
        ]
        return {"kind": "snippets", "text": "\n".join(snips) if snips else NO_FACTS}
    if "results" in data:
        items = [h for h in (data.get("results") or [])[:n_results]]
        blocks = []
        for h in items:
            h = h if isinstance(h, dict) else {}
            title = h.get("title")
            content = h.get("content")
            title = "" if title is None else str(title)
            content = "" if content is None else str(content)
            blocks.append(f"{title}\n{content[:content_chars]}".strip())
        joined = "\n\n".join(blocks)
        return {"kind": "results", "text": joined[:max_chars].rstrip()}
    return {"kind": "none", "text": NO_FACTS}


def search_response_col(c: Column) -> Column:
    def run(s: pd.Series) -> pd.DataFrame:
        rows = [search_response_text(x) or {"kind": None, "text": None} for x in s]
        return pd.DataFrame(rows, columns=["kind", "text"])

    return F.pandas_udf(run, SNIPPETS)(c)


def rich_text(tree: dict | list) -> str:
    """The text of a rich-text document in reading order, a line per paragraph or heading.

    Open nodes wait on a stack, so documents may be nested to any depth.
    """
    parts, waiting = [], [tree]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            parts.append(node)
        elif isinstance(node, list):
            waiting += reversed([child for child in node if not isinstance(child, str)])
        elif isinstance(node, dict):
            kind, text = node.get("type"), node.get("text")
            if kind in ("paragraph", "heading"):
                waiting.append("\n")
            if isinstance(node.get("content"), list):
                waiting.append(node["content"])
            if kind == "text" and isinstance(text, str):
                waiting.append(text)
    return "".join(parts)


def description_text(payload: str | None) -> str | None:
    """Plain text of ``fields.description`` in a tracker payload.

    A string is stripped, null or absent gives '', a rich-text tree is
    flattened depth-first and stripped.  None when the payload is not JSON.
    """
    if payload is None:
        return None
    try:
        data = json.loads(payload)
    except ValueError:
        return None
    fields = data.get("fields") if isinstance(data, dict) else None
    desc = fields.get("description") if isinstance(fields, dict) else None
    if desc is None:
        return ""
    if isinstance(desc, str):
        return desc.strip()
    if isinstance(desc, (dict, list)):
        return rich_text(desc).strip()
    return str(desc).strip()


def description_text_col(c: Column) -> Column:
    return F.pandas_udf(lambda s: _series(description_text, s), "string")(c)


REPLY_SUMMARY = "struct<is_object:boolean,tldr:string,bullets:array<string>,voiceover:string>"


def reply_summary(text: str | None) -> dict:
    """Summary fields of a stored model reply that is a strict JSON object.

    ``is_object`` is false when the reply is null or not a JSON object;
    fields that are absent or of the wrong type are None; non-string
    bullets are left out.
    """
    out = {"is_object": False, "tldr": None, "bullets": None, "voiceover": None}
    if text is None:
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    out["is_object"] = True
    if isinstance(obj.get("tldr"), str):
        out["tldr"] = obj["tldr"]
    if isinstance(obj.get("bullets"), list):
        out["bullets"] = [b for b in obj["bullets"] if isinstance(b, str)]
    if isinstance(obj.get("voiceover"), str):
        out["voiceover"] = obj["voiceover"]
    return out


def reply_summary_col(c: Column) -> Column:
    def run(s: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([reply_summary(x) for x in s], columns=["is_object", "tldr", "bullets", "voiceover"])

    return F.pandas_udf(run, REPLY_SUMMARY)(c)
