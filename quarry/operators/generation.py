"""Prompt completion with an ordered list of model providers.

Providers are ``(name, factory)`` pairs; ``factory()`` returns a callable
``prompt -> reply`` and runs once per task, so a client or model is set up
once per Python worker batch stream rather than once per row.  Each prompt
goes to the providers in order; an exception or an empty reply is an error
and the next provider is tried.  The result records which provider answered
or, when none did, the errors of all of them, so one bad prompt never fails
the job.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETION = "struct<output:string,provider:string,error:string>"

Provider = tuple[str, Callable[[], Callable[[str], str]]]

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def extractive_model() -> Callable[[str], str]:
    """An offline provider: the context sentence sharing the most words with the question.

    It reads the ``Context:`` and ``User Question:`` parts of the prompt; the
    first sentence wins ties and answers when no word is shared.  It replies
    '' (an error, so the next provider is tried) when the context is empty.
    """

    def run(prompt: str) -> str:
        ctx, _, rest = prompt.partition("User Question:")
        ctx = ctx.split("Context:", 1)[-1]
        question = rest.split("Answer:", 1)[0]
        q = set(_WORD.findall(question.lower()))
        best, best_score = "", -1
        for block in ctx.split("\n\n"):
            body = re.sub(r"^\s*\[\d+\]\s*", "", block)
            for sent in _SENTENCE_END.split(body.strip()):
                if not sent.strip():
                    continue
                score = len(q & set(_WORD.findall(sent.lower())))
                if score > best_score:
                    best, best_score = sent.strip(), score
        return best

    return run


DEFAULT_PROVIDERS: list[Provider] = [("extractive", extractive_model)]


def outline_model() -> Callable[[str], str]:
    """An offline writer: the ``Topic:`` of the prompt as title, and a section for each
    block of its ``Context:``, headed by the block's first line."""

    def run(prompt: str) -> str:
        head, _, facts = prompt.partition("Context:\n")
        topic = head.partition("Topic: ")[2].partition("\n")[0]
        sections = [block.partition("\n") for block in facts.split("\n\n") if block.strip()]
        return "\n\n".join([f"# {topic}", *(f"## {title}\n\n{text}" if text else title for title, _, text in sections)])

    return run


DRAFT_PROVIDERS: list[Provider] = [("outline", outline_model)]


def complete_col(prompt: Column, providers: list[Provider] = DEFAULT_PROVIDERS) -> Column:
    """``struct(output, provider, error)`` per prompt; a null prompt is not sent anywhere."""

    def run(it: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        clients: list = [None] * len(providers)
        for s in it:
            rows = []
            for p in s:
                if p is None:
                    rows.append((None, None, None))
                    continue
                errors = []
                done = None
                for i, (name, factory) in enumerate(providers):
                    try:
                        if clients[i] is None:
                            clients[i] = factory()
                        reply = clients[i](p)
                        if reply is None or not str(reply).strip():
                            raise ValueError("empty reply")
                        done = (str(reply), name, None)
                        break
                    except Exception as exc:
                        errors.append(f"{name}: {type(exc).__name__}: {exc}"[:300])
                rows.append(done or (None, None, "; ".join(errors)))
            yield pd.DataFrame(rows, columns=["output", "provider", "error"])

    return F.pandas_udf(run, COMPLETION)(prompt)
