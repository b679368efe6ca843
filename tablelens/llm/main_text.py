"""Extract the main text of web pages by a minimum cut.

A page is taken apart into blocks of text.  Two things speak for or against a block:
the containers around it with their names, and its own form (length, links, how it
ends), judged by a classifier.  Blocks whose containers leave no doubt are what the
classifier learns from, on a sample of up to ``FIT_PAGES`` pages of at most ``FIT_BYTES``.

Their sum is a capacity to one of the two ends of a flow network; edges between
neighbours, and between blocks of the same container, make it costly to part them.
The minimum cut labels all blocks of the page at once, so a short line among
paragraphs stays with them though it looks like a menu's.

Null pages and pages without main text give an empty text.
"""

from __future__ import annotations

import html
import math
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.worker import ship_by_value

ship_by_value(__name__)

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<svg\b(?:"[^"]*"|'[^']*'|[^'">])*/>
    |<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)>
    |<[/!?a-zA-Z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table
tbody td tfoot th thead title tr ul""".split())
#: What containers and the words in their class, id or role say about the text in them.
TAG_SCORES = {"nav": -8, "footer": -8, "aside": -8, "form": -8, "title": -20, "head": -20, "button": -8, "select": -8, "menu": -8,
              "dialog": -8, "article": 6, "main": 5}
NAME_SCORES = re.compile(r"""(?P<bad>^(?:ads?|adverts?|advertisements?|advertising|banner|promos?|promotion|sponsor(?:ed)?|cookies?|
    consent|gdpr|notices?|notification|alert|popup|modal|newsletter|subscribe|social|share|sharing|menu|nav|navbar|navigation|
    breadcrumbs?|footer|sidebar|widgets?|related|recommended|comments?|commentlist|respond|reply|disqus|login|search|toolbar|masthead)$)
    |(?P<good>^(?:article|content|post|entry|story|main)$)""", re.X)
NEAR, SAME_CONTAINER = 1.0, 1.0

FIT_PAGES, FIT_BYTES = 500, 100_000
#: Containers with a score this far from zero leave no doubt; a block's form never counts more than ``MOST_FORM``.
CLEAR, MOST_FORM = 5, 3.0
#: Used where a sample has no clear blocks of both kinds: offset, then a weight for each value of ``Block.form``.
USUAL_WEIGHTS = np.array([-3.0, 0.7, -5.0, 1.0, 1.0])


class Block(NamedTuple):
    """A block of text, the number of its container, what its containers say, and its form."""

    text: str
    container: int
    context: float
    form: tuple[float, ...]


def _form(text: str, linked: float, tag: str) -> tuple[float, ...]:
    """Length, share of linked text, whether it ends like a sentence, whether it is a heading."""
    return math.log1p(len(text)), linked, float(text[-1] in ".!?…:\"”。！？"), float(tag in ("h1", "h2", "h3"))


def _container_score(tag: str, rest: str) -> float:
    score = TAG_SCORES.get(tag, 0)
    for names in _NAMES.findall(rest) if rest else ():
        for word in re.split(r"[\s_-]+", "".join(names).lower()):
            if found := NAME_SCORES.match(word):
                score += -8 if found["bad"] else 1
    return score


def blocks(page: str) -> list[Block]:
    """Blocks of text in page order."""
    out: list[Block] = []
    stack, containers = [("", 0, 0.0)], 0
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, holder, context = stack[-1]
            out.append(Block(text, stack[-2][1] if tag == "p" and len(stack) > 1 else holder, context,
                             _form(text, min(1.0, linked / len(text)), tag)))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            parts.append(text)
            linked += len(text.strip()) * in_link
        elif tag := token["tag"]:
            tag = tag.lower()
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                parts.append(" ")
            elif tag in BLOCKS:
                close()
                if token["end"]:
                    for depth in range(len(stack) - 1, 0, -1):
                        if stack[depth][0] == tag:
                            del stack[depth:]
                            break
                elif tag != "hr":
                    if stack[-1][0] == "p":  # a paragraph ends where another block begins
                        stack.pop()
                    containers += 1
                    own = _container_score(tag, token["rest"])
                    if tag == "header" and not any(x[0] in ("article", "main") for x in stack):
                        own -= 8
                    # What speaks for an article says nothing for the adverts and comments inside it.
                    around = min(stack[-1][2], 0) if own < 0 else stack[-1][2]
                    stack.append((tag, containers, around + own))
    close()
    return out


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source, where a positive score ties a node to it and a negative one to the sink."""
    left: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        left[a][b] = left[a].get(b, 0) + weight
        left[b][a] = left[b].get(a, 0) + weight
    excess = list(scores)
    cut_off = [False] * len(scores)  # no way leads from here to the sink any more
    for start, score in enumerate(scores):
        while excess[start] > 1e-9 and not cut_off[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, room in left[node].items():
                    if room > 1e-9 and other not in came and not cut_off[other]:
                        came[other] = node
                        if excess[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in came:
                    cut_off[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((came[node], node))
                node = came[node]
            flow = min(excess[start], -excess[end], *(left[a][b] for a, b in path))
            for a, b in path:
                left[a][b] -= flow
                left[b][a] += flow
            excess[start] -= flow
            excess[end] += flow
    return cut_off


def fit_weights(pages: Iterable[str]) -> np.ndarray:
    """Weights of a block's form, by logistic regression on the blocks whose containers leave no doubt."""
    clear = [x for page in pages for x in blocks(page) if CLEAR <= abs(x.context) and x.context > TAG_SCORES["head"]]
    good = np.array([x.context > 0 for x in clear], float)
    if not 0 < good.sum() < len(good):
        return USUAL_WEIGHTS
    values = np.column_stack([np.ones(len(clear)), np.array([x.form for x in clear])])
    share = np.where(good > 0, 0.5 / good.sum(), 0.5 / (len(good) - good.sum()))  # both kinds weigh the same
    weights = np.zeros(values.shape[1])
    for _ in range(25):  # Newton's method; the small penalty keeps weights finite where the kinds don't overlap
        chance = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (share * (chance - good)) + 1e-3 * weights
        bend = (values * (share * chance * (1 - chance))[:, None]).T @ values + 1e-3 * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def scores(found: list[Block], weights: np.ndarray) -> list[float]:
    """How much speaks for each block, or against it if negative."""
    return [x.context + float(np.clip(weights[0] + np.dot(weights[1:], x.form), -MOST_FORM, MOST_FORM)) for x in found]


def main_text(page: str | None, weights: np.ndarray = USUAL_WEIGHTS) -> str:
    """The blocks of main text in page order, with an empty line between them."""
    found = blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, NEAR))
        if block.container in last:
            edges.append((last[block.container], i, SAME_CONTAINER))
        last[block.container] = i
    keep = minimum_cut(scores(found, weights), edges)
    return "\n\n".join(block.text for block, kept in zip(found, keep) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text`` in its place; an earlier column text is replaced."""
    pages = pages.drop("text")
    kept = [f for f in pages.schema.fields if f.name != "html"]
    sample = pages.where(F.octet_length("html") <= FIT_BYTES).select("html").orderBy(F.xxhash64("html"), "html").limit(FIT_PAGES)
    weights = fit_weights(row.html for row in sample.collect())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), weights) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), texts],
                                             names=[*(f.name for f in kept), "text"])

    return pages.mapInArrow(extract, T.StructType([*kept, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet")).select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
