"""Turn plain chat transcripts into canonical turns.

Speaker markers in transcripts come in many spellings and are sometimes missing.  A hidden
Markov model has one state for the first line of each role's turn and one for further lines.
It sees each line's marker and form (question, instruction, empty), and the Viterbi path
through a transcript gives every line its role; turns are then rendered alike.

A role's usual marker is the spelling that its lines mostly have; a word like ``Context:`` or ``Q:``
within a text is an unusual one and rather belongs to that text.  Only the marker that opens a turn
is taken off, so no other text is lost.

Null and empty transcripts have no turns.  Text before any marker is kept: it goes to the role
that fits best.  Delimiters in a text are escaped when turns are rendered; ``read_rendered`` gives
the same turns back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablelens.functions.worker import ship_by_value

ship_by_value(__name__)

ROLES = ("system", "user", "assistant")
MARKERS = {"system": "system|instructions?|context", "user": "user|human|customer|client|question|q|me",
           "assistant": "assistant|ai|bot|agent|model|answer|a"}
_MARKER = re.compile(r"^\s*[#*\[<|(]*\s*(?:" + "|".join(f"(?P<{role}>{names})" for role, names in MARKERS.items())
                     + r")\s*[\]>|)*]*\s*(?::|>|\]|\|>|\*\*)\s*[*]*\s?", re.I)

#: States: the first line of a turn of each role, then a further line of each.
_START = np.log([0.3, 0.5, 0.18, 0.01, 0.005, 0.005])
_NEXT = np.log(np.array([
    # next turn: system, user, assistant; further line: system, user, assistant
    [0.0005, 0.59, 0.05, 0.3595, 0, 0],
    [0.0005, 0.02, 0.61, 0, 0.3695, 0],
    [0.0005, 0.56, 0.02, 0, 0, 0.4195],
    [0.0005, 0.59, 0.05, 0.3595, 0, 0],
    [0.0005, 0.02, 0.61, 0, 0.3695, 0],
    [0.0005, 0.56, 0.02, 0, 0, 0.4195]]) + 1e-12)
#: Chance of the usual marker of system, user or assistant, of none, and of an unusual marker of each, in every state.
_SEEN = np.log(np.array([[0.89, 0.003, 0.003, 0.09, 0.004, 0.003, 0.003], [0.003, 0.89, 0.003, 0.09, 0.003, 0.004, 0.003],
                         [0.003, 0.003, 0.89, 0.09, 0.003, 0.003, 0.004], *[[0.003, 0.003, 0.003, 0.961, 0.01, 0.01, 0.01]] * 3]))
#: Chance of each form (other, ends in a question mark, reads like an instruction, empty) in each state.
_FORM = np.log(np.array([[0.60, 0.05, 0.34, 0.01], [0.72, 0.25, 0.02, 0.01], [0.90, 0.07, 0.02, 0.01],
                         [0.65, 0.05, 0.20, 0.10], [0.70, 0.18, 0.02, 0.10], [0.82, 0.06, 0.02, 0.10]]))
_INSTRUCTION = re.compile(r"^\s*(you are|your task|always|never|act as|respond|answer only)\b", re.I)


def _observe(lines: list[str]) -> list[tuple[int, int, str]]:
    """Each line's marker, its form, and its text without the marker."""
    found = [_MARKER.match(x) for x in lines]
    spelling = lambda x: (x.lastgroup, x[0].strip().lower())
    # The most frequent spelling of each role, the first one on a tie.
    usual = {role: name for (role, name), _ in reversed(Counter(spelling(x) for x in found if x).most_common())}
    seen = []
    for line, x in zip(lines, found):
        text = line[x.end():] if x else line
        marker = len(ROLES) if not x else ROLES.index(x.lastgroup) + (0 if usual[x.lastgroup] == spelling(x)[1] else len(ROLES) + 1)
        seen.append((marker, 3 if not text.strip() else 2 if _INSTRUCTION.match(text) else 1 if text.rstrip().endswith("?") else 0, text))
    return seen


def best_states(seen: list[tuple[int, int]]) -> list[int]:
    """The likeliest states for a sequence of markers and forms."""
    score, back = _START + _SEEN[:, seen[0][0]] + _FORM[:, seen[0][1]], []
    for marker, form in seen[1:]:
        ways = score[:, None] + _NEXT
        back.append(ways.argmax(0))
        score = ways.max(0) + _SEEN[:, marker] + _FORM[:, form]
    states = [int(score.argmax())]
    for best in reversed(back):
        states.append(int(best[states[-1]]))
    return states[::-1]


def parse_transcript(transcript: str | None) -> list[tuple[str, str]]:
    """Role and text of each turn."""
    if not transcript or not transcript.strip():
        return []
    lines = transcript.split("\n")
    seen = _observe(lines)
    turns: list[tuple[str, list[str]]] = []
    for state, line, (marker, _, text) in zip(best_states([x[:2] for x in seen]), lines, seen):
        opens = state < len(ROLES) or not turns
        if opens:
            turns.append((ROLES[state % len(ROLES)], []))
        turns[-1][1].append(text if opens and marker % (len(ROLES) + 1) == state else line)
    return [(role, "\n".join(text).strip()) for role, text in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns between delimiters.  In texts, ``<|`` becomes ``<\\|``, and one more backslash goes where there are some."""
    escape = lambda text: re.sub(r"<(\\*)\|", r"<\1\\|", text)
    return "".join(f"<|{role}|>\n{escape(text)}\n<|end|>\n" for role, text in turns)


def read_rendered(chat: str) -> list[tuple[str, str]]:
    """The turns that ``render`` wrote."""
    found = re.findall(r"<\|(\w+)\|>\n(.*?)\n<\|end\|>\n", chat, re.S)
    return [(role, re.sub(r"<(\\*)\\\|", r"<\1|", text)) for role, text in found]


def format_transcripts(chats: DataFrame) -> DataFrame:
    """``chats`` with ``roles`` and ``formatted`` in place of ``transcript``; columns of these names are replaced."""
    chats = chats.drop("roles", "formatted")
    kept = [f for f in chats.schema.fields if f.name != "transcript"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse_transcript(x.as_py()) for x in batch.column("transcript")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array([[role for role, _ in x] for x in turns], pa.list_(pa.string())),
                 pa.array([render(x) for x in turns], pa.string())], names=[*(f.name for f in kept), "roles", "formatted"])

    return chats.mapInArrow(parse, T.StructType([*kept, T.StructField("roles", T.ArrayType(T.StringType())),
                                                 T.StructField("formatted", T.StringType())]))
