"""Chat turns recovered from plain transcripts by a hidden Markov model.

A transcript is text in which speakers are marked in varying ways ("User:",
"### Assistant", "Q:"), or now and then not at all.  Each line is observed as
the kind of marker it starts with, its length, whether it asks a question and
whether it follows an empty line.  The hidden state is the line's speaker and
whether the line starts a turn; Viterbi finds the likeliest sequence of states,
and turns are rendered in one canonical format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")

#: Names that transcripts use for each role, matched at the start of a line.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "you"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model"),
}
_ROLE_OF = {name: role for role, names in enumerate(SPEAKERS.values()) for name in names}
_NAMES = "|".join(sorted(_ROLE_OF, key=len, reverse=True))
_MARKER = re.compile(rf"\s*(?:\*\*|#+\s*|\[|<)?({_NAMES})(?:\*\*:|:\*\*|:|\]:?|>:?|\s*$)\s*", re.IGNORECASE)

#: States: a role's first line of a turn, then its further lines.
STATES = 2 * len(ROLES)
_LENGTHS = (0, 1, 40, 120, 400)
OBSERVATIONS = (len(ROLES) + 1) * len(_LENGTHS) * 2 * 2


def marker(line: str) -> tuple[int, int]:
    """The role that a line names as its speaker (len(ROLES) if none), and where
    the rest of the line starts."""
    found = _MARKER.match(line)
    return (_ROLE_OF[found[1].lower()], found.end()) if found else (len(ROLES), 0)


def observe(lines: list[str]) -> np.ndarray:
    """The number of each line's observation."""
    seen, after_gap = [], True
    for line in lines:
        role, start = marker(line)
        length = sum(len(line) - start >= least for least in _LENGTHS) - 1
        asks = line.rstrip().endswith("?")
        seen.append(((role * len(_LENGTHS) + length) * 2 + asks) * 2 + after_gap)
        after_gap = not line.strip()
    return np.array(seen, int)


@dataclass
class SpeakerModel:
    """Logarithms of the probabilities to start in a state, to move between
    states, and to observe something in a state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def states(self, seen: np.ndarray) -> np.ndarray:
        """The likeliest sequence of states (Viterbi); the first of equals."""
        if not len(seen):
            return seen
        best = self.start + self.emits[:, seen[0]]
        back = np.zeros((len(seen), STATES), np.int8)
        for at in range(1, len(seen)):
            reached = best[:, None] + self.moves
            back[at] = reached.argmax(0)
            best = reached.max(0) + self.emits[:, seen[at]]
        path = np.empty(len(seen), int)
        path[-1] = best.argmax()
        for at in range(len(seen) - 1, 0, -1):
            path[at - 1] = back[at, path[at]]
        return path


def fit_speakers(labelled: DataFrame, max_transcripts: int = 5_000) -> SpeakerModel:
    """Count states and observations in ``labelled`` (conv_id, text, roles,
    starts), with the role of each line and whether it starts a turn.

    At most ``max_transcripts`` are used, chosen by a hash of their id.  Every
    count starts at a small constant, so nothing is impossible."""
    shape = {"start": STATES, "move": STATES * STATES, "emit": STATES * OBSERVATIONS}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {kind: np.zeros(size, int) for kind, size in shape.items()}
        for batch in batches:
            for text, roles, starts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen = observe(text.split("\n"))
                states = np.array([ROLES.index(r) + len(ROLES) * (not s) for r, s in zip(roles, starts, strict=True)])
                counts["start"][states[0]] += 1
                np.add.at(counts["move"], states[:-1] * STATES + states[1:], 1)
                np.add.at(counts["emit"], states * OBSERVATIONS + seen, 1)
        for kind, found in counts.items():
            cells = np.flatnonzero(found)
            yield pa.record_batch([pa.array([kind] * len(cells), pa.string()), pa.array(cells, pa.int64()), pa.array(found[cells], pa.int64())], ["kind", "cell", "n"])

    chosen = labelled.where("text IS NOT NULL").orderBy(F.xxhash64("conv_id"), "conv_id").limit(max_transcripts)
    counted = chosen.select("text", "roles", "starts").mapInArrow(count, "kind string, cell bigint, n bigint")
    tables = {kind: np.full(size, 0.1) for kind, size in shape.items()}
    # A fixed number of cells, whatever the number of transcripts.
    for row in counted.groupBy("kind", "cell").agg(F.sum("n").alias("n")).collect():
        tables[row.kind][row.cell] += row.n
    start, moves, emits = tables["start"], tables["move"].reshape(STATES, -1), tables["emit"].reshape(STATES, -1)
    return SpeakerModel(np.log(start / start.sum()), np.log(moves / moves.sum(1, keepdims=True)), np.log(emits / emits.sum(1, keepdims=True)))


def parse_transcript(text: str, model: SpeakerModel) -> list[tuple[str, str]]:
    """(role, text) of each turn, without markers and outer white space."""
    lines = text.split("\n") if text.strip() else []
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.states(observe(lines)), strict=True):
        role, goes_on = ROLES[state % len(ROLES)], state >= len(ROLES)
        if not turns or not goes_on or turns[-1][0] != role:
            turns.append((role, []))
            line = line[marker(line)[1]:]
        turns[-1][1].append(line)
    return [(role, "\n".join(said).strip()) for role, said in turns]


def render(role: str, text: str) -> str:
    """A turn in the canonical format."""
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """(conv_id, turn, role, text, rendered): the turns of every transcript
    (conv_id, text), numbered from 0.

    NULL, empty and blank transcripts have no turns.  Repeated rows and rows
    without an id are parsed like any other; other columns are not read."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (name, turn, role, said, render(role, said))
                for name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for turn, (role, said) in enumerate(parse_transcript(text or "", model))
            ]
            types = (batch.schema.field(0).type, pa.int32(), pa.string(), pa.string(), pa.string())
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "turn", "role", "text", "rendered"])

    source = transcripts.select("conv_id", F.col("text").cast("string"))
    return source.mapInArrow(parse, f"conv_id {source.schema['conv_id'].dataType.simpleString()}, turn int, role string, text string, rendered string")
