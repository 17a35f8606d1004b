"""Format conversations for training, with a loss mask, so that they can be read back exactly.

A conversation becomes one string of turns, ``<s>role[INST]text[/INST]</s>``.  A regular grammar reads
it back; a turn whose text or role the reader would not return unchanged is escaped, first only at
control strings and, if that is not enough, at every character a control string can start with.
Escapes are numeric references such as ``&#60;``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, START, STOP, CLOSE = "<s>", "[INST]", "[/INST]", "</s>"
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)
_REFERENCE = re.compile(r"&#(38|60|91);")
_ESCAPES = [re.compile(r"(?!)"), re.compile(r"&(?=#)|<(?=/?s>)|\[(?=/?INST\])"), re.compile(r"[&<\[]")]

PART = "conv_id long, part int, text string, n_turns int, loss array<struct<start: int, stop: int>>"
DIGEST = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def unescape(text: str) -> str:
    return _REFERENCE.sub(lambda m: chr(int(m[1])), text)


def parse(rendered: str) -> Iterator[tuple[str, str, int, int]]:
    """Role and text of every turn, and where its escaped text starts and stops."""
    at = 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if turn is None:
            raise ValueError(f"no turn starts at character {at}")
        yield unescape(turn[1]), unescape(turn[2]), turn.start(2), turn.end(2)
        at = turn.end()


def render(role: str, text: str) -> str:
    """One turn, escaped no more than reading it back unchanged takes."""
    for escapes in _ESCAPES:
        inner = [escapes.sub(lambda m: f"&#{ord(m[0])};", part) for part in (role, text)]
        turn = f"{OPEN}{inner[0]}{START}{inner[1]}{STOP}{CLOSE}"
        try:
            if [t[:2] for t in parse(turn)] == [(role, text)]:
                return turn
        except ValueError:
            pass
    raise AssertionError("a fully escaped turn can always be read back")


def format_conversations(
    turns: DataFrame, loss_roles: tuple[str, ...] = ("assistant",), part_chars: int = 1 << 24
) -> DataFrame:
    """Conversations as text: ``conv_id, part, text, n_turns, loss``.

    ``loss`` lists the spans of ``text``, in characters, that a model is to learn: the texts of
    ``loss_roles``.  Turns follow ``turn``, then role and text where it ties; null ones come first.
    Null roles and texts are empty, repeated rows are turns of their own, and turns without a
    conversation id form one conversation.  Only a conversation longer than ``part_chars`` has more
    than one part, so no task holds more than a part however long it is.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, part, pieces, loss, size, count = None, 0, [], [], 0, 0
        started = False

        def close() -> tuple:
            return conv, part, "".join(pieces), count, loss

        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if started and (conv_id != conv or size >= part_chars):
                    done.append(close())
                    part = part + 1 if conv_id == conv else 0
                    pieces, loss, size, count = [], [], 0, 0
                started, conv = True, conv_id
                turn = render(role, text)
                if role in loss_roles:
                    start = size + turn.index(START) + len(START)
                    loss.append({"start": start, "stop": size + len(turn) - len(STOP + CLOSE)})
                pieces.append(turn)
                size, count = size + len(turn), count + 1
            yield _frame(done, PART)
        if started:
            yield _frame([close()], PART)

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(run, PART)


def _frame(rows: list[tuple], fields: str) -> pd.DataFrame:
    names = re.findall(r"(?:^|, )(\w+) ", re.sub(r"<.*>", "", fields))
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"conv_id": "Int64"})


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold, one row per conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask.  Parts are read one after another.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None

        def close() -> tuple:
            n, turns, chars, loss, length = state
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), length

        for batch in batches:
            done = []
            for conv_id, part, text, spans in zip(batch["conv_id"], batch["part"], batch["text"], batch["loss"]):
                if part == 0:
                    if state:
                        done.append(close())
                    conv = None if pd.isna(conv_id) else int(conv_id)
                    state = [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learnt = unescape(text[span["start"] : span["stop"]])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(text)
            yield _frame(done, DIGEST)
        if state:
            yield _frame([close()], DIGEST)

    rows = formatted.select("conv_id", "part", "text", "loss")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(run, DIGEST)
