"""Repair of chat conversations: the cheapest edits after which the roles alternate as they should.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Each turn may be kept, given another role or deleted,
and turns without text may be inserted. The cheapest edits are a shortest path over
(turn, role before, edits so far), whose lengths are single integers: the high digits
hold the cost and the low ones the edits' letters, one digit for each place and zeros
behind the last. The least integer is therefore the cheapest repair and, among equally
cheap ones, the one whose letters come first in the alphabet.

Turns stream through a task in order, sorted by Spark. Each path carries the running
hash of its repaired text, so no text is held, and letters that all paths share are
written down and leave the integers, which stay short however long a conversation is.
One conversation is read by one task, as its hash needs all of its text in order.

Turns are taken by ``turn`` (NULLs first), then role and text; a NULL role or text
counts as one space. Repeated rows are turns of their own, and found to be duplicates.
Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What each edit costs, and leaving a cut text in place.
RE_ROLE, DELETE, INSERT, CUT_TEXT = 1, 2, 5, 5

#: Edit letters in the order of the alphabet; a letter's digit is its place, from 1.
LETTERS = "DIKR"
DIGIT_BITS = 3

#: The initial of the role before, and the initials that may follow it.
START = ""
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = (START, "a")
ROLES = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\v\f\r"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class CheapestRepair:
    """The shortest paths over the turns so far, one or more for each role that may come last."""

    def __init__(self) -> None:
        self.width = 64  # letters that the low digits have room for
        self.settled: list[str] = []  # letters that all paths share, no longer in the integers
        # (last role's initial, letters in the integer) -> (integer, hash of the repaired text)
        self.paths = self._with_inserts({(START, 0): (0, hashlib.sha256(), b"")})

    def _step(self, length: int, letter: str, cost: int) -> int:
        digit = LETTERS.index(letter) + 1
        return (cost << DIGIT_BITS * self.width) + (digit << DIGIT_BITS * (self.width - 1 - length))

    def add(self, role: str, text: str, faulty: bool, cut: bool) -> None:
        """Take the next turn; a faulty one can only be deleted, and a cut one costs more if it stays."""
        if max(length for _, length in self.paths) + 3 > self.width:
            self._make_room()
        found: dict = {}
        initial = role[:1]
        for (last, length), (weight, digest) in self.paths.items():
            steps = [(last, "D", DELETE, b"")]
            if not faulty:
                between = "\n" if last else ""
                for following in FOLLOWS[last]:
                    if following == initial:
                        steps.append((following, "K", CUT_TEXT * cut, (between, role, text)))
                    if following in ROLES:
                        steps.append((following, "R", RE_ROLE + CUT_TEXT * cut, (between, ROLES[following], text)))
            for following, letter, cost, line in steps:
                self._offer(found, (following, length + 1), weight + self._step(length, letter, cost), digest, line)
        self.paths = self._with_inserts(found)

    @staticmethod
    def _offer(found: dict, node: tuple, weight: int, digest, line) -> None:
        if node not in found or weight < found[node][0]:
            found[node] = (weight, digest, line)

    def _with_inserts(self, found: dict) -> dict:
        """The paths, also with one or two turns inserted behind them; dearer ones with the same last role go."""
        cost_bits = DIGIT_BITS * self.width
        for _ in range(2):
            for (last, length), (weight, digest, line) in list(found.items()):
                for following in set(FOLLOWS[last]) & set(ROLES):
                    between = "\n" if last else ""
                    node = (following, length + 1)
                    total = weight + self._step(length, "I", INSERT)
                    if all(total >> cost_bits <= w >> cost_bits for (role, _), (w, _, _) in found.items() if role == following):
                        self._offer(found, node, total, _hashed(digest, line), (between, ROLES[following], ""))
        least: dict = {}
        for (last, _), (weight, _, _) in found.items():
            least[last] = min(least.get(last, weight >> cost_bits), weight >> cost_bits)
        return {
            node: (weight, _hashed(digest, line))
            for node, (weight, digest, line) in found.items() if weight >> cost_bits == least[node[0]]
        }

    def _make_room(self) -> None:
        """Write down the letters that all paths begin with; widen the integers if these are few."""
        bits = DIGIT_BITS * self.width
        low = [weight & ((1 << bits) - 1) for weight, _ in self.paths.values()]
        differing = 0
        for digits in low:
            differing |= digits ^ low[0]
        shared = min(self.width - -(-differing.bit_length() // DIGIT_BITS), min(length for _, length in self.paths))
        self.settled.append(_letters(low[0] >> (bits - DIGIT_BITS * shared), shared))
        width = self.width if 2 * shared >= self.width else 2 * self.width
        grown = DIGIT_BITS * (width - self.width)
        self.paths = {
            (last, length - shared): (
                (weight >> bits << (bits + grown)) + ((digits << DIGIT_BITS * shared & ((1 << bits) - 1)) << grown), digest
            )
            for ((last, length), (weight, digest)), digits in zip(self.paths.items(), low)
        }
        self.width = width

    def result(self) -> tuple[int, str, str]:
        """Cost, letters and hash of the cheapest repair."""
        (_, length), (weight, digest) = min(
            ((node, path) for node, path in self.paths.items() if node[0] in COMPLETE), key=lambda found: found[1][0]
        )
        bits = DIGIT_BITS * self.width
        letters = _letters((weight & ((1 << bits) - 1)) >> (bits - DIGIT_BITS * length), length)
        return weight >> bits, "".join(self.settled) + letters, digest.hexdigest()


def _hashed(digest, line):
    """The hash of a text after one more line, given as (line end before, role, text)."""
    if line:
        digest = digest.copy()
        digest.update(f"{line[0]}{line[1]}:{line[2]}".encode())
    return digest


def _letters(digits: int, count: int) -> str:
    return "".join(LETTERS[(digits >> DIGIT_BITS * (count - 1 - i) & 7) - 1] for i in range(count))


@dataclass
class Conversation:
    """Faults and the cheapest repair of the turns seen so far."""

    repair: CheapestRepair = field(default_factory=CheapestRepair)
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    turns: int = 0
    first: int | None = None
    last: int | None = None
    initial: str | None = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        words = text.rstrip(WHITE_SPACE)
        blank, duplicate = not words, bool(words) and seen
        cut = bool(words) and not seen and words[-1] not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += cut
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.repair.add(role, text, blank or duplicate, cut)

    def report(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result()


def in_order(turns: DataFrame) -> DataFrame:
    """Conversation, turn, role and text of each row, whole conversations in one partition, for :func:`by_turn`."""
    text = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", "turn", *text).repartition("conv_id")


def by_turn(rows: DataFrame, *first: str) -> DataFrame:
    return rows.sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its faults and its cheapest repair.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault,
    ``illegal`` pairs of neighbours whose roles don't follow each other, and ``gaps``
    turn numbers that are missing. ``audit`` has the letter of each edit in order
    (Keep, Re-role, Delete, Insert) and ``repaired_sha256`` the hash of the repaired
    turns, written as ``role:text`` on lines of their own.
    """
    rows = in_order(turns)
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = by_turn(rows.withColumn("seen", F.row_number().over(earlier) > 1))
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(REPORT).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, done = None, None, []

        def reported() -> pa.RecordBatch:
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*done), kinds)]
            done.clear()
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            for conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conv != current:
                    if conversation:
                        done.append((current, *conversation.report()))
                    current, conversation = conv, Conversation()
                conversation.add(*row)
            if done:
                yield reported()
        if conversation:
            done.append((current, *conversation.report()))
            yield reported()

    return rows.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The conversations after their repair: ``conv_id``, ``turn`` counted from 0, ``role`` and ``text``.

    ``reports`` are those of :func:`repair_reports` for the same turns.
    """
    audits = reports.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                            F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    rows = in_order(turns).withColumn("kind", F.lit(1)).unionByName(audits).repartition("conv_id")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("turn long, role string, text string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, last, count = "", START, 0
        for batch in batches:
            out = []

            def keep(conv, role: str, text: str) -> None:
                nonlocal last, count
                out.append((conv, count, role, text))
                last, count = role[:1], count + 1

            def inserted(conv) -> None:
                nonlocal at
                while at < len(letters) and letters[at] == "I":
                    keep(conv, ROLES["a" if last == "u" else "u"], "")
                    at += 1

            for conv, _, role, text, kind in zip(*(column.to_pylist() for column in batch.columns)):
                if kind == 0:
                    letters, last, count, at = text, START, 0, 0
                    inserted(conv)
                    continue
                letter = letters[at]
                at += 1
                if letter != "D":
                    keep(conv, role if letter == "K" else ROLES["a" if last == "u" else "u"], text)
                inserted(conv)
            if out:
                kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], schema.names)

    return by_turn(rows, "kind").mapInArrow(run, schema)
