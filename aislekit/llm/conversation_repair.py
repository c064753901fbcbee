"""Repair the structure of conversations: blank, repeated, cut-off and misplaced turns.

A repaired conversation may open with a system turn, then user and assistant
alternate, the assistant last. :func:`plan_repairs` finds the cheapest edits,
:func:`repaired_turns` carries them out.

1. Every turn becomes a narrow row: its place, the end of its text and a hash.
   Repeats are found by grouping the hashes.
2. Range partitions by conversation and turn write the roles and faults as
   letters, so a long conversation spreads over many tasks.
3. Pairs of letters that are frequent in all conversations become the rules of
   one grammar, and the edits are worked out on the compressed letters (see
   ``repair_grammar``).
4. To carry out the edits, the texts are dealt by conversation, sorted and
   streamed past them. A task holds one batch and one conversation's edits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.repair_grammar import FOLLOWS, USER_SAID, Repairs, count_pairs, letter, next_said, turn_of
from aislekit.llm.tokens import SPACE_CHARS
from aislekit.sources.staging import materialize

#: Rounds of the grammar's search; each adds the most frequent pairs that don't overlap.
ROUNDS = 8
#: A pair becomes a rule if it occurs this often.
LEAST_PAIRS = 4
#: Turns that share a number stand in the order of their role and these first characters, then of a hash.
HEAD = 32

ORDER = ["turn", "role", "head", "h1", "h2"]
PLAN = "conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def turn_rows(turns: DataFrame) -> DataFrame:
    """The turns with what orders them and tells repeats apart; a NULL role or text counts as one space."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .select("*", F.substring("text", 1, HEAD).alias("head"), F.xxhash64("conv_id", "role", "text").alias("h1"),
                    F.xxhash64(F.lit(1), "conv_id", "role", "text").alias("h2")))


def mark_repeats(rows: DataFrame) -> DataFrame:
    """Narrow rows with ``said_before``: whether an earlier turn of the conversation has the same role and text."""
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACE_CHARS)), F.lit(1))
    narrow = rows.select("conv_id", "turn", "role", "head", "h1", "h2", last.alias("last"))
    firsts = (narrow.groupBy("h1", "h2").agg(F.min("turn").alias("first"), F.max("turn").alias("latest"), F.bool_or(F.col("turn").isNull()).alias("unnumbered"))
              .where(F.col("latest").isNotNull() & (F.col("unnumbered") | (F.col("latest") > F.col("first")))).drop("latest"))
    before = F.col("turn").isNotNull() & (F.col("unnumbered") | (F.col("turn") > F.col("first")))
    return narrow.join(firsts, ["h1", "h2"], "left").select(*narrow.columns, F.coalesce(before, F.lit(False)).alias("said_before"))


def fault_of(last: str, repeated: bool) -> str:
    return "blank" if not last else "duplicate" if repeated else "" if last in ".!?" else "truncated"


def write_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of each conversation's turns in this partition, and the range of their numbers."""
    held, place, letters, numbers = None, None, [], []

    def finished() -> pa.RecordBatch:
        low, high, count = (numbers[0], numbers[1], numbers[2]) if numbers else (None, None, 0)
        return pa.RecordBatch.from_pylist([{"conv_id": held[0], "part": TaskContext.get().partitionId(), "letters": "".join(letters), "low": low, "high": high, "numbers": count}], schema=schema)

    schema = None
    for batch in batches:
        schema = schema or pa.schema([pa.field("conv_id", batch.schema.field("conv_id").type), ("part", pa.int64()), ("letters", pa.string()), ("low", pa.int64()), ("high", pa.int64()), ("numbers", pa.int64())])
        for row in batch.to_pylist():
            if held is None or row["conv_id"] != held[0]:
                if held is not None:
                    yield finished()
                held, place, letters, numbers = (row["conv_id"],), None, [], []
            now = (row["turn"], row["h1"], row["h2"])
            letters.append(letter(row["role"], fault_of(row["last"], row["said_before"] or now == place)))
            if row["turn"] is not None:
                numbers = numbers or [row["turn"], row["turn"], 0]
                numbers[2] += not numbers[2] or row["turn"] != numbers[1]
                numbers[1] = row["turn"]
            place = now
    if held is not None:
        yield finished()


def letter_sequences(rows: DataFrame) -> DataFrame:
    """One row a conversation: its ``letters`` in order and the ``gaps`` in its turn numbers."""
    key = rows.schema["conv_id"].dataType.simpleString()
    marked = materialize(mark_repeats(rows))
    parts = (marked.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", *ORDER)
             .mapInArrow(write_letters, f"conv_id {key}, part long, letters string, low long, high long, numbers long"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "letters"))), lambda part: part["letters"]), "")
    return parts.groupBy("conv_id").agg(whole.alias("letters"), F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))


def find_rules(sequences: DataFrame) -> list[str]:
    """The pairs of a Re-Pair grammar over all distinct letter sequences, in the order of their symbols."""
    kinds = materialize(sequences.groupBy("letters").agg(F.count(F.lit(1)).alias("times")))
    rules: list[str] = []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter = Counter()
        for batch in batches:
            for letters, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for pair, found in count_pairs(letters, rules).items():
                    pairs[pair] += found * times
        yield pa.RecordBatch.from_arrays([pa.array(list(pairs), pa.string()), pa.array(list(pairs.values()), pa.int64())], ["pair", "times"])

    for _ in range(ROUNDS):
        pairs = kinds.mapInArrow(count, "pair string, times long").groupBy("pair").agg(F.sum("times").alias("times"))
        taken: set[str] = set()
        for row in pairs.where(F.col("times") >= LEAST_PAIRS).orderBy(F.desc("times"), "pair").collect():
            if not taken & set(row["pair"]):
                rules.append(row["pair"])
                taken |= set(row["pair"])
        if not taken:
            break
    return rules


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation: keep, change the role (1), delete (2), insert an empty turn (5).

    Blank turns and repeats of an earlier role and text must go; a turn kept
    without an end mark costs 5 more. ``turns`` has ``conv_id``, ``turn``,
    ``role`` and ``text``; other columns are ignored. Returns a row for each
    ``conv_id``: ``gaps`` in the turn numbers, how many turns are ``blank``,
    else ``duplicate``, else ``truncated``, how many neighbours have roles
    that can't follow each other (``illegal``), the edits' ``cost`` and their
    initials in order, ``audit`` (of equally cheap ones the first in ASCII
    order). Turns without a number come first, and turns of one number in the
    order of role and text. Turns without a ``conv_id`` form one conversation.
    """
    sequences = materialize(letter_sequences(turn_rows(turns)))
    rules = find_rules(sequences)

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs, known = Repairs(rules), {}
        for batch in batches:
            known = known if len(known) < 10_000 else {}
            out = []
            for letters in batch.column("letters").to_pylist():
                if letters not in known:
                    roles, faults = zip(*map(turn_of, letters))
                    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                    known[letters] = (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, *repairs.edits(letters))
                out.append(known[letters])
            numbers = [pa.array(column, pa.int64()) for column in list(zip(*out))[:5]] if out else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *numbers, pa.array([row[5] for row in out], pa.string())],
                                             ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return sequences.mapInArrow(work_out, PLAN.format(key=turns.schema["conv_id"].dataType.simpleString()))


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str | None]]:
    """Each conversation's plan, then its repaired turns, from rows sorted so that the plan comes first."""
    plan, audit, at, state = None, "", 0, 0

    def inserts():
        nonlocal at, state
        while audit[at:at + 1] == "I":
            yield plan, "assistant" if state == USER_SAID else "user", ""
            at, state = at + 1, next_said(state)

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                yield from inserts()
                plan, audit, at, state = row, row["audit"], 0, 0
                yield plan, None, None
                continue
            yield from inserts()
            edit, role = audit[at], row["role"]
            at += 1
            if edit == "R":
                role = "assistant" if state == USER_SAID else "user"
            if edit != "D":
                state = FOLLOWS[role[0]][state]
                yield plan, role, row["text"]
    if plan is not None:
        yield from inserts()


def beside_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan and turns in one partition, in order."""
    both = plans.unionByName(turn_rows(turns), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)


def repaired_turns(turns: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """The turns that are left, changed and inserted: ``conv_id``, ``turn`` (numbered from 0), ``role`` and ``text``.

    ``plans`` comes from :func:`plan_repairs` on the same turns. A conversation
    of which nothing is left has no row.
    """
    key = turns.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, number = [], 0
        for plan, role, text in edited(batches):
            number = number + 1 if role is not None else 0
            if role is not None:
                out.append((plan["conv_id"], number - 1, role, text))
            if len(out) >= 1000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["conv_id", "turn", "role", "text"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["conv_id", "turn", "role", "text"])

    return beside_plans(turns, plans or plan_repairs(turns)).mapInArrow(write, f"conv_id {key}, turn long, role string, text string")


def with_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The plans with ``repaired_sha256``: a digest of the repaired turns as ``role:text``, joined by line feeds."""
    columns = plans.columns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest, first, last = [], None, True, None
        for plan, role, text in edited(batches):
            if role is None:
                if digest:
                    out.append([last[c] for c in columns] + [digest.hexdigest()])
                digest, first, last = hashlib.sha256(), True, plan
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), [*columns, "repaired_sha256"])
                    out = []
            else:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        if digest:
            out.append([last[c] for c in columns] + [digest.hexdigest()])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), [*columns, "repaired_sha256"])

    key = turns.schema["conv_id"].dataType.simpleString()
    return beside_plans(turns, plans).mapInArrow(write, PLAN.format(key=key) + ", repaired_sha256 string")
