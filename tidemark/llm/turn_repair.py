"""Repairing conversations whose turns are blank, repeated, cut off or out of turn.

A repaired conversation has the roles (system)? (user assistant)+, or is empty.
Each turn is kept, given another role or deleted, and turns may be inserted; the
cheapest edits win, and of equally cheap ones those whose initials come first.

What edits cost depends only on each turn's role and fault.  So a conversation is
a word over a few letters, and words repeat: pairs of letters that occur often
become rules of a grammar (Re-Pair), shared by all conversations of a task.  Each
rule has one matrix with the cheapest edits that lead from each state of the role
pattern to each other, worked out from its two halves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: A turn's role by its initial, other roles last; each can be cut off, and "-" has to go.
ROLES = "sua?"
LETTERS = "sua?SUA!-"
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (START, ASSISTANT)
SOLVED_AT_ONCE, RULES_KEPT = 200_000, 200_000

#: Edits from one state to another: their cost and initials, as a string or, when long, two parts.
Edits = tuple[int, object]
Matrix = tuple[Edits | None, ...]

WHITE = " \t\n\x0b\x0c\r"
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def flat(rope: object) -> str:
    """The initials of a rope's parts in order."""
    if isinstance(rope, str):
        return rope
    parts, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            rest += part[::-1]
    return "".join(parts)


def _joined(a: object, b: object) -> object:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) < 4096 else (a, b)


def _better(a: Edits | None, b: Edits | None) -> Edits | None:
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if a[1] is b[1] or flat(a[1]) <= flat(b[1]) else b


def _product(a: Matrix, b: Matrix) -> Matrix:
    out = []
    for row in range(0, 16, 4):
        for column in range(4):
            best = None
            for k in range(4):
                one, two = a[row + k], b[4 * k + column]
                if one and two and (best is None or one[0] + two[0] <= best[0]):
                    best = _better(best, (one[0] + two[0], _joined(one[1], two[1])))
            out.append(best)
    return tuple(out)


def _step(cost: int, initial: str, roles: str) -> dict[int, Edits]:
    return {4 * a + b: (cost, initial) for role in roles for a, b in AFTER.get(role, {}).items()}


def _matrix(*steps: dict[int, Edits]) -> Matrix:
    out: list[Edits | None] = [None] * 16
    for place, edits in chain.from_iterable(s.items() for s in steps):
        out[place] = _better(out[place], edits)
    return tuple(out)


def _letter(letter: str) -> Matrix:
    at = LETTERS.index(letter)
    gone = {5 * state: (DELETE, "D") for state in range(4)}
    if letter == "-":
        return _matrix(gone)
    late = CUT_OFF if at >= len(ROLES) else 0
    return _matrix(gone, _step(late, "K", ROLES[at % len(ROLES)]), _step(RELABEL + late, "R", "ua"))


class Grammar:
    """Rules for pairs of letters or rules, each with the matrix of its edits."""

    def __init__(self):
        stay = {5 * state: (0, "") for state in range(4)}
        once = _matrix(stay, _step(INSERT, "I", "ua"))
        self.inserts = _product(_product(once, once), once)  # more than three lead to a state passed before
        self.matrices = [_product(self.inserts, _letter(letter)) for letter in LETTERS]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, a: int, b: int) -> int:
        found = self.rules.get((a, b))
        if found is None:
            found = self.rules[a, b] = len(self.matrices)
            self.matrices.append(_product(self.matrices[a], self.matrices[b]))
        return found

    def shorten(self, words: list[list[int]]) -> list[list[int]]:
        """The words with the most frequent pair replaced by its rule, until no pair occurs twice."""
        text: list[int | None] = [None]
        for word in words:
            text += [*word, None]
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        places: dict[tuple, set[int]] = defaultdict(set)
        for at in range(len(text) - 1):
            if text[at] is not None and text[at + 1] is not None:
                places[text[at], text[at + 1]].add(at)
        queue = [(-len(found), pair) for pair, found in places.items()]
        heapify(queue)
        while queue:
            count, pair = heappop(queue)
            found = places.get(pair, ())
            if len(found) < 2:
                continue
            if len(found) != -count:
                heappush(queue, (-len(found), pair))
                continue
            new, changed = self.rule(*pair), set()
            for at in sorted(places.pop(pair)):
                second = after[at]
                if text[at] != pair[0] or second >= len(text) or text[second] != pair[1]:
                    continue  # overlaps the pair replaced before it
                left, right = before[at], after[second]
                for a, b in ((left, at), (second, right)):
                    places[text[a], text[b]].discard(a)
                text[at], text[second] = new, -1
                after[at], before[right] = right, at
                for a, b in ((left, at), (at, right)):
                    if text[a] is not None and text[b] is not None:
                        places[text[a], text[b]].add(a)
                        changed.add((text[a], text[b]))
            for pair in changed:
                heappush(queue, (-len(places[pair]), pair))
        out, at = [], after[0]
        for _ in words:
            word = []
            while text[at] is not None:
                word.append(text[at])
                at = after[at]
            out.append(word)
            at = after[at]
        return out

    def cheapest(self, word: list[int]) -> tuple[int, str]:
        """Cost and initials of the edits that repair a word."""
        while len(word) > 1:  # halves, so that long words take few long products
            word = [self.rule(*word[i : i + 2]) if i + 1 < len(word) else word[i] for i in range(0, len(word), 2)]
        total = _product(self.matrices[word[0]], self.inserts) if word else self.inserts
        cost, rope = _better(*(total[end] for end in ENDS))
        return cost, flat(rope)


def repairs(words: Iterable[str], grammar: Grammar) -> dict[str, tuple[int, str]]:
    """The cheapest repair of each word over ``LETTERS``: its cost and the edits' initials."""
    distinct = sorted(set(words))
    short = grammar.shorten([[LETTERS.index(c) for c in word] for word in distinct])
    return {word: grammar.cheapest(rules) for word, rules in zip(distinct, short, strict=True)}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for low in range(0, batch.num_rows, 2000):
            yield from zip(*(c.to_pylist() for c in batch.slice(low, 2000).columns), strict=True)


def _plans(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    grammar, ready, letters = Grammar(), [], 0

    def solved() -> pa.RecordBatch:
        found = repairs([r[-1] for r in ready], grammar)
        columns = list(zip(*((*r[:-1], *found[r[-1]]) for r in ready), strict=True))
        kinds = [kind, *[pa.int64()] * 6, pa.string()]
        names = ["_conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for conversation, turns in groupby(_rows(batches), itemgetter(0)):
        word, counts, illegal, distinct = bytearray(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        first = last = role = None
        for _, turn, initial, fault in turns:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += role is not None and role + initial not in ("su", "ua", "au")
            role = initial
            at = ROLES.find(initial) if initial else -1
            at = at if at >= 0 else len(ROLES) - 1
            if fault:
                counts[fault] += 1
                at = at + len(ROLES) if fault == "truncated" else -1
            word += LETTERS[at].encode()
        gaps = last - first + 1 - distinct if distinct else 0
        ready.append((conversation, gaps, *counts.values(), illegal, word.decode()))
        letters += len(word) + 1
        if letters > SOLVED_AT_ONCE:
            yield solved()
            ready, letters = [], 0
            if len(grammar.matrices) > RULES_KEPT:
                grammar = Grammar()
    if ready:
        yield solved()


def _columns(turns: DataFrame) -> list[Column]:
    """Conversation, turn, role, text, and what orders rows of the same turn: equal rows are neighbours."""
    role, text = F.col("role").cast("string"), F.col("text").cast("string")
    content = F.unhex(F.md5(F.concat(F.coalesce(role, F.lit("")), F.lit("\n"), F.coalesce(text, F.lit("")))))
    return [F.col("conv_id").alias("_conv"), F.col("turn").cast("long").alias("_turn"), role.alias("_role"), text.alias("_text"), content.alias("_content")]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of the turns (conv_id, turn, role, text): its faults and cheapest repair.

    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no
    closing mark) count turns by their first fault, ``gaps`` missing turn numbers
    and ``illegal`` neighbours whose roles don't follow each other.  ``cost`` is the
    repair's, and ``audit`` has the initial of each edit in order: Keep, Rerole,
    Delete, Insert.

    Turns are ordered by number, NULL first.  A NULL text is blank and a NULL role
    like any unknown one; rows without a conversation are one conversation.  Of a
    conversation, one task holds a letter a turn, never its texts.
    """
    rows = turns.select(*_columns(turns))
    kind = rows.schema["_conv"].dataType.simpleString()
    ending = F.right(F.rtrim(F.coalesce("_text", F.lit("")), F.lit(WHITE)), F.lit(1))
    earlier = F.row_number().over(Window.partitionBy("_conv", "_content").orderBy(F.col("_turn").asc_nulls_first())) > 1
    fault = F.when(F.col("_ending") == "", "blank").when(earlier, "duplicate").when(~F.col("_ending").isin(".", "!", "?"), "truncated")
    light = (
        rows.select("_conv", "_turn", "_content", F.left(F.coalesce("_role", F.lit("")), F.lit(1)).alias("_initial"), ending.alias("_ending"))
        .repartition("_conv")
        .withColumn("_fault", fault)
        .sortWithinPartitions("_conv", F.col("_turn").asc_nulls_first(), "_content", F.col("_fault").asc_nulls_first())
        .select("_conv", "_turn", "_initial", "_fault")
    )
    arrow = _arrow_type(light)
    return light.mapInArrow(partial(_plans, kind=arrow), f"_conv {kind}, {PLAN}").withColumnRenamed("_conv", "conv_id")


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["_conv"].dataType)


def _edited(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True))
        kinds = [kind, pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["_conv", "position", "role", "text"]
        )

    for conversation, rows in groupby(_rows(batches), itemgetter(0)):
        audit = next(rows)[1]
        position, held, expected = 0, 0, "user"
        for edit in audit:
            if edit == "I":
                role, text = expected, ""
            else:
                _, _, role, text = next(rows)
                if edit == "D":
                    continue
                role = expected if edit == "R" else role
            out.append((conversation, position, role, text))
            position += 1
            expected = "assistant" if role.startswith("u") else "user"
            held += len(text)
            if len(out) >= 5000 or held > 8_000_000:
                yield batch()
                out, held = [], 0
    if out:
        yield batch()


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, ``position`` from 0, role, text.

    ``plans`` come from :func:`plan_repairs` on the same turns.  A conversation's
    rows stand in order in one partition; no task holds all of them at once.
    """
    rows = turns.select(*_columns(turns))
    kind = rows.schema["_conv"].dataType.simpleString()
    nothing = F.lit(None)
    audits = plans.select(
        F.col("conv_id").alias("_conv"), nothing.cast("long").alias("_turn"), nothing.cast("string").alias("_role"),
        nothing.cast("string").alias("_text"), nothing.cast("binary").alias("_content"), "audit",
    )
    ordered = (
        rows.withColumn("audit", nothing.cast("string"))
        .unionByName(audits)
        .repartition("_conv")
        .sortWithinPartitions("_conv", F.col("audit").isNull(), F.col("_turn").asc_nulls_first(), "_content")
        .select("_conv", "audit", "_role", "_text")
    )
    edited = ordered.mapInArrow(partial(_edited, kind=_arrow_type(ordered)), f"_conv {kind}, position long, role string, text string")
    return edited.withColumnRenamed("_conv", "conv_id")


def _hashed(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    out = []
    for conversation, rows in groupby(_rows(batches), itemgetter(0)):
        digest = sha256()
        for _, position, role, text in rows:
            line = f"{role}:{text}"
            digest.update((line if position == 0 else f"\n{line}").encode())
        out.append((conversation, digest.hexdigest()))
    if out:
        ids, digests = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["_conv", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation's role:text lines, read as :func:`repair_turns` leaves them."""
    rows = repaired.select(F.col("conv_id").alias("_conv"), "position", "role", "text")
    kind = rows.schema["_conv"].dataType.simpleString()
    return rows.mapInArrow(partial(_hashed, kind=_arrow_type(rows)), f"_conv {kind}, sha256 string").withColumnRenamed("_conv", "conv_id")
