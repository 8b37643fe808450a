"""Repairing the structure of chat conversations with as few edits as possible.

A conversation should be an optional system turn and then user and assistant in
turn, ending with the assistant. Each turn is kept (K), given another role (R) or
deleted (D), and empty turns may be inserted (I); the letters in order are the
conversation's audit. Of equally cheap audits the alphabetically first is taken.

One pass over a conversation's turns suffices. For each role that the repaired
part may end with, the cheapest edits so far are a node that names its last
letter and shares everything before it with other nodes. Ties are decided by the
first letter in which two audits differ, found with binary lifting over prefix hashes.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What leaving a truncated turn in costs.
TRUNCATED_COST = 1
#: Last role so far -> roles that may follow, the empty string being the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLE_NAMES = {"u": "user", "a": "assistant"}
#: From this many nodes or characters on, the part that all live audits share is written out.
MANY_NODES, MANY_CHARS = 200_000, 1 << 23
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


class Audits:
    """Audits as linked nodes: each has a letter, a hash of all letters up to it, and ancestors 1, 2, 4 ... steps back."""

    def __init__(self) -> None:
        self.letters, self.hashes, self.depths, self.back = [""], [0], [0], [()]
        self.equal: set[tuple[int, int]] = set()

    def add(self, node: int, letter: str) -> int:
        back, up = [node], node
        while len(self.back[up]) >= len(back):
            up = self.back[up][len(back) - 1]
            back.append(up)
        self.letters.append(letter)
        self.hashes.append((self.hashes[node] * HASH_BASE + ord(letter)) % HASH_PRIME)
        self.depths.append(self.depths[node] + 1)
        self.back.append(tuple(back))
        return len(self.letters) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while steps := self.depths[node] - depth:
            node = self.back[node][steps.bit_length() - 1]
        return node

    def text(self, node: int, depth: int = 0) -> str:
        """The letters after the first depth ones."""
        letters = []
        while self.depths[node] > depth:
            letters.append(self.letters[node])
            node = self.back[node][0]
        return "".join(reversed(letters))

    def _same(self, a: int, b: int) -> bool:
        """Whether two audits of one length are letter by letter equal; pairs once found equal aren't walked again."""
        first = (a, b)
        while a != b and (a, b) not in self.equal:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.back[a][0], self.back[b][0]
        self.equal.add(first)
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether audit a comes before audit b alphabetically."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.hashes[x] == self.hashes[y]:
            return self.depths[a] < self.depths[b] if self._same(x, y) else self.text(a) < self.text(b)
        for i in reversed(range(len(self.back[x]))):
            if i < len(self.back[x]) and self.hashes[self.back[x][i]] != self.hashes[self.back[y][i]]:
                x, y = self.back[x][i], self.back[y][i]
        if self._same(self.back[x][0], self.back[y][0]):
            return self.letters[x] < self.letters[y]
        return self.text(a) < self.text(b)

    def shared(self, nodes: list[int]) -> int:
        """The last node that all the given ones go back to."""
        depth = min(self.depths[n] for n in nodes)
        nodes = [self.ancestor(n, depth) for n in nodes]
        for i in reversed(range(len(self.back[nodes[0]]))):
            if i < len(self.back[nodes[0]]) and len({self.back[n][i] for n in nodes}) > 1:
                nodes = [self.back[n][i] for n in nodes]
        return nodes[0] if len(set(nodes)) == 1 else self.back[nodes[0]][0]


class Conversation:
    """One conversation, fed turn by turn in order."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal, self.previous = 0, None
        self.first_turn = self.last_turn = None
        self.turns = 0
        self.seen: set[bytes] = set()
        # Last role -> cost and audit.
        self.audits, self.best = Audits(), {"": (0, 0)}
        self.most_nodes, self.most_chars = MANY_NODES, MANY_CHARS
        # Turns whose edits aren't settled yet, and what is.
        self.open: deque[tuple[str, str]] = deque()
        self.open_chars = 0
        self.written: list[str] = []
        self.last_role, self.repaired = "", hashlib.sha256()

    def _fault(self, role: str, text: str) -> str | None:
        said = text.strip(SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        if not said:
            return BLANK
        if repeated:
            return DUPLICATE
        return None if said[-1] in ".!?" else TRUNCATED

    def _edit(self, options: dict, state: str, end: str, letter: str, extra: int = 0) -> None:
        """Offer the edits that end with the role state, and one more letter, as a way to end with the role end."""
        cost, node = self.best[state]
        cost += COSTS[letter] + extra
        if end in options and options[end][0] < cost:
            return
        node = self.audits.add(node, letter)
        if end not in options or cost < options[end][0] or self.audits.less(node, options[end][1]):
            options[end] = (cost, node)

    def _insert(self) -> None:
        """Let empty turns be inserted here: a user's, an assistant's, or one after the other."""
        for role in ROLE_NAMES:
            for state in list(self.best):
                if role in FOLLOWS[state]:
                    self._edit(self.best, state, role, INSERT)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turns += turn != self.last_turn
            self.last_turn = turn
        self.illegal += self.previous is not None and self.previous + role[:1] not in ("su", "ua", "au")
        self.previous = role[:1]
        fault = self._fault(role, text)
        if fault:
            self.faults[fault] += 1
        self._insert()
        options: dict = {}
        left_in = TRUNCATED_COST if fault == TRUNCATED else 0
        for state in self.best:
            self._edit(options, state, state, DELETE)
            if fault not in (BLANK, DUPLICATE):
                for following in FOLLOWS[state]:
                    if role[:1] == following:
                        self._edit(options, state, following, KEEP, left_in)
                    if following in ROLE_NAMES:
                        self._edit(options, state, following, REROLE, left_in)
        self.best = options
        self.open.append((role, text))
        self.open_chars += len(text)
        if len(self.audits.letters) > self.most_nodes or self.open_chars > self.most_chars:
            self._settle_shared()

    def _settle(self, letters: str) -> None:
        """Carry out the next edits. A new role follows from the one before it."""
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self.open.popleft()
            self.open_chars -= len(text)
            if letter != DELETE:
                role = role if letter == KEEP else ROLE_NAMES["a" if self.last_role == "u" else "u"]
                new_line = "\n" if self.last_role else ""
                self.repaired.update(f"{new_line}{role}:{text}".encode())
                self.last_role = role[:1]
        self.written.append(letters)

    def _settle_shared(self) -> None:
        """Carry out what all live audits share and forget it; the limits rise where much is left."""
        old = self.audits
        top = old.shared([node for _, node in self.best.values()])
        self._settle(old.text(top))
        self.audits = Audits()
        for state, (cost, node) in self.best.items():
            fresh = 0
            for letter in old.text(node, old.depths[top]):
                fresh = self.audits.add(fresh, letter)
            self.best[state] = (cost, fresh)
        self.most_nodes = max(MANY_NODES, 2 * len(self.audits.letters))
        self.most_chars = max(MANY_CHARS, 2 * self.open_chars)

    def row(self) -> tuple:
        self._insert()
        ends = [self.best[state] for state in ENDS if state in self.best]
        best = ends[0]
        for other in ends[1:]:
            if other[0] < best[0] or (other[0] == best[0] and self.audits.less(other[1], best[1])):
                best = other
        self._settle(self.audits.text(best[1]))
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, best[0], "".join(self.written), self.repaired.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    current, done = None, []
    for batch in batches:
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.row())
                current = Conversation(conv_id)
            current.add(turn, role, text)
        if done:
            yield pa.RecordBatch.from_pydict({n: list(c) for n, c in zip(names, zip(*done))}, _arrow_schema())
            done = []
    if current is not None:
        yield pa.RecordBatch.from_pydict({n: [v] for n, v in zip(names, current.row())}, _arrow_schema())


def _arrow_schema() -> pa.Schema:
    return pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in SCHEMA.split(", ")])


def _filled(turns: DataFrame) -> DataFrame:
    said = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *said)


def audited(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and its cost, one row per conversation.

    turns needs conv_id, turn, role and text; a null role or text counts as one
    space. Turns are taken by number, null first; turns of one number by role
    and text, so that the rows' order doesn't matter. A row without conv_id
    belongs to the conversation of null. gaps counts missing turn numbers,
    blank, duplicate and truncated the turns with that as first fault, and illegal
    the neighbours whose roles don't follow each other. Roles are known by
    their first letter. cost and audit describe the repair, repaired_sha256
    the repaired conversation as lines of role:text.

    A conversation is read as a stream by one task, which keeps a short hash and
    some letters per turn, and texts only while their edits are open.
    """
    ordered = _filled(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair, SCHEMA)


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations as conv_id, turn (from 0), role and text, from the turns and their audits.

    A conversation that loses all its turns has no rows.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = _filled(turns).select("conv_id", (F.row_number().over(order) - 1).alias("place"), "role", "text")
    # Roles follow from the number of turns left: if it is odd, the first is a system turn.
    odd = F.length(F.replace("audit", F.lit(DELETE), F.lit(""))) % 2
    edits = audits.select("conv_id", odd.alias("odd"), F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    so_far = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    edits = edits.select(
        "conv_id", "edit", "odd",
        (F.count(F.when(F.col("edit") != INSERT, 1)).over(so_far) - 1).alias("taken"),
        (F.count(F.when(F.col("edit") != DELETE, 1)).over(so_far) - 1).alias("turn"),
    ).where(F.col("edit") != DELETE).withColumn("place", F.when(F.col("edit") != INSERT, F.col("taken")))
    found = edits.withColumnRenamed("conv_id", "_conv").join(numbered, F.col("_conv").eqNullSafe(F.col("conv_id")) & (edits["place"] == numbered["place"]), "left")
    forced = F.when((F.col("turn") + F.col("odd")) % 2 == 0, ROLE_NAMES["u"]).otherwise(ROLE_NAMES["a"])
    return found.select(
        F.col("_conv").alias("conv_id"), "turn",
        F.when(F.col("edit") == KEEP, F.col("role")).otherwise(forced).alias("role"),
        F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"),
    )
