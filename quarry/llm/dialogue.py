"""Repair of conversations into ``system? (user assistant)+`` at the least cost.

Rows may be kept, given another role, deleted or inserted.  The cheapest edits are a
shortest path over the rows of a conversation, with the last role said as state.

A conversation may hold any share of all rows, so its rows are sorted into ranges that
tasks solve side by side.  Costs run backward.  A range whose end is open starts from a
speculative vector of costs.  Later passes run it again from the vector that the next
range arrived at, but only until the old and the new vector differ by a constant: from
there on both choose alike.  That happens after a few rows.  The edits are then traced
forward through the stitched costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import bound_batches, stored

DELETE, CHANGE, INSERT = 3, 2, 2
SPACE = " \t\n\x0b\x0c\r"

#: The role said last: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
STATES = (NONE, SYSTEM, USER, ASSISTANT)
#: The role that an inserted or changed row takes.
WANTED = (USER, USER, ASSISTANT, USER)
#: What it costs to end a conversation after each role.
FINISH = (0, 2 * INSERT, INSERT, 0)
ORDER = ["conv_id", "present", "turn", "role", "start", "digest"]

Costs = tuple[int, int, int, int]
#: Initial of the role, whether the row must go, whether its text breaks off.
Row = tuple[str, bool, bool]


def _kept(state: int, initial: str) -> int | None:
    """The state after a row keeps its role, if the role may follow."""
    if initial == "s":
        return SYSTEM if state == NONE else None
    return WANTED[state] if initial == ("", "s", "u", "a")[WANTED[state]] else None


def _options(row: Row, after: Costs, state: int) -> list[tuple[str, int, int]]:
    """Edits of a row: letter, cost of everything from here on, next state."""
    initial, must_go, broken = row
    options = [("D", DELETE + after[state], state)]
    if not must_go:
        kept = _kept(state, initial)
        if kept is not None:
            options.append(("K", broken + after[kept], kept))
        options.append(("R", CHANGE + broken + after[WANTED[state]], WANTED[state]))
    return options


@cache
def _before(row: Row, after: Costs) -> Costs:
    """Costs ahead of a row from those behind it, for each state."""
    costs = [min(cost for _, cost, _ in _options(row, after, state)) for state in STATES]
    for state in STATES * 2:  # rows inserted ahead of this one
        costs[state] = min(costs[state], INSERT + costs[WANTED[state]])
    return tuple(costs)


def _level(costs: Costs) -> Costs:
    """Vectors that differ by a constant become equal."""
    return tuple(c - min(costs) for c in costs)


@cache
def _edit(row: Row, after: Costs, state: int) -> tuple[str, int]:
    """The first cheapest edits in letter order, up to and with that of the row, and the next state."""
    costs, letters = _before(row, after), ""
    while True:
        options = [*_options(row, after, state), ("I", INSERT + costs[WANTED[state]], WANTED[state])]
        letter, _, following = min(o for o in options if o[1] == costs[state])
        letters, state = letters + letter, following
        if letter != "I":
            return letters, state


def backward(rows: list[Row], end: Costs) -> list[Costs]:
    """Levelled costs behind each row, and ahead of the first as the last entry, from the end on."""
    out = [end]
    for row in reversed(rows):
        out.append(_level(_before(row, out[-1])))
    return out


def start_costs(rows: list[Row], end: Costs, earlier_end: Costs | None = None, earlier_start: Costs | None = None) -> Costs:
    """Levelled costs ahead of the first row.  An earlier run's result is taken over once both agree."""
    for row in reversed(rows):
        if end == earlier_end:
            return earlier_start
        end = _level(_before(row, end))
        earlier_end = earlier_end and _level(_before(row, earlier_end))
    return end


def forward(rows: list[Row], end: Costs, state: int, last: bool) -> tuple[str, int]:
    """The edits of a range that is entered in ``state``, and the state that it ends in."""
    letters = []
    for row, after in zip(rows, backward(rows, end)[-2::-1]):
        letter, state = _edit(row, after, state)
        letters.append(letter)
    return "".join(letters) + "I" * (FINISH[state] // INSERT if last else 0), state


def _slim(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """What the search needs of each row; ``ids`` add rows that are not ``present``."""
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = _keyed(turns).withColumns({"blank": end == "", "broken": ~end.isin(".", "!", "?")}).drop("text")
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").distinct().withColumn("present", F.lit(False)), allowMissingColumns=True)
    return rows


def _keyed(turns: DataFrame) -> DataFrame:
    """Any fixed order serves for rows of one turn: by role, then by the start of the text and its digest."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumns({"present": F.lit(True), "start": F.substring("text", 1, 40), "digest": F.sha2("text", 256)})


def _in_ranges(slim: DataFrame) -> DataFrame:
    """Rows in order, dealt into ranges: ``range``, ``at`` (rising), ``fault`` (the first that holds)."""
    rows = slim.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows.drop("start"), "turns").withColumn("range", F.shiftright("at", 33))
    first = rows.where("present").groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(~F.col("present"), "absent").when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("broken"), "truncated").otherwise("")
    return rows.join(first, "at", "left").select("range", "at", "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


Entry = tuple[int | None, int | None, str, str]


def _runs(table: pa.Table) -> Iterator[tuple[int | None, list[Entry]]]:
    """The conversations of a range, in order, with their present rows."""
    columns = table.sort_by("at").select(["conv_id", "turn", "initial", "fault"])
    for conv_id, entries in groupby(zip(*(c.to_pylist() for c in columns.columns)), key=lambda e: e[0]):
        yield conv_id, [e for e in entries if e[3] != "absent"]


def _rows(entries: list[Entry]) -> list[Row]:
    return [(initial, fault in ("blank", "duplicate"), fault == "truncated") for _, _, initial, fault in entries]


Link = tuple[int, int | None]  # range and conversation


class Seams:
    """Conversations that run over the border of ranges: for each range they touch, the costs
    behind it, the state that it is entered in, and the last row before it."""

    def __init__(self, ranged: DataFrame):
        self.ranged = ranged
        ends = ranged.groupBy("range").agg(F.min_by("conv_id", "at").alias("first"), F.max_by("conv_id", "at").alias("last"))
        self.chains: list[list[Link]] = []
        before = None
        for part in ends.orderBy("range").collect():  # one row per range
            if before is not None and before["last"] == part["first"]:
                link = (before["range"], part["first"])
                if not self.chains or self.chains[-1][-1] != link:
                    self.chains.append([link])
                self.chains[-1].append((part["range"], part["first"]))
            before = part
        self.behind: dict[Link, Costs] = {link: _level(FINISH) for links in self.chains for link in links}
        self.open = {link for links in self.chains for link in links[:-1]}
        self.entered: dict[Link, int] = {}
        self.last_row: dict[Link, tuple[int | None, str] | None] = {}
        self._settle()
        self._enter()

    def _each(self, links: Collection[Link], run: Callable[[Link, list[Entry]], list[int | None]]) -> dict[Link, list[int | None]]:
        """Apply ``run`` to these ranges' parts of their conversations."""
        if not links:
            return {}
        wanted = self.ranged.sparkSession.createDataFrame(list(links), "r long, c long")
        rows = self.ranged.join(wanted, (F.col("range") == F.col("r")) & F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")

        def part(key: tuple, table: pa.Table) -> pa.Table:
            place = key[0].as_py()
            ids, values = zip(*((conv_id, run((place, conv_id), entries)) for conv_id, entries in _runs(table)))
            columns = [pa.array([place] * len(ids)), pa.array(ids, pa.int64()), pa.array(values, pa.list_(pa.int64()))]
            return pa.table(columns, names=["range", "conv_id", "figures"])

        found = rows.groupBy("range").applyInArrow(part, "range long, conv_id long, figures array<long>")
        return {(r.range, r.conv_id): r.figures for r in found.collect()}  # two rows per range at most

    def _settle(self) -> None:
        """Run open ranges again until each starts from what the next one arrived at."""
        starts: dict[Link, Costs] = {}
        again = {link: (self.behind[link], None, None) for link in self.behind}
        while again:
            found = self._each(again, lambda link, entries, ends=again: start_costs(_rows(entries), *ends[link]))
            starts |= {link: tuple(costs) for link, costs in found.items()}
            again = {}
            for links in self.chains:
                for link, following in zip(links, links[1:]):
                    if self.behind[link] != starts[following]:
                        again[link] = (starts[following], self.behind[link], starts[link])
                        self.behind[link] = starts[following]

    def _enter(self) -> None:
        """The state in which each range of a chain is entered, from what all states would lead to."""
        behind = self.behind

        def leave(link: Link, entries: list[Entry]) -> list[int | None]:
            """The state after the range for each state before it, and its last row's turn and initial."""
            exits = [forward(_rows(entries), behind[link], state, False)[1] for state in STATES]
            return exits + [code for _, turn, initial, _ in entries[-1:] for code in (turn, ord(initial or " "))]

        found = self._each(behind, leave)
        for links in self.chains:
            state, last = NONE, None
            for link in links:
                self.entered[link], self.last_row[link] = state, last
                state = found[link][state]
                if found[link][len(STATES) :]:
                    turn, initial = found[link][len(STATES) :]
                    last = (turn, chr(initial))


SUMMARY = "conv_id long, range long, low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _summarise(seams: Seams):
    """The figures and edits of each conversation's part in a range."""
    behind, entered, last_row, open_links = seams.behind, seams.entered, seams.last_row, seams.open
    names = [f.split()[0] for f in SUMMARY.split(", ")]

    def run(key: tuple, table: pa.Table) -> pa.Table:
        place, out = key[0].as_py(), []
        for conv_id, entries in _runs(table):
            link = (place, conv_id)
            audit, _ = forward(_rows(entries), behind.get(link, _level(FINISH)), entered.get(link, NONE), link not in open_links)
            edits = audit.replace("I", "")
            faults = [fault for *_, fault in entries]
            cost = DELETE * audit.count("D") + CHANGE * audit.count("R") + INSERT * audit.count("I")
            cost += sum(e != "D" and f == "truncated" for e, f in zip(edits, faults))
            turn_before, *said = last_row.get(link) or (None,)
            said += [initial for _, _, initial, _ in entries]
            turns = {turn for _, turn, _, _ in entries if turn is not None}
            shared = turn_before in turns
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            out.append((conv_id, place, min(turns, default=None), max(turns, default=None), len(turns) - shared, *counts, illegal, cost, audit))
        *numbers, audits = zip(*out)
        return pa.table([*(pa.array(c, pa.int64()) for c in numbers), pa.array(audits, pa.string())], names=names)

    return run


def audit(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``conv_id, turn, role, text``, and its cheapest repair.

    Returns per conversation: ``gaps`` (turn numbers missing between the first and the last),
    rows whose first fault is ``blank``, ``duplicate`` (role and text said before) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end), ``illegal`` (neighbours whose roles may not
    follow each other), the ``cost`` of the repair and its ``audit``: a letter per edit, in
    order, for Delete, Insert, Keep and change of Role; of equally cheap repairs, the first by letters.

    Null turns come first; null role and text are empty.  Rows of the same turn are taken by
    role and text.  Conversations in ``ids`` without rows have zeros and no edits.  A null
    ``conv_id`` is a conversation like any other.
    """
    ranged = stored(_in_ranges(_slim(turns, ids)), "turns-in-ranges")
    parts = ranged.groupBy("range").applyInArrow(_summarise(Seams(ranged)), SUMMARY)
    total = lambda name: F.sum(name).alias(name)
    in_order = F.array_sort(F.collect_list(F.struct("range", "audit")))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")
    return parts.groupBy("conv_id").agg(gaps, *map(total, ("blank", "duplicate", "truncated", "illegal", "cost")), F.concat_ws("", in_order["audit"]).alias("audit"))


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, places, roles, texts = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places), pa.array(roles), pa.array(texts)], names=["conv_id", "place", "role", "text"])


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The rows ``conv_id, place, role, text`` of each conversation after the edits of :func:`audit`.

    Each conversation lies in one partition, in order, and passes through it as a
    stream, so a long one needs no more memory than a short one.
    """
    bound_batches(turns.sparkSession)
    heads = audits.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("present"))
    rows = _keyed(turns).unionByName(heads, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions(*ORDER).select("conv_id", "present", "role", "text")

    def edit(rows: Iterable[tuple]) -> Iterator[tuple]:
        conv_id, edits, place, said = None, iter(""), 0, ""
        for following, present, role, text in rows:
            for letter in edits:
                if letter != "I":
                    break
                said = "assistant" if said[:1] == "u" else "user"
                yield conv_id, place, said, ""
                place += 1
            if not present:
                conv_id, edits, place, said = following, iter(text), 0, ""
            elif letter != "D":
                said = role if letter == "K" else "assistant" if said[:1] == "u" else "user"
                yield conv_id, place, said, text
                place += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [(None, False, None, "")]  # a head lets the conversation before it finish
        out, size = [], 0
        for row in edit(chain(_stream(batches), last)):
            out.append(row)
            size += 100 + len(row[3])
            if size > 1 << 22:
                yield _batch(out)
                out, size = [], 0
        if out:
            yield _batch(out)

    return rows.mapInArrow(run, "conv_id long, place long, role string, text string")


def digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`repaired`, as lines of ``role:text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, said in groupby(_stream(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in said:
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return rows.mapInArrow(run, "conv_id long, repaired_sha256 string")


def audit_with_digests(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """:func:`audit` with the SHA-256 of each repaired conversation."""
    audits = stored(audit(turns, ids), "audits")
    found = digests(repaired(turns, audits)).withColumnRenamed("conv_id", "repaired_id")
    joined = audits.join(found, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
