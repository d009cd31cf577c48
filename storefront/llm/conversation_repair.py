"""The cheapest repair of conversations, by weighted interval parsing.

A sound conversation may open with one system turn, followed by pairs of a user and an
assistant turn; it may also be empty.  Turns can be kept at no cost, given the role user or
assistant (2), deleted (3), and empty user or assistant turns inserted anywhere (2).  Blank
and repeated turns have to be deleted; a turn that stays although its end is missing adds 1.

The grammar is in Chomsky normal form.  A nonterminal stands for a stretch of turns by its
first and last role, and a rule joins two stretches that may follow each other, so every
interval has a cell with the cheapest derivation for each nonterminal: its cost, and the
audit, one letter for each edit.  Equal costs go to the audit that sorts first.  Cells of
single turns are closed under insertion.  The others are combined bottom-up, intervals of
one turn into those of two, of four and so on; since the rules hold wherever an interval is
split, one split of each is enough.

Long conversations are cut into chunks that are parsed in different tasks, and only the
cells of whole chunks meet.  Roles count by their first letter.  Turns are ordered by number,
nulls first; turns of one number by role and by a digest of the text, exact repeats side by
side.  A null role or text counts as one space, and
a turn whose role is empty can't keep it.  Rows with a null id form one conversation.
Only the four named columns are used.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from storefront.llm.batches import ROWS
from storefront.llm.components import checkpointed

Cell = dict[str, tuple[int, str]]

# Which role may follow which.
FOLLOWS = {"s": "u", "u": "a", "a": "u"}

# Nonterminals: the first and the last role of a stretch, "" for an empty one.
STRETCHES = ["", "ss", "su", "sa", "uu", "ua", "au", "aa"]

# Rules that make a stretch out of two.
RULES = [(a, b, a[:1] + b[1:] if a and b else a or b) for a in STRETCHES for b in STRETCHES
         if not a or not b or FOLLOWS[a[1]] == b[0]]

SOUND = ("", "ua", "sa")

# What can be put between turns at no more than two insertions.
INSERTED: Cell = {"": (0, ""), "uu": (2, "I"), "aa": (2, "I"), "ua": (4, "II"), "au": (4, "II")}

# Cells that a task holds before it combines them.
HELD_CELLS = 4096


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two intervals next to each other."""
    best: Cell = {}
    for a, b, whole in RULES:
        if a in left and b in right:
            found = left[a][0] + right[b][0], left[a][1] + right[b][1]
            if whole not in best or found < best[whole]:
                best[whole] = found
    return best


def turn_cell(initial: str, faulty: bool, truncated: bool, copies: int) -> Cell:
    """The cell of one turn and of exact copies behind it, whose deletion is a small d."""
    rest, more = 3 * (copies - 1), "d" * (copies - 1)
    cell = {"": (3 + rest, "D" + more)}
    if not faulty:
        cell |= {role * 2: (2 + truncated + rest, "R" + more) for role in "ua"}
        if initial in FOLLOWS:
            cell[initial * 2] = truncated + rest, "K" + more
    return combine(combine(INSERTED, cell), INSERTED)


def parse(cells: list[Cell]) -> Cell:
    """The cell of all intervals together, given in order."""
    while len(cells) > 1:
        cells = [combine(*pair) if len(pair) == 2 else pair[0]
                 for pair in (cells[i:i + 2] for i in range(0, len(cells), 2))]
    return cells[0]


def _turns(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per different turn of a conversation: its place in the order of all turns, the
    chunk it lies in, its copies and its faults."""
    shown = F.coalesce(F.col(text), F.lit(" "))
    rows = df.select(F.col(key).alias("id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                     F.sha2(shown, 256).alias("digest"),
                     (~shown.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                     (~shown.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    turns = rows.groupBy("id", "turn", "role", "digest", "blank", "cut").agg(F.count("*").alias("copies"))
    # A null turn sorts before all others inside a struct as well.
    first = turns.groupBy(F.col("id").alias("i"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(F.struct("turn")).alias("first"))
    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    marked = turns.join(first, same).withColumn("again", ~F.struct("turn").eqNullSafe(F.col("first")))
    order = ["id", "turn", "role", "digest"]
    # A fixed number: these rows are short, but parsing them takes time.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(
        marked.select(*order, "blank", "cut", "copies", "again").repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("chunk", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))


def _map_groups(df: DataFrame, keys: list[str], columns: str, kind: DataType,
                function: Callable[[tuple, Iterator[dict]], Iterator[tuple]]) -> DataFrame:
    """Rows of ``id``, which has type ``kind``, and ``columns`` that ``function`` makes of every
    group of rows that lie side by side and are equal in ``keys``."""
    schema = StructType([StructField("id", kind), *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, ROWS)
                for row in batch.slice(start, ROWS).to_pylist())
        made = (row for key, group in groupby(rows, key=lambda row: tuple(row[k] for k in keys))
                for row in function(key, group))
        while held := list(islice(made, ROWS)):
            columns = zip(*held, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)


def _chunk_cells(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """What the rest of a conversation has to know of one chunk: above all its cell."""
    cells, count, place, first, last, illegal = [], 0, 0, None, None, 0
    for row in rows:
        initial = row["role"][:1]
        if not count:
            place, first = row["place"], initial
        else:
            illegal += FOLLOWS.get(last) != initial
        illegal += row["copies"] - 1
        last = initial
        count += 1
        cells.append(turn_cell(initial, row["blank"] or row["again"], row["cut"], row["copies"]))
        if len(cells) == HELD_CELLS:
            cells = [parse(cells)]
    cell = [{"stretch": stretch, "cost": cost, "audit": audit} for stretch, (cost, audit) in parse(cells).items()]
    yield key[0], key[1], place, count, first, last, illegal, cell


def _cheapest(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """The edits of each chunk of a conversation; the first also has what holds for all of it."""
    chunks = list(rows)
    illegal = sum(c["illegal"] for c in chunks) + sum(
        FOLLOWS.get(a["last"]) != b["first"] for a, b in zip(chunks, chunks[1:], strict=False))
    cell = parse([{c["stretch"]: (c["cost"], c["audit"]) for c in chunk["cell"]} for chunk in chunks])
    cost, audit, stretch = min((*cell[s], s) for s in SOUND if s in cell)
    whole = illegal, cost, audit.upper()
    edits = re.finditer(r"I*[KRD]d*|I+$", audit)
    position = 0
    for chunk in chunks:
        own = "".join(m[0] for m in islice(edits, chunk["turns"] + (chunk is chunks[-1])))
        yield key[0], chunk["place"], position, own, stretch[:1] == "s", *whole
        position += sum(map(own.count, "KRI"))
        whole = None, None, None


def _edited(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """Turns that remain or are new: their position, their old place and their new role, if any."""
    for chunk in rows:
        position, place = chunk["position"], chunk["place"]
        for edit in chunk["edits"]:
            role = ("user", "assistant")[(position - chunk["system"]) % 2]
            if edit in "KRI":
                yield key[0], position, None if edit == "I" else place, None if edit == "K" else role
                position += 1
            place += edit in "KRD"


def repair(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report and the repaired turns.

    The report has one row per conversation: ``key``, ``gaps`` (turn numbers that are missing
    between the first and the last), ``blank``, ``duplicate`` and ``truncated`` turns, of which each
    counts once, ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit``: K for a turn that is kept, R for a new role, D for a deletion, I for an insertion.
    The repaired turns have ``key``, ``position`` from 0, ``role`` and ``text``.
    """
    kind = df.schema[key].dataType
    turns = _turns(df, key, turn, role, text)
    chunks = _map_groups(
        turns.select("id", "chunk", "place", "role", "blank", "cut", "again", "copies"), ["id", "chunk"],
        "chunk int, place long, turns long, first string, last string, illegal long, "
        "cell array<struct<stretch:string,cost:long,audit:string>>", kind, _chunk_cells)
    parsed = checkpointed(_map_groups(
        chunks.repartition("id").sortWithinPartitions("id", "chunk"), ["id"],
        "place long, position long, edits string, system boolean, illegal long, cost long, audit string",
        kind, _cheapest))

    own = F.when(F.col("again"), 1).otherwise(0)
    faults = turns.groupBy(F.col("id").alias("i")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - 1 + own).otherwise(0)).alias("duplicate"),
        F.count(F.when(F.col("cut") & ~F.col("blank") & ~F.col("again"), 1)).alias("truncated"))
    report = parsed.where("audit IS NOT NULL").join(faults, F.col("id").eqNullSafe(F.col("i"))).select(
        F.col("id").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edited = _map_groups(parsed.select("id", "place", "position", "edits", "system"), ["id"],
                         "position long, old long, role string", kind, _edited)
    shown = F.coalesce(F.col(text), F.lit(" "))
    texts = df.select(F.col(key).alias("i"), F.col(turn).alias("t"), F.coalesce(F.col(role), F.lit(" ")).alias("r"),
                      F.sha2(shown, 256).alias("d"), shown.alias("text")).dropDuplicates(["i", "t", "r", "d"])
    kept = (edited.where("old IS NOT NULL").withColumnRenamed("role", "new")
            .join(turns.select(F.col("place").alias("old"), "turn", "role", "digest"), "old")
            .join(texts, F.col("id").eqNullSafe(F.col("i")) & F.col("turn").eqNullSafe(F.col("t"))
                  & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d")))
            .select("id", "position", F.coalesce("new", "role").alias("role"), "text"))
    added = edited.where("old IS NULL").select("id", "position", "role", F.lit("").alias("text"))
    return report, kept.union(added).withColumnRenamed("id", key)


def digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``sha256`` of the turns that ``repair`` returns, written as role:text on lines
    of their own.  A conversation is read turn by turn and never held."""
    def digest(group: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
        made, between = hashlib.sha256(), b""
        for row in rows:
            made.update(between + f"{row['role']}:{row['text']}".encode())
            between = b"\n"
        yield group[0], made.hexdigest()

    ordered = turns.withColumnRenamed(key, "id").repartition("id").sortWithinPartitions("id", "position")
    return _map_groups(ordered, ["id"], "sha256 string", turns.schema[key].dataType, digest).withColumnRenamed("id", key)
