"""Find test items of benchmarks in training texts, small changes included.

An item may differ from a text in ``k`` characters.  Cut it into ``k + 1``
pieces: ``k`` changes can't touch all of them, so at least one piece stands in
the text unchanged.  All pieces of all items are looked up in one pass over the
text, and around each hit the whole item is compared by Myers' bit-parallel
edit distance, which updates a column of the distance table with a few
operations on long integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import read_text_table

# One change is allowed for so many characters of an item.
CHARACTERS_PER_CHANGE = 25

# Shorter items must stand in the text unchanged, as whole words.
MIN_CHARACTERS = 40

# Characters of items that are looked up in one pass over the texts.
BLOCK_CHARACTERS = 8 << 20


def plain(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and the first end of such a part."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    mask, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = mask, 0, len(item)
    best = (distance, 0)
    for j, c in enumerate(text):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & mask, up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & mask, right_down << 1 & mask
        up, down = right_down | ~(diagonal | right_up) & mask, right_up & diagonal
        if distance < best[0]:
            best = (distance, j + 1)
    return best


def changes_allowed(item: str) -> int:
    return len(item) // CHARACTERS_PER_CHANGE if len(item) >= MIN_CHARACTERS else 0


def _whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word goes on across either end of a part of the text."""
    return not (text[begin - 1:begin].isalnum() and text[begin].isalnum()
                or text[end:end + 1].isalnum() and text[end - 1].isalnum())


def _pieces(item: str) -> Iterator[tuple[int, str]]:
    """Pieces of an item with their places: one more than the changes allowed."""
    n = changes_allowed(item) + 1
    edges = [len(item) * i // n for i in range(n + 1)]
    return ((a, item[a:b]) for a, b in zip(edges, edges[1:]))


def _finder(items: list[tuple[object, str]], item_type: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        lookup: dict[str, list[tuple[int, int]]] = {}
        for i, (_, item) in enumerate(items):
            for place, piece in _pieces(item):
                lookup.setdefault(piece, []).append((i, place + len(piece)))
        machine = ahocorasick.Automaton()
        for piece, uses in lookup.items():
            machine.add_word(piece, uses)
        machine.make_automaton()
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text")):
                text, seen, best = plain(text.as_py()), {}, {}
                for last, uses in machine.iter(text):
                    for i, place in uses:
                        begin = last + 1 - place  # where the item would begin
                        if seen.get(i) == begin:
                            continue
                        seen[i] = begin
                        item = items[i][1]
                        changes = changes_allowed(item)
                        if i in best and best[i][0] == 0:
                            continue
                        if len(item) < MIN_CHARACTERS:
                            if _whole_words(text, begin, last + 1):
                                best[i] = 0, last + 1
                            continue
                        low = max(0, begin - changes)
                        distance, end = best_match(item, text[low:begin + len(item) + changes])
                        if distance <= changes and (i not in best or distance < best[i][0]):
                            best[i] = distance, low + end
                found += [(row, items[i][0], distance, end) for i, (distance, end) in best.items()]
            if found:
                row, item, distance, end = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row)), pa.array(item, item_type), pa.array(distance, pa.int32()),
                     pa.array(end, pa.int64())], ["key", "item", "distance", "end"])
    return run


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """One row per document and test item found in it.

    Returns ``key``, ``item``, the least edit ``distance`` and ``match_end`` (in
    the text with lower case and single spaces).  Items shorter than
    :data:`MIN_CHARACTERS` characters count only where they stand unchanged and
    as whole words.  A NULL or empty text contains nothing, and an item without
    text is nowhere.  Items are sent to the tasks in blocks of bounded size, each with its own pass over the texts, so
    a benchmark may have any size.  Rows with equal keys each count.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).cast("string").alias("text")).where(
        "text is not null")
    kind = items.schema["item"].dataType.simpleString()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, item {kind}, distance int, end bigint"
    found = spark.createDataFrame([], schema)
    item_type = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        own = [(r["item"], t) for r in own if (t := plain(r["text"]))]
        if own:
            found = found.union(rows.mapInArrow(_finder(own, item_type), schema))
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "distance", F.col("end").alias("match_end"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_items(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))
