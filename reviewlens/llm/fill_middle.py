"""Move the middle of texts to their end, so that a model learns to fill gaps.

A text is cut at two places, chosen evenly among the ends of its words (or
lines, or characters), and written as prefix, suffix, middle or as suffix,
prefix, middle, each part behind its mark.

Every byte of the texts has a class: does it end a character, a word, a line?
A wavelet matrix over the classes tells how often each one occurs before any
place, and sums of these ranks count words, lines or characters there.
Bisection on the sums finds the cuts, for thousands of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.arrays import text_blocks
from reviewlens.llm.tables import read_text_table

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

# Classes of bytes: within a character, its last one, that of a word, a line break.
_INNER, _LAST, _WORD_END, _LINE_END = range(4)

# The classes that end each kind of unit.
UNITS = {"character": (_LAST, _WORD_END, _LINE_END), "word": (_WORD_END,), "line": (_LINE_END,)}


def _below(places: np.ndarray) -> np.ndarray:
    """A 64-bit word with ones below each place in its word."""
    return (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)


class WaveletMatrix:
    """Counts of each code before any place of a sequence, in two bits of memory per place and bit of the codes."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.n, self.levels = len(codes), []
        for bit in reversed(range(bits)):
            ones = (codes >> bit & 1).astype(bool)
            words = np.zeros(len(codes) // 64 + 1, "<u8")
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((bit, words, before, len(codes) - int(ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, places: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs before each of ``places``."""
        first, last = np.zeros_like(places), places
        for bit, words, before, zeros in self.levels:
            ones = [before[p >> 6] + np.bitwise_count(words[p >> 6] & _below(p)) for p in (first, last)]
            if code >> bit & 1:
                first, last = zeros + ones[0], zeros + ones[1]
            else:
                first, last = first - ones[0], last - ones[1]
        return last - first

    def count(self, codes: Sequence[int], places: np.ndarray) -> np.ndarray:
        return sum(self.rank(code, places) for code in codes)

    def after(self, codes: Sequence[int], nth: np.ndarray) -> np.ndarray:
        """The first place before which any of ``codes`` have occurred ``nth`` times, by bisection."""
        low, high = np.zeros_like(nth), np.full_like(nth, self.n)
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.count(codes, middle) >= nth
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


def _classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every byte; the last one of a text ends its character and word."""
    after = np.append(data[1:], np.uint8(32))
    after[offsets[1:][offsets[1:] > 0] - 1] = 32
    white, next_white = ((x == 32) | ((x >= 9) & (x <= 13)) for x in (data, after))
    classes = np.where(after & 0xC0 == 0x80, _INNER, _LAST).astype(np.uint8)
    classes[~white & next_white] = _WORD_END
    classes[data == 10] = _LINE_END
    return classes


def _rearrange(unit: str, marks: Sequence[str]):
    ends, marks = UNITS[unit], [m.encode() for m in marks]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            begin, end = offsets[:-1], offsets[1:]
            matrix = WaveletMatrix(_classes(data, offsets), 2)
            before = matrix.count(ends, begin)
            whole = matrix.count(ends, end) - before
            # What follows the last end is one more unit.
            n = whole + (np.where(whole > 0, matrix.after(ends, before + whole), begin) < end)
            cuts = np.sort([rows.column(c).to_numpy() % (n + 1) for c in ("one", "two")], axis=0)
            places = [np.where(k > whole, end, np.where(k > 0, matrix.after(ends, before + k), begin)) for k in cuts]
            characters = [matrix.count(UNITS["character"], p) for p in (begin, *places)]
            text, forms, out = data.tobytes(), [], []
            for a, b, c, d, form in zip(begin.tolist(), *[p.tolist() for p in places], end.tolist(), rows.column("form").to_pylist()):
                if a == d or form == "plain" or any(text.find(m, a, d) >= 0 for m in marks):
                    forms.append("plain")
                    out.append(text[a:d])
                else:
                    parts = [marks[0], text[a:b], marks[1], text[c:d]]
                    forms.append(form)
                    out.append(b"".join([*(parts if form == "psm" else parts[2:] + parts[:2]), marks[2], text[b:c]]))
            plain = np.array(forms, object) == "plain"
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(n), pa.array(forms), pa.array(characters[1] - characters[0], mask=plain),
                 pa.array(characters[2] - characters[1], mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                ["key", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", unit: str = "word", share: int = 50,
                   suffix_first: int = 80, seed: int = 42, marks: Sequence[str] = MARKS) -> DataFrame:
    """Cut ``share`` percent of the texts at two ends of ``unit`` and move the part between to the end.

    ``unit`` is ``word`` (with the white space before it), ``line`` or
    ``character``.  Returns ``key``, ``n`` (units of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.  The form is ``spm``
    (suffix, prefix, middle) for ``suffix_first`` percent of the cut texts,
    ``psm`` for the others, and ``plain`` for texts left whole: those not
    chosen, empty or NULL ones, and those that contain a mark.  Choices follow
    from ``seed`` and the key alone, so rows with equal keys (NULL is one) are
    cut at the same shares.  Other columns are ignored.  A task holds one text
    and about eight times its size.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    one, two, chosen, order = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4))
    form = F.when(chosen % 100 >= share, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), one.alias("one"), two.alias("two"),
                       form.alias("form"))
    return rows.mapInArrow(
        _rearrange(unit, marks), f"key {dict(rows.dtypes)['key']}, n bigint, form string, prefix_chars bigint, "
        "middle_chars bigint, output string").withColumnRenamed("key", key)


def restored(output: str = "output", form: str = "form", marks: Sequence[str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def documents_with_moved_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with digests of the output and of the text restored from it."""
    moved = fill_in_middle(read_text_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(), 256).alias("restored_sha256"))
