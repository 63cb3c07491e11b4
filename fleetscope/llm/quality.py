"""Quality filter as a short-circuit cascade, ordered by what each rule rejects for its cost.

Every rule looks at one document and says whether to reject it. A sample of the documents tells
how long each rule takes and how much it rejects; rules then run in falling order of rejections
per second, and a document leaves the cascade at the first rule that rejects it. The order changes
the time only: a document is kept exactly when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import BLANKS, Chunk, hash_words, window_hashes

SYMBOLS = b"#*$%&|<>"
_NOT_CHARACTERS = BLANKS + bytes(range(0x80, 0xC0))  # blanks, and the later bytes of a code point
_UPPER, _LETTERS = bytes(range(65, 91)), bytes(range(65, 91)) + bytes(range(97, 123))


def _count(data: bytes, which: bytes) -> int:
    return len(data) - len(data.translate(None, which))


class Measures:
    """Figures of one text, each worked out when it is first asked for."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def n_words(self) -> int:
        return len(self.data.split())

    @cached_property
    def word_chars(self) -> int:
        return len(self.data.translate(None, _NOT_CHARACTERS))

    @cached_property
    def n_symbols(self) -> int:
        return _count(self.data, SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside some run of three words that the text has twice or more."""
        data = np.frombuffer(self.data, np.uint8)
        words = hash_words(Chunk(0, data, np.array([0, len(data)])), fold_case=False).hashes
        runs = window_hashes(words, 3)
        ordered = np.sort(runs)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return 0
        again, covered = np.isin(runs, twice), np.zeros(len(words), bool)
        for k in range(3):
            covered[k:k + len(runs)] |= again
        return int(covered.sum())

    @cached_property
    def upper_share(self) -> float:
        return _count(self.data, _UPPER) / max(1, _count(self.data, _LETTERS))


#: A rule answers True to reject.
RULES: dict[str, Callable[[Measures], bool]] = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 5 * m.word_chars,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * len(m.lines),
    "capitals": lambda m: m.upper_share > 0.5,
    "odd_word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
}
BASE_RULES = ("too_few_words", "repeated_phrases")


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()


def rule_costs(docs: DataFrame, rules: Sequence[str] = tuple(RULES), sample_rows: int = 2000,
               seed: int = 17) -> DataFrame:
    """Seconds and rejections of each rule, run alone, over about ``sample_rows`` documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {name: [0.0, 0] for name in rules}
        for batch in batches:
            for data in _texts(batch):
                for name, total in totals.items():
                    began = time.perf_counter()
                    total[1] += RULES[name](Measures(data))
                    total[0] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(totals), "seconds": [t[0] for t in totals.values()],
                                          "rejected": [t[1] for t in totals.values()]})

    share = min(1.0, sample_rows / max(1, docs.count()))
    return (docs.select("text").sample(share, seed).mapInArrow(measure, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")))


def cascade_order(docs: DataFrame, rules: Sequence[str] = tuple(RULES), sample_rows: int = 2000) -> list[str]:
    """The rules by rejections per second on a sample, highest first; ties keep the given order."""
    rate = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in rule_costs(docs, rules, sample_rows).collect()}
    return sorted(rules, key=lambda name: -rate.get(name, 0.0))


MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_cascade(docs: DataFrame, rules: Sequence[str] = tuple(RULES), sample_rows: int = 2000,
                    measures: Iterable[str] = ()) -> DataFrame:
    """``doc_id`` and ``kept`` of every row of ``docs``, by a cascade of ``rules``.

    ``measures`` names figures of ``MEASURED`` to report as well; those that the cascade did not
    need are then worked out after the verdict. A null text counts as empty, repeated rows are
    judged one by one, other columns are ignored, and an empty table gives an empty result.
    """
    order, measures = cascade_order(docs, rules, sample_rows), list(measures)
    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", "kept boolean",
                        *(f"{name} long" for name in measures)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, figures = [], [[] for _ in measures]
            for data in _texts(batch):
                text = Measures(data)
                kept.append(not any(RULES[name](text) for name in order))
                for column, name in zip(figures, measures):
                    column.append(getattr(text, name))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.bool_()), *(pa.array(c, pa.int64()) for c in figures)],
                ["doc_id", "kept", *measures])

    return docs.select("doc_id", "text").mapInArrow(judge, schema)
