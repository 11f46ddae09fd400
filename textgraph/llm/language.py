"""Language identification by cross-parsing.

The parser of a language reads a text as the longest phrases that occur in a sample of
that language. The fewer bits it takes to name them, the closer the text is to the
language; naming a phrase of a longer sample takes more. A suffix
automaton of the sample finds longest matches one character at a time. Its transitions
are laid out as a table, so that a task parses many stretches of text side by side. Of a
script with thousands of letters the rarer ones share symbols, so that the table's size
depends on the sample alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textgraph.llm.joins import in_hashed_share
from textgraph.llm.text import slices
from textgraph.sources.tables import read_table

# The sample a language is learnt from: about so many characters, taken in equal parts from
# up to so many of its documents, and no more than so many from one. Short parts of many
# documents keep a passage that strayed in from another language from counting much.
SAMPLE_CHARS, SAMPLE_DOCUMENTS, PART_CHARS = 40_000, 600, 1_000
# Texts are parsed in stretches of this many characters.
STRETCH = 256
# A language tells so many symbols apart.
SYMBOLS = 128
_BREAK = 1 << 30


def letter_classes() -> np.ndarray:
    """For each code point, the lower-case letter it stands for, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            table[point] = ord(char.lower()[0])
    return table


def suffix_automaton(sample: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of ``sample``: state by symbol, -1 where there is none."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample.tolist():
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at < 0:
            continue
        target = moves[at][symbol]
        if length[at] + 1 != length[target]:
            copy = len(moves)
            moves.append(dict(moves[target]))
            link.append(link[target])
            length.append(length[at] + 1)
            link[target] = copy
            while at >= 0 and moves[at].get(symbol) == target:
                moves[at][symbol] = copy
                at = link[at]
            target = copy
        link[state] = target
    table = np.full((len(moves), symbols), -1, np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    return table


class LanguageModel:
    """One parsing table per language, each over an alphabet of its own."""

    def __init__(self, samples: dict[str, list[str]]):
        self._letters = letter_classes()
        folded = {lang: [self._fold(text) for text in texts] for lang, texts in samples.items()}
        alphabet = np.unique(np.concatenate([part for texts in folded.values() for part in texts] or [np.zeros(1, np.uint32)]))
        # Letter 0 stands for those no sample has, 1 for anything between words.
        self._numbers = np.zeros(0x110000, np.int32)
        self._numbers[alphabet] = np.arange(len(alphabet)) + 2
        self._numbers[0] = 1
        self._count = len(alphabet) + 2
        self.languages = sorted(samples, key=lambda lang: lang.encode())
        parts = [self._numbers[np.concatenate(folded[lang])] for lang in self.languages]
        self._symbols = [self._alphabet(sample) for sample in parts]
        self._tables = [self._table(symbols[sample], int(symbols.max()) + 1) for symbols, sample in zip(self._symbols, parts, strict=True)]
        # A phrase is named by its place in the sample and the letter it breaks off at, so a
        # language with more text gains nothing from matching longer, nor one with little from cheap places.
        self._bits = np.array([np.log2(max(2, len(sample))) + np.log2(self._count) for sample in parts])

    def _alphabet(self, sample: np.ndarray) -> np.ndarray:
        """The symbol of every letter: 0 if the sample lacks it, its own for the most common ones, a shared one for others."""
        counts = np.bincount(sample, minlength=self._count)
        known = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        symbols = np.zeros(self._count, np.int16)
        own = SYMBOLS - 1 if len(known) < SYMBOLS else SYMBOLS // 2
        symbols[known[:own]] = np.arange(len(known[:own])) + 1
        symbols[known[own:]] = own + 1 + np.arange(len(known[own:])) % (SYMBOLS - 1 - own or 1)
        return symbols

    def _fold(self, text: str) -> np.ndarray:
        """The lower-case letters of a text, with every run of other characters as one 0, and one at the end."""
        letters = self._letters[np.frombuffer((text + " ").encode("utf-32-le", "replace"), np.uint32)]
        return letters[(letters != 0) | np.concatenate(([True], letters[:-1] != 0))]

    def _table(self, sample: np.ndarray, symbols: int) -> np.ndarray:
        moves = suffix_automaton(sample, symbols)
        # Where a phrase cannot go on, the next one starts with this symbol.
        restart = np.where(moves[0] >= 0, moves[0], 0) | _BREAK
        return np.where(moves >= 0, moves, restart[None, :]).astype(np.int32)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each text, and its phrases per language."""
        folded = [self._fold(text) for text in texts]
        letters = np.array([int(np.count_nonzero(part)) for part in folded])
        stretches = np.array([-(-len(part) // STRETCH) for part in folded])
        data = np.zeros((int(stretches.sum()), STRETCH), np.int32)
        lengths = np.zeros(len(data), np.int64)
        at = 0
        for part, count in zip(folded, stretches.tolist(), strict=True):
            data[at : at + count].reshape(-1)[: len(part)] = self._numbers[part]
            lengths[at : at + count] = STRETCH
            lengths[at + count - 1] = len(part) - (count - 1) * STRETCH
            at += count
        order = np.argsort(-lengths, kind="stable")
        columns, active = np.ascontiguousarray(data[order].T), np.searchsorted(-lengths[order], -np.arange(STRETCH), side="left")
        starts = np.concatenate(([0], np.cumsum(stretches)))
        result = np.zeros((len(texts), len(self.languages)), np.int64)
        for k, (symbols, table) in enumerate(zip(self._symbols, self._tables, strict=True)):
            width, moves = table.shape[1], table.ravel()
            state, broken = np.zeros(len(data), np.int32), np.zeros(len(data), np.int64)
            for step in range(STRETCH):
                n = active[step]
                if not n:
                    break
                moved = moves[state[:n] * width + symbols[columns[step, :n]]]
                broken[:n] += moved >> 30
                state[:n] = moved & (_BREAK - 1)
            back = np.empty_like(broken)
            back[order] = broken + 1
            result[:, k] = np.diff(np.concatenate(([0], np.cumsum(back)))[starts])
        return letters, result

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and a score in [0, 1]; ``und`` and 0 for texts without a letter.

        The score is 1 minus the bits a character takes when phrases are named by their
        place in the sample, over the bits of naming every character so. Equal bits go
        to the first language by code point.
        """
        if not self.languages or not texts:
            return ["und"] * len(texts), [0.0] * len(texts)
        letters, phrases = self.phrases(texts)
        best = (phrases * self._bits).argmin(1)
        rate = phrases[np.arange(len(texts)), best] / np.maximum(1, letters)
        known = letters > 0
        names = [self.languages[k] if ok else "und" for k, ok in zip(best.tolist(), known.tolist(), strict=True)]
        return names, np.where(known, np.clip(1 - rate, 0, 1), 0.0).tolist()


def _without_strays(samples: dict[str, list[str]]) -> dict[str, list[str]]:
    """The samples without parts that a model of the other half of the samples takes for another language."""
    kept = {lang: [] for lang in samples}
    for half in (0, 1):
        model = LanguageModel({lang: parts[1 - half :: 2] or parts for lang, parts in samples.items()})
        for lang, parts in samples.items():
            names, _ = model.predict(parts[half::2])
            kept[lang] += [part for part, name in zip(parts[half::2], names, strict=True) if name == lang]
    return {lang: parts or samples[lang] for lang, parts in kept.items()}


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", chars: int = SAMPLE_CHARS, documents: int = SAMPLE_DOCUMENTS
) -> LanguageModel:
    """A model from about ``chars`` characters of each language, in parts from anywhere in at most ``documents`` random texts.

    Rows without text or language are left out, and copies count once. The sample comes to the driver, and its
    size depends on the number of languages alone.
    """
    # Of a language with many documents only a share takes part, so that no task gets more as the table grows.
    counts = labelled.filter(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("_lang")).agg((F.lit(8.0 * documents) / F.count(F.lit(1))).alias("_share"))
    labelled = labelled.join(F.broadcast(counts), F.col(lang) == F.col("_lang")).filter(in_hashed_share(F.col(text), F.col("_share")))
    start = F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.char_length(text) - PART_CHARS)) + 1
    part = F.substring(F.col(text), start.cast("int"), F.lit(PART_CHARS)).alias("text")
    rows = labelled.select(F.col(lang).alias("lang"), part).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    samples: dict[str, list[str]] = {}
    for row in rows.withColumn("place", place).filter(F.col("place") <= documents).collect():
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(_without_strays({lang: [part[: chars // len(texts) + 1] for part in sorted(texts)] for lang, texts in samples.items()}))


def _predict(model: LanguageModel, column: str):
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            names, scores = model.predict([text or "" for text in batch.column(column).to_pylist()])
            kept = [name for name in batch.schema.names if name != column]
            columns = [batch.column(name) for name in kept] + [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score`` for each whole text.

    Null texts and texts without a letter are ``und`` with score 0. Repeated rows are
    answered alike, an empty table gives no rows, and input columns that bear the name of
    a result are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.drop(text).schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(_predict(model, text), schema)


def held_out(id: Column) -> Column:
    """Whether a document is kept from the learning sample: a quarter of all, by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
