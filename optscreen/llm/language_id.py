"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 19
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """Whether each code point is a letter; built once per worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _pieces(texts: list[str | None], wide: int) -> Iterator[tuple[list[int], list[int], str]]:
    """Texts in pieces of bounded length: row and number of n-gram starts of each part, and all parts joined.

    A text reads as if gaps stood around it. Each part ends with the ``wide - 1``
    characters that its last n-grams reach into, so no n-gram is lost, counts
    twice or touches another text.
    """
    rows, starts, parts, size = [], [], [], 0
    gap = "\n" * (wide - 1)
    for row, text in enumerate(texts):
        text = gap + (text or "").lower() + gap
        for at in range(0, len(text) - len(gap), PIECE_CHARS):
            part = text[at : at + PIECE_CHARS + len(gap)]
            rows.append(row)
            starts.append(len(part) - len(gap))
            parts.append(part)
            size += len(part)
            if size >= PIECE_CHARS:
                yield rows, starts, "".join(parts)
                rows, starts, parts, size = [], [], [], 0
    if rows:
        yield rows, starts, "".join(parts)


def _features(texts: list[str | None], orders: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hashed slot of every n-gram; all characters but letters read as one and the same gap."""
    wide = max(orders)
    letter = _is_letter()
    for rows, starts, joined in _pieces(texts, wide):
        code = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        known = letter[code]
        code = np.where(known, code, 0).astype(np.uint32)
        # Row of each n-gram by its first character; none starts in a part's last characters.
        spans = np.column_stack([starts, np.full(len(starts), wide - 1)]).ravel()
        owner = np.repeat(np.column_stack([rows, np.full(len(rows), -1)]).ravel(), spans)
        for n in orders:
            value = np.full(len(code) - n + 1, n, np.uint32)
            held = np.zeros(len(value), bool)
            for k in range(n):
                value = (value ^ code[k : k + len(value)]) * np.uint32(0x9E3779B1)
                value ^= value >> np.uint32(15)
                held |= known[k : k + len(value)]
            held &= owner[: len(value)] >= 0
            yield owner[: len(value)][held], (value[held] >> np.uint32(32 - bits)).astype(np.int64)


def fit(labelled: DataFrame, orders: tuple[int, ...] = (1, 2, 3), bits: int = 15) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each slot in each, from rows ``text, lang``.

    Every row with a language counts. Tasks sum their n-grams per language, so
    the driver gets a matrix of languages times ``2**bits`` slots, whatever the
    number of rows. Rows without text or language teach nothing.
    """

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = (batch.column(i).to_pylist() for i in (0, 1))
            names, code = np.unique(np.asarray(langs, object).astype(str), return_inverse=True)
            for row, slot in _features(texts, orders, bits):
                flat = np.bincount(code[row] * (1 << bits) + slot, minlength=len(names) << bits).reshape(len(names), -1)
                for name, line in zip(names, flat):
                    sums[name] = sums.get(name, 0) + line
        for name, line in sums.items():
            at = np.flatnonzero(line)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(line[at], pa.int64())], ["lang", "slot", "n"])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(set(counts["lang"]))
    table = np.full((len(langs), 1 << bits), 0.5)
    table[pd.Categorical(counts["lang"], langs).codes, counts["slot"]] += counts["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], orders: tuple[int, ...] = (1, 2, 3), bits: int = 15) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability at equal priors.

    Texts that are null or have no letter, and all texts if nothing was
    learned, are ``und`` with score 0. All columns but ``text`` pass through
    unread. Equal posteriors go to the first language by name.
    """
    langs, table = model
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))

    def score(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            total = np.zeros((len(texts), max(len(langs), 1)))
            seen = np.zeros(len(texts), np.int64)
            for row, slot in _features(texts, orders, bits):
                if not len(row) or not langs:
                    continue
                first = np.flatnonzero(np.diff(row, prepend=-1))
                np.add.at(total, row[first], np.add.reduceat(shared.value[slot], first, axis=0, dtype=np.float64))
                np.add.at(seen, row[first], np.diff(first, append=len(row)))
            best = total.argmax(axis=1)
            sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            known = seen > 0
            names = [langs[b] if k else "und" for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(np.where(known, sure, 0.0))], [*batch.schema.names[1:], "lang_pred", "score"])

    rest = [c for c in docs.columns if c != "text"]
    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")
    return docs.select("text", *rest).mapInArrow(score, schema)


def identified_languages(docs: DataFrame) -> DataFrame:
    """Learn languages from three quarters of the labelled documents and predict all.

    A document is held out if the CRC-32 of its id, as text, leaves 2 when
    divided by 4; a null id is neither held out nor learned from. Returns
    ``doc_id, held_out, lang_pred, score``, one row per input row.
    """
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = fit(docs.where(rest != 2))
    return predict(docs.select("doc_id", F.coalesce(rest == 2, F.lit(False)).alias("held_out"), "text"), model)
