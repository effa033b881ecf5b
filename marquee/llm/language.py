"""Language identification by unigram pieces, summed over all segmentations.

Each language has probabilities for the pieces of a fixed public vocabulary. A
word's probability in a language is the sum over every way to cut it into
pieces, found with the forward algorithm; a text's is the product over its
words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\W\d_]+")
_START = "▁"  # marks the beginning of a word in the vocabulary
#: Probability of a character that no piece covers, the same in every language.
_UNKNOWN = 1e-7
#: Longer words are scored in parts of this many characters, so that products stay above the smallest number.
_PART = 24
_FACTOR = 0x9E3779B97F4A7C15


def vocabulary_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A SentencePiece model file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    found = _WORDS.findall((text or "").lower())
    return [w for w in found if w.isalpha() or any(map(str.isalpha, w))]  # signs such as ½ are no letters


def piece_counts(labelled: DataFrame, model: bytes) -> DataFrame:
    """(lang, piece, n): how often each piece occurs in each language's texts."""

    def count(batches: Iterator) -> Iterator:
        from collections import Counter, defaultdict

        import pandas as pd
        from sentencepiece import SentencePieceProcessor

        splitter = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            words, found = defaultdict(Counter), Counter()
            for lang, text in zip(batch["lang"], batch["text"]):
                words[lang].update(words_of(text))
            for lang, counts in words.items():
                for pieces, n in zip(splitter.encode(list(counts), out_type=str, num_threads=1), counts.values()):
                    for piece in pieces:
                        found[lang, piece] += n
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "piece", "n"])

    parts = labelled.select("lang", "text").mapInPandas(count, "lang string, piece string, n long")
    return parts.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def _key(piece: str) -> int:
    """64-bit key of a piece, as ``LanguageModel`` computes it for parts of words."""
    key = 0
    for letter in piece:
        key = (key * _FACTOR + ord(letter)) % 2**64
    return key


class LanguageModel:
    """Piece probabilities of each language, and the scores that follow from them."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        import numpy as np

        self.languages = sorted({lang for lang, _, _ in counts})
        pieces = sorted({piece for _, piece, _ in counts})
        at_lang = {lang: i for i, lang in enumerate(self.languages)}
        at_piece = {piece: i for i, piece in enumerate(pieces)}
        table = np.full((len(pieces), len(self.languages)), 0.1)  # so that a piece unseen in a language stays possible
        for lang, piece, n in counts:
            table[at_piece[piece], at_lang[lang]] += n
        keys = np.array([_key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.longest = max(map(len, pieces), default=0)
        self._keys = keys[order]
        # the last row stands for strings that are no piece
        self._probability = np.vstack([(table / table.sum(axis=0))[order], np.zeros(len(self.languages))])
        self._index: dict[str, int] = {}
        self._known = np.empty((0, len(self.languages)))

    def word_scores(self, words: list[str]):
        """Log probability of each word (rows) in each language (columns), over all segmentations."""
        import numpy as np

        scores = np.zeros((len(words), len(self.languages)))
        marked = [(_START + w)[at : at + _PART] for w in words for at in range(0, len(w) + 1, _PART)]
        owner = np.repeat(np.arange(len(words)), [len(w) // _PART + 1 for w in words])
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        order = np.argsort(lengths, kind="stable")
        for at in range(0, len(order), 10_000):  # parts of about the same length
            some = order[at : at + 10_000]
            np.add.at(scores, owner[some], np.log(self._forward([marked[i] for i in some], lengths[some])))
        return scores

    def _forward(self, parts: list[str], lengths):
        """Sum over the segmentations of each part, for all parts and languages at once."""
        import numpy as np

        width = int(lengths[-1])
        letters = np.array(parts, f"<U{width}").view(np.uint32).reshape(len(parts), width).astype(np.uint64)
        found, key = [], np.zeros_like(letters)
        for size in range(1, min(self.longest, width) + 1):
            key = key[:, : width - size + 1] * _FACTOR + letters[:, size - 1 :]
            near = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            found.append(np.where(self._keys[near] == key, near, len(self._keys)))
        sums = np.ones((width + 1, len(parts), len(self.languages)))
        for stop in range(1, width + 1):
            sums[stop] = sums[stop - 1] * _UNKNOWN
            for size in range(1, min(len(found), stop) + 1):
                sums[stop] += sums[stop - size] * self._probability[found[size - 1][:, stop - size]]
        return sums[lengths, np.arange(len(parts))]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most probable language of each text and its probability; "und" and 0 without any letter."""
        import numpy as np

        words = [words_of(t) for t in texts]
        if len(self._known) > 500_000:
            self._index, self._known = {}, self._known[:0]
        new = [w for w in set().union(*words) if w not in self._index] if self.languages else []
        self._index.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._known = np.concatenate([self._known, self.word_scores(new)])
        names, scores = [], []
        for found in words:
            if not found or not self.languages:
                names.append("und")
                scores.append(0.0)
                continue
            logs = self._known[np.fromiter(map(self._index.__getitem__, found), np.int64, len(found))].sum(axis=0)
            best = int(logs.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(logs - logs[best]).sum()))
        return names, scores


def identify_languages(docs: DataFrame, model: bytes, max_learned: int = 5_000, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for each document.

    Piece probabilities are learned from about ``max_learned`` documents with a
    ``lang``, chosen by a hash of doc_id. Each language has an equal share of
    them, of 50 at least, so that rare ones are learned at any size; a language
    with fewer documents is learned from all. Those whose doc_id as text has a
    crc32 divisible by ``folds`` are held out. Null texts and texts without a
    letter are "und", and so is every text when no language could be learned.
    What reaches the driver is one number per language and vocabulary piece.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out)
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if sum(sizes.values()) > max_learned:
        share = max(50, max_learned // len(sizes))
        among = known.sparkSession.createDataFrame(list(sizes.items()), "lang string, n long")
        known = known.join(F.broadcast(among), "lang").where(F.pmod(F.xxhash64("doc_id"), "n") < share)
    learned = LanguageModel([tuple(r) for r in piece_counts(known, model).collect()])

    def predict(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                names, scores = learned.predict(batch.column(2).slice(at, 1000).to_pylist())
                arrays = [batch.column(0).slice(at, 1000), batch.column(1).slice(at, 1000), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "held_out", "lang_pred", "score"])

    slim = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"))
    return slim.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
