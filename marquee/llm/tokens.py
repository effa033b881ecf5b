"""Token ids of whole texts, from the ``tokenizers`` library, inside Spark tasks."""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
from collections.abc import Iterable, Iterator

#: Unicode white space, as the tokenizers' own split patterns understand it.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: A space or none, Latin letters, and ASCII marks but the apostrophe, which begins endings such as 's.
#: U+0130, a dotted capital I, is left out, as its lower case is a letter and a mark.
_PLAIN = re.compile(r"( ?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+)([!-&(-/:-@\[-`{-~]*)")

#: Characters at which ``str.split`` splits although they are no white space to the tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file, to be sent to the executors with the task.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TextEncoder(dict):
    """Encodes texts part by part; the encoder itself maps the parts it has met to their ids.

    A part is white space followed by a word. BPE tokenizers that split a text
    before its white space never merge across that border, so a text's ids are
    the ids of its parts in a row. Words repeat, so most parts are looked up.
    ``max_known`` bounds the memory of one worker, not the texts: beyond it,
    the half of the parts that was learned first is forgotten.

    Nearly all new parts are a word of Latin letters with marks after it. The
    tokenizers split between the two as well, so they are remembered apart, and
    the word goes straight to the BPE model. Other parts are encoded in full.

    Where white space has no ids and case makes no difference, parts are words
    alone and in lower case, so that fewer of them are new.
    """

    def __init__(self, spec: str, max_known: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True  # control strings in a text are plain text
        self._model = self._tokenizer.model
        self._lower = self._in_full("A") == self._in_full("a")
        self._space = "" if self._in_full(" a") == self._in_full("a") else byte_letters(" ")
        self._words_only = self._in_full("a b\n") == self._in_full("a") + self._in_full("b")
        self._max_known = max_known

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self) > self._max_known:
            for part in list(itertools.islice(self, len(self) // 2)):
                del self[part]
        return [b"".join(map(self.__getitem__, self._parts(t))) for t in texts]

    def _parts(self, text: str) -> list[str]:
        if self._lower and _is_latin1(text):  # beyond Latin-1, Python and the tokenizers differ in a few lower-case letters
            text = text.lower()
        if self._words_only and not any(map(text.__contains__, _SEPARATORS)):
            return text.split()
        return _PARTS.findall(text)

    def __missing__(self, part: str) -> bytes:
        plain = _PLAIN.fullmatch(part)
        if not plain:
            ids = self._in_full(part)
        elif plain[3]:
            ids = self[part[: plain.start(3)]] + self[plain[3]]
        else:
            word = plain[2].lower() if self._lower else plain[2]
            word = word if word.isascii() else byte_letters(word)
            ids = _packed([t.id for t in self._model.tokenize(self._space + word if plain[1] else word)])
        self[part] = ids
        return ids

    def _in_full(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _is_latin1(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_alphabet() -> dict[int, int]:
    """The letter that byte-level BPE models use for each byte: printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


_ALPHABET = _byte_alphabet()


def byte_letters(text: str) -> str:
    """The text's UTF-8 bytes in the alphabet of byte-level BPE models."""
    return text.encode().decode("latin-1").translate(_ALPHABET)


@functools.lru_cache(maxsize=2)
def text_encoder(spec: str, max_known: int = 800_000) -> TextEncoder:
    """The encoder of this worker process, shared by the tasks that it runs one after another."""
    return TextEncoder(spec, max_known)


def text_rows(batches: Iterable) -> Iterator[tuple]:
    """(id, text) of Arrow batches one by one, null texts as empty ones.

    A batch can hold 64 MB of text; each text becomes a string only when its
    turn comes, and Arrow gives back a batch's memory once it has been read.
    """
    import pyarrow as pa

    for batch in batches:
        yield from ((i.as_py(), t.as_py() or "") for i, t in zip(batch.column(0), batch.column(1)))
        del batch
        pa.default_memory_pool().release_unused()


def blocks(rows: Iterable[tuple], text_at: int, max_chars: int = 2_000_000) -> Iterator[list[tuple]]:
    """Group rows so that a block holds about ``max_chars`` characters of text, one row at least."""
    block, chars = [], 0
    for row in rows:
        block.append(row)
        chars += len(row[text_at])
        if chars >= max_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block
