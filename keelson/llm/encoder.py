"""Token ids of whole texts by a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelson.llm.words import strings

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, with the space before them, that the tokenizer splits from what follows.
HEAD = re.compile(rf" ?[{LETTERS}]+(?=[\x00-@\[-`{{-\x7f]|\Z)")
#: Where a line's first letter follows the only white space before it.
LINE = re.compile(rf"(?<=\S\n)(?=[{LETTERS}])")
#: How a byte-level tokenizer writes a space and letters: byte by byte, those that don't print as the characters from 256 on.
UNPRINTED = {byte: chr(256 + n) for n, byte in enumerate([*range(33), *range(127, 161), 173])}
WRITTEN = {c: "".join(UNPRINTED.get(byte, chr(byte)) for byte in c.encode()) for c in map(chr, range(32, 256))}
#: Words whose ids are kept, about 100 MB of them; beyond that only those of the last texts are.
KEPT = 600_000


class Encoder:
    """Encodes the distinct words of texts and looks them up.

    A byte-level BPE tokenizer never joins what single spaces part from letters around them,
    nor letters with the punctuation after them. So each distinct word, with the space before
    it, is encoded once, its letters by the BPE model alone, and kept for later texts. Texts
    with other white space next to a space, and all texts of other kinds of tokenizers, are
    encoded as a whole.
    """

    def __init__(self, description: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        parts = json.loads(description)
        split = parts["pre_tokenizer"] or {}
        self.by_word = parts["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and not split["add_prefix_space"] and not parts["normalizer"]
        self.known: dict[str, bytes | None] = {}
        self.rests: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes | None:
        """As ``encode``, faster, for a text without spaces but a first one; None if white space ends it."""
        if word and (word[-1].isspace() or word.lstrip(" ")[0].isspace()):
            return None
        ids = b""
        for line in LINE.split(word) if "\n" in word else [word]:
            head = HEAD.match(line)
            cut = head.end() if head else 0
            letters, rest = line[:cut], line[cut:]
            if letters:
                own = self.known.get(letters)
                if own is None:
                    found = self.model.tokenize("".join([WRITTEN[c] for c in letters]))
                    own = self.known[letters] = array("I", [token.id for token in found]).tobytes()
                ids += own
            if rest:
                own = self.rests.get(rest)
                if own is None:
                    own = self.rests[rest] = self.encode(rest)
                ids += own
        return ids

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        if not self.by_word:
            yield from (np.frombuffer(self.encode(text or ""), "<u4") for text in texts.to_pylist())
            return
        parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        # A word that starts a text has no space before it: mark it, so that it is a word of its own.
        words = parts.flatten()
        first = np.zeros(len(words), bool)
        first[offsets[:-1]] = True
        coded = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), words, "").dictionary_encode()
        codes, words = coded.indices.to_numpy(), strings(coded.dictionary)
        known = self.known
        for word in words:
            if word not in known:
                known[word] = self.encode_word(word)
        found = [known[word] for word in words]
        if len(known) + len(self.rests) > KEPT:
            self.known, self.rests = dict(zip(words, found)), {}
        apart = np.array([ids is None for ids in found], bool)[codes]  # white space next to a space may belong to it
        found = [ids or b"" for ids in found]
        ids, counts = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, lengths = (np.cumsum(counts) - counts)[codes], counts[codes]
        ends = np.cumsum(lengths)
        ids = ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])] if len(ends) else ids
        ends = np.append(0, ends)[offsets]
        whole = np.add.reduceat(np.append(apart, False), offsets[:-1]) > 0 if len(texts) else apart
        for text, start, stop in zip(range(len(texts)), ends, ends[1:]):
            yield np.frombuffer(self.encode(texts[text].as_py()), "<u4") if whole[text] else ids[start:stop]
