"""Tokenizer work done once per distinct piece of text.

Most words of a corpus repeat, while the tokenizers library spends about ten
microseconds on each. A batch of texts is therefore cut into pieces at single
spaces, where the tokenizer's own pre-tokenizer always starts a new token; the
library encodes each distinct piece once, and the texts look the results up by
number.

Cutting changes no id. A space inside a longer run of white space is no safe
place to cut, and a text that spells an added token (such as an end-of-text
marker) is split there by the library first; such texts are cut more
carefully, or not at all.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space and the four ASCII separators, as a character class of Arrow's
# regular expressions.
SPACE = (r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
         r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
CUT = "\x00"
SLICE_BYTES = 4 << 20         # text cut and encoded at a time
KNOWN_PIECES = 1_000_000      # pieces remembered between slices, per process
# A Latin word and the punctuation right after it: two tokens' worth of text
# for a byte-level pre-tokenizer.
PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]*)")


def batches_by_size(texts: pa.Array, limit: int = SLICE_BYTES):
    """(first, last) row ranges of about ``limit`` bytes of text each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + limit, "right")))
        yield first, last
        first = last


class PieceEncoder:
    """Token ids and token counts of Arrow string arrays.

    ``definition`` is the text of a tokenizers JSON file whose pre-tokenizer
    splits at spaces. Null texts count as empty.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t["content"] for t in json.loads(definition).get("added_tokens") or []]
        self.whole = "|".join(map(re.escape, [CUT, *added]))
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))
        steps = json.loads(definition)
        before = steps.get("pre_tokenizer") or {}
        self.byte_level = (not steps.get("normalizer") and before.get("type") == "ByteLevel"
                           and before.get("use_regex") and not before.get("add_prefix_space"))
        # Byte-level models read each byte as one printable character: itself,
        # or for the others the characters from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.shown = {b: 256 + i for i, b in enumerate(others)}
        self.marks: dict[str, list[int]] = {"": []}

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        cut = pc.replace_substring(texts, " ", CUT + " ")
        careful = pc.match_substring_regex(texts, SPACE + " " + SPACE)
        if pc.any(careful).as_py():
            inner = [re.sub(r"(?<=\S) (?=\S)", CUT + " ", t) if c else None
                     for t, c in zip(texts.to_pylist(), careful.to_pylist())]
            cut = pc.if_else(careful, pa.array(inner, cut.type), cut)
        pieces = pc.split_pattern(cut, CUT)
        whole = pc.match_substring_regex(texts, self.whole)
        if pc.any(whole).as_py():
            rows = pieces.to_pylist()
            for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                rows[i] = [texts[i].as_py()]
            pieces = pa.array(rows, pieces.type)
        return pieces

    def _word(self, text: str) -> list[int]:
        spelled = text.encode().decode("latin-1").translate(self.shown)
        return [t.id for t in self.tokenizer.model.tokenize(spelled)]

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """Ids of distinct pieces. Plain words of a byte-level tokenizer go
        straight to the library's model, which is twice as fast."""
        found: list = [None] * len(pieces)
        if self.byte_level:
            for i, piece in enumerate(pieces):
                if m := PLAIN.fullmatch(piece):
                    word, marks = m.groups()
                    if marks not in self.marks:
                        self.marks[marks] = self._word(marks)
                    found[i] = self._word(word) + self.marks[marks]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(rest), 10_000):
            part = rest[at:at + 10_000]
            encoded = self.tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)
            for i, e in zip(part, encoded):
                found[i] = e.ids
        return found

    def _looked_up(self, texts: pa.Array):
        """The numbers of the texts' pieces in order, and the number of ids of
        each text."""
        pieces = self._pieces(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        at = pc.index_in(coded.dictionary, self.known)
        new = coded.dictionary.filter(pc.is_null(at))
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known, self.known_ids = self.known[:0], self.known_ids[:0]
            at, new = pa.nulls(len(at), pa.int32()), coded.dictionary
        ids = pa.array(self._encode(new.to_pylist()), self.known_ids.type)
        number = at.to_numpy(zero_copy_only=False).copy()
        number[np.isnan(number)] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids = pa.concat_arrays([self.known_ids, ids])
        codes = number.astype(np.int64)[coded.indices.to_numpy()]
        lengths = pc.list_value_length(self.known_ids).to_numpy()[codes]
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())[:-1]])
        return codes, np.add.reduceat(lengths.astype(np.int64), starts)

    def frequencies(self, texts: pa.Array):
        """The distinct pieces of all texts, and which of them each text holds:
        the number of distinct pieces a text has, then, text by text, their
        numbers and how often they occur."""
        pieces = self._pieces(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(pieces).to_numpy())
        width = len(coded.dictionary)
        held, times = np.unique(owner * width + coded.indices.to_numpy(), return_counts=True)
        return coded.dictionary, np.bincount(held // width, minlength=len(texts)), held % width, times

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """Number of tokens of each piece, counted as it stands."""
        return np.array([len(ids) for ids in self._encode(pieces.to_pylist())], np.int64)

    def ids(self, texts: pa.Array):
        """For slices of the texts in order: all their ids in one array, and
        the number of ids of each text."""
        for a, b in batches_by_size(texts):
            codes, counts = self._looked_up(texts[a:b])
            yield self.known_ids.take(pa.array(codes)).flatten().to_numpy(), counts
            pa.default_memory_pool().release_unused()


_encoders: dict[str, PieceEncoder] = {}


def encoder(definition) -> PieceEncoder:
    """This process's encoder for a broadcast tokenizer definition, built once."""
    text = definition.value
    if text not in _encoders:
        _encoders.clear()
        _encoders[text] = PieceEncoder(text)
    return _encoders[text]


def shared_definition(spark, path: str):
    """The tokenizer file's text, sent to every executor once. Such a file
    has a few MB, whatever the size of the data."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
