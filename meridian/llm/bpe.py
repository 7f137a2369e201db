"""Byte-pair encoding of whole texts, cut where no merge can reach across.

Two neighbouring bytes that stand side by side in no vocabulary token can
never end up in one token, so a text may be cut between them.  The pieces are
encoded on their own, each different piece once per task while it is
remembered, and their ids are put back in order.  The result equals encoding
the text in one go, and a long unbroken string costs no more than its pieces.

Tokenizers are files of the ``tokenizers`` library with a BPE model over
byte-level characters; others are refused.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import count
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.models import BPE

from meridian.llm.common import per_worker

REMEMBERED_WORDS = 300_000
SLICE_CHARS = 2_000_000


class Encoder(dict):
    """Ids of a text under one tokenizer; as a dict it remembers the ids of words, as bytes of int32."""

    def __init__(self, spec: str):
        super().__init__()
        settings = json.loads(spec)
        model, split = settings["model"], settings["pre_tokenizer"].get("pretokenizers", [{}])
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
        if (
            model["type"] != "BPE"
            or model["dropout"]
            or model["ignore_merges"]
            or [p.get("type") for p in split] != ["Split", "ByteLevel"]
            or byte_level.items() - split[1].items()
            or (split[0]["behavior"], split[0]["invert"]) != ("Removed", True)
            or settings["normalizer"] != _NFC_LOWER
        ):
            raise ValueError("this needs a BPE tokenizer that lower-cases, drops white space and splits by a pattern")
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = regex.compile("|".join(map(regex.escape, _special(self.tokenizer))) or r"(?!)")
        # Python counts four control characters as white space that Unicode does not.
        pattern = split[0]["pattern"]["Regex"].replace(r"\s", _WHITE_SPACE)
        self.split = regex.compile(pattern).findall
        # The same pattern with its classes spelled out for Latin letters, which the plain engine runs faster.
        kinds = {k: "".join(map(regex.escape, (c for c in _LATIN if category(c)[0] == k))) for k in "LN"}
        latin = pattern
        for kind, chars in kinds.items():
            latin = latin.replace(f"\\p{{{kind}}}", chars)
        self.split_latin = re.compile(latin.replace("[[", "[")).findall
        self.ends = self.tokenizer.model.tokenize
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # The same merges for a piece that does not end its word.
        self.inner = BPE(model["vocab"], merges).tokenize
        self.joined: set[str] = set()
        for token in model["vocab"]:
            body = token.removesuffix(suffix) if suffix else token
            self.joined.update(map("".join, zip(body, body[1:])))

    def __missing__(self, word: str) -> bytes:
        """Ids of a word of the normalised text, from its pieces between certain cuts."""
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        form = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_BYTE_FORM)
        ids, start = [], 0
        if not self.joined.issuperset(map("".join, zip(form, form[1:]))):
            for cut in range(1, len(form)):
                if form[cut - 1 : cut + 1] not in self.joined:
                    ids += [t.id for t in self.inner(form[start:cut])]
                    start = cut
        ids += [t.id for t in self.ends(form[start:] if start else form)]
        self[word] = packed = struct.pack(f"<{len(ids)}i", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text, as bytes of int32."""
        if self.special.search(text):
            # Special tokens are taken from the raw text, before anything else.
            return self._by_library(text)
        if _BEYOND_LATIN.search(text):
            if self.newer.search(text):
                return self._by_library(text)
            words = self.split(self.tokenizer.normalizer.normalize_str(text))
        else:
            words = self.split_latin(text.lower())
        return b"".join(map(self.__getitem__, words))

    @cached_property
    def newer(self) -> re.Pattern:
        """Letters and digits known to only one of two Unicode tables, so new that the library's own may go either way."""
        differ = []
        # A block at a time: a million strings at once would stay with the worker as memory it can't return.
        for first in range(0x100, 0x110000, 0x100):
            if not 0xD800 <= first < 0xE000:
                block = "".join(map(chr, range(first, first + 0x100)))
                letters = set(regex.findall(r"[\p{L}\p{N}]", block))
                differ += [c for c in block if (category(c)[0] in "LN") != (c in letters)]
        return re.compile("[" + "".join(differ) + "\ud800]")

    def _by_library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()


# What the supported tokenizers do to a text first.
_NFC_LOWER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Up to here every character is composed already and str.lower() works character by character, but for U+0130.
_LATIN = "".join(map(chr, range(0x180)))
_BEYOND_LATIN = re.compile("[^\x00-\u012f\u0131-\u017f]")
# Byte-level BPE writes each byte as a visible character: itself where it is one, else the next from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_FORM = dict(zip((b for b in range(256) if b not in _VISIBLE), count(0x100)))


def _special(tokenizer: Tokenizer) -> list[str]:
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def _encoder(spec: str) -> Encoder:
    return per_worker(f"bpe-{hash(spec)}", lambda: Encoder(spec))


def _spec(tokenizer_file: str) -> str:
    """The tokenizer's settings, without truncation and padding; read where the job is planned."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    return json.dumps(spec | {"truncation": None, "padding": None})


def _slices(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in order, cut so that each part's sizes sum to about ``limit``."""
    part = np.cumsum(sizes) // limit
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in place of it; NULL counts as empty and has no ids."""
    settings = docs.sparkSession.sparkContext.broadcast(_spec(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(settings.value)
        for whole in batches:
            place = whole.schema.names.index(text)
            chars = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in whole.column(place)])
            for batch in _slices(whole, chars, SLICE_CHARS):
                found = [encoder.encode(t or "") for t in batch.column(place).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                flat = np.frombuffer(b"".join(found), "<i4")
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(flat))
                rest = batch.select([n for n in batch.schema.names if n != text])
                yield _with_column(rest, ids, lists)
        # An idle worker should not hold memory that the next stage needs.
        encoder.clear()
        pa.default_memory_pool().release_unused()

    kept = [f for f in docs.schema.fields if f.name != text]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(rows: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with a column of the text that the ids stand for, special tokens included; NULL ids give an empty text."""
    settings = rows.sparkSession.sparkContext.broadcast(_spec(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _encoder(settings.value).tokenizer
        tokens = np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], object)

        def text_of(one: np.ndarray) -> str:
            if tokenizer.decoder is None:  # the library then parts the tokens by spaces
                return " ".join(tokens[one].tolist())
            return tokenizer.decode(one.tolist(), skip_special_tokens=False)

        for whole in batches:
            place = whole.schema.names.index(ids)
            counts = np.array(whole.column(place).value_lengths().fill_null(0))
            for batch in _slices(whole, counts, SLICE_CHARS // 4):
                lists = batch.column(place)
                ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy()])
                flat = lists.flatten().to_numpy()
                texts = [text_of(flat[a:b]) for a, b in zip(ends, ends[1:])]
                yield _with_column(batch, text, pa.array(texts, pa.string()))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(text, T.StringType())]))
