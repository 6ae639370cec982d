"""Byte-pair encoding of documents to token ids, and decoding back to text.

The encoder reads a tokenizer file whose text rules are: Unicode NFC, runs of
white space as one space, lower case, words cut by a fixed pattern, and byte
pairs merged inside each word, whose last byte carries a word end.

Merging is not simulated.  The encoder goes through a word from the left and takes the
longest token that can stand after the one before.  Two tokens can stand side by
side if no merge across their border would have come before one of the merges that
made them.  Only one row of such tokens makes up a word, so where none fits, the
encoder goes back and tries a shorter one.

Null and empty texts have no tokens.  Texts of any length are encoded whole.
"""

from __future__ import annotations

import functools
import gc
import json
import re
import struct
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from rillflow.llm.batches import map_texts

#: White space as the file's rules mean it; it never belongs to a word.
SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: Control characters that ``str.split`` cuts at although they are no white space here.
SEPARATORS = regex.compile("[" + "".join(map(chr, range(0x1C, 0x20))) + "]")
#: Code points that ``regex`` takes for letters or digits, but Unicode 16, which tokenizer files go by, does not.
NEWER = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
UNASSIGNED = "".join("-".join(chr(int(code, 16)) for code in span.split("-")) for span in NEWER.split())
LETTERS, DIGIT = (rf"[\p{{{kind}}}--[{UNASSIGNED}]]" for kind in "LN")
WORD = regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|{LETTERS}+|{DIGIT}|[^{SPACE}{LETTERS}{DIGIT}]+")
#: The same for ASCII texts in lower case, where the plain rules say it faster.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x09-\x0D\x20a-z0-9]+")
#: Pieces, words and pairs of tokens that each task remembers; a memory is emptied when full, which changes no result.
REMEMBERED = 250_000
#: Lower case is taken letter by letter, so a capital sigma never becomes the form for word ends.
CAPITAL_SIGMA, SIGMA = chr(0x3A3), chr(0x3C3)
#: Lower-case forms of capitals from Unicode 16 and 17, which Python may not know yet.
NEW_LETTERS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{capital: capital + 0x20 for capital in range(0x10D50, 0x10D66)},
    **{capital: capital + 0x1B for capital in range(0x16EA0, 0x16EB9)},
}
NEW_CAPITALS = re.compile("[" + "".join(map(chr, NEW_LETTERS)) + "]")
#: Stands for the word end behind the last byte of a word.
END = "\n"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


class Prefixes:
    """A tree of token names, followed letter by letter; the state after some letters knows the token of that name, or -1."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.token = [-1]

    def add(self, name: str, token: int) -> None:
        state = 0
        for letter in name:
            if letter not in self.next[state]:
                self.next[state][letter] = len(self.next)
                self.next.append({})
                self.token.append(-1)
            state = self.next[state][letter]
        self.token[state] = token

    def starting(self, letters: str, start: int) -> list[tuple[int, int]]:
        """The ends and numbers of the tokens that begin at ``start``, shortest first."""
        following, tokens, found, state = self.next, self.token, [], 0
        for end in range(start, len(letters)):
            state = following[state].get(letters[end])
            if state is None:
                break
            if tokens[state] >= 0:
                found.append((end + 1, tokens[state]))
        return found


class Remembered(dict):
    """Packed ids of short strings, found once by ``encode`` while memory lasts."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = ids
        return ids


class Vocabulary:
    """Token ids of a vocabulary file, with the encoder of single words."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        model = content["model"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.letters = str.maketrans({chr(b): letter for b, letter in enumerate(byte_letters())})

        ids = model["vocab"]
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.merged[pair] = rank
            made = ids[left + right]
            self.rank.setdefault(made, rank)
            self.parts.setdefault(made, pair)
        self.side_by_side: dict[int, bool] = {}

        self.prefixes = Prefixes()
        for name, i in ids.items():
            if self._stands_alone(i):
                key = name.removesuffix(suffix) + END if name.endswith(suffix) else name
                self.prefixes.add(key, i)
        # Pieces between white space, and the words in them: many pieces differ only in case or punctuation.
        self.pieces = Remembered(self._encode_words)
        self.words = Remembered(self._packed_word)

    def _stands_alone(self, token: int) -> bool:
        """Whether encoding the token's own text gives the token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self._compatible(left, right, self.rank[token]) and self._stands_alone(left) and self._stands_alone(right)

    def _compatible(self, left: int, right: int, before: int) -> bool:
        """Whether no merge ranked under ``before`` joins the two tokens, or what they were made of, across their border."""
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            made_left, made_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = min(before, made_left), self.parts[left][1]
            else:  # of equal merges the left one comes first
                before, right = min(before, made_right + 1), self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, already normalised."""
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters) + END
        starting, beside = self.prefixes.starting, self.side_by_side
        ids, earlier, dead = [], [], set()
        start, choices = 0, starting(letters, 0)
        while start < len(letters):
            while choices:
                end, token = choices.pop()
                if end in dead:
                    continue
                if ids:
                    pair = ids[-1] << 32 | token
                    fits = beside.get(pair)
                    if fits is None:
                        if len(beside) >= REMEMBERED:
                            beside.clear()
                        fits = beside[pair] = self._compatible(ids[-1], token, len(self.merged))
                    if not fits:
                        continue
                ids.append(token)
                earlier.append((start, choices))
                start, choices = end, starting(letters, end)
                break
            else:
                dead.add(start)
                ids.pop()
                start, choices = earlier.pop()
        return ids

    def _packed_word(self, word: str) -> bytes:
        ids = self.encode_word(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_words(self, text: str) -> bytes:
        """Ids of a text without special tokens, found word by word."""
        if text.isascii():
            return b"".join(map(self.words.__getitem__, ASCII_WORD.findall(text.lower())))
        text = unicodedata.normalize("NFC", text).replace(CAPITAL_SIGMA, SIGMA).lower()
        if NEW_CAPITALS.search(text):
            text = text.translate(NEW_LETTERS)
        return b"".join(map(self.words.__getitem__, WORD.findall(text)))

    def _encode_plain(self, text: str) -> bytes:
        """The same for long texts: what stands between white space is encoded once and remembered."""
        if SEPARATORS.search(text):
            return self._encode_words(text)
        return b"".join(map(self.pieces.__getitem__, text.split()))

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self.split_special is None:
            return self._encode_plain(text)
        out = []
        for piece in self.split_special.split(text):
            if piece in self.special:
                out.append(np.array([self.special[piece]], "<u4").tobytes())
            elif piece:
                out.append(self._encode_plain(piece))
        return b"".join(out)


def decode_ids(packed: pa.Array, names: pa.Array) -> pa.Array:
    """Token names of each list of ids joined by spaces, special tokens included, as a file without a decoder asks for."""
    lists = packed.fill_null(b"").cast(pa.large_binary())
    ids = np.frombuffer(b"".join(lists.to_pylist()), "<u4")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(lists).to_numpy() // 4)])
    named = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), names.take(pa.array(ids)))
    return pc.binary_join(named, pa.scalar(" ", pa.large_string())).cast(pa.string())


@functools.cache
def token_names(path: str) -> pa.Array:
    """The names of a tokenizer file by id: all that decoding needs, in far less memory than the encoder."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    names = {i: name for name, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())


_loaded: dict[str, Vocabulary] = {}


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a tokenizer file, read once per process."""
    if path not in _loaded:
        with open(path, encoding="utf-8") as file:
            _loaded[path] = Vocabulary(file.read())
        gc.freeze()  # the vocabulary stays: no later search for garbage needs to walk it
    return _loaded[path]


def _with(df: DataFrame, name: str, kind) -> StructType:
    return StructType([f for f in df.schema if f.name != name]).add(name, kind)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by column ``ids``: token ids packed as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` must be readable at the same path on every executor.
    """
    others = [c for c in docs.columns if c not in (text, ids)]

    def run(batch: pa.RecordBatch) -> dict:
        encoder = load_vocabulary(tokenizer_file)
        packed = [encoder.encode(x) for x in batch.column(text).to_pylist()]
        return {c: batch.column(c) for c in others} | {ids: pa.array(packed, pa.binary())}

    source = docs.select(*others, text)
    return map_texts(source, run, _with(source.drop(text), ids, BinaryType()), text)


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text`` with the text that the packed ids stand for."""
    others = [c for c in encoded.columns if c != text]

    def run(batch: pa.RecordBatch) -> dict:
        return {c: batch.column(c) for c in others} | {text: decode_ids(batch.column(ids), token_names(tokenizer_file))}

    source = encoded.select(*others)
    return map_texts(source, run, _with(source, text, StringType()), ids)


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document and return token counts with checksums of the ids and the decoded text."""
    encoded = encode(docs.select("doc_id", "text"), tokenizer_file)
    return decode(encoded, tokenizer_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
