"""Byte-level BPE at word level: Spark splits texts, and each distinct word is encoded once.

The vocabulary comes from a public tokenizer's JSON file. Its path is an argument,
and the file's text travels with the job, so executors need no copy of it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import ship_package, without

#: Splits a text into words as the byte-level pre-tokenizer does; \s there means all Unicode white space.
WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
#: Words kept encoded between batches; beyond that the memory starts anew.
MEMORY = 600_000


def words(text: Column, special: str = "<|endoftext|>") -> Column:
    """Array of a text's words. The special token is a word of its own wherever it stands; null counts as empty."""
    body = F.coalesce(text, F.lit(""))
    cut = lambda t: F.regexp_extract_all(t, F.lit(WORD), F.lit(0))
    quoted = "".join("\\" + c if not c.isalnum() else c for c in special)
    parts = F.transform(F.split(body, quoted, -1), lambda t, i: F.concat(F.when(i > 0, F.array(F.lit(special))).otherwise(F.array().cast("array<string>")), cut(t)))
    return F.when(F.contains(body, F.lit(special)), F.flatten(parts)).otherwise(cut(body))


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes batches of word lists; remembers words between batches of a task's process.

    Takes vocabularies whose ids follow the order of their merges. For those, merging
    by lowest id gives the ids of the tokenizer that the file describes.
    """

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        special = {t["id"]: t["content"] for t in model["added_tokens"]}
        known = pieces(vocabulary)
        self.pieces = pa.array(known, pa.binary())
        ranks = {p: i for i, p in enumerate(known) if i not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["model"]["merges"]]
        merged = [model["model"]["vocab"][m.replace(" ", "")] for m in merges]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        # Words are already split, so the pattern takes each whole.
        self.model = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.special = {text: i for i, text in special.items()}
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _places(self, distinct: pa.StringArray) -> np.ndarray:
        if len(self.known) > MEMORY:
            self.forget()
        found = pc.index_in(distinct, value_set=self.known)
        new = distinct.filter(found.is_null())
        place = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new):
            place[place < 0] = np.arange(len(self.known), len(self.known) + len(new))
            encoded = [[self.special[w]] if w in self.special else self.model.encode_ordinary(w) for w in new.to_pylist()]
            self.known = pa.concat_arrays([self.known, new])
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        return place

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (one entry more than texts)."""
        flat = texts.flatten()
        coded = pc.dictionary_encode(flat)
        place = self._places(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)] if len(flat) else np.zeros(0, np.int64)
        lengths = (self.starts[1:] - self.starts[:-1])[place]
        ends = np.cumsum(lengths)
        # Ids of word k fill the places from ends[k] - lengths[k] on.
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[place] - (ends - lengths), lengths)
        bounds = texts.offsets.to_numpy().astype(np.int64) - texts.offsets[0].as_py()
        return self.ids[source], np.concatenate([[0], ends])[bounds]


def slices(texts: pa.ListArray, most: int = 1_000_000) -> Iterator[pa.ListArray]:
    """Parts of at most ``most`` words, or of one text, so that a task's memory stays bounded."""
    ends = texts.offsets.to_numpy()
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield texts[at:stop]
        at = stop


_encoders: dict[int, WordEncoder] = {}


def encoder_for(vocabulary: str) -> WordEncoder:
    """One encoder per process and vocabulary."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for."""
    model = json.loads(vocabulary)
    plain = {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    alphabet = byte_alphabet()
    out = [b""] * (1 + max(max(model["model"]["vocab"].values()), *plain, 0))
    for piece, i in model["model"]["vocab"].items():
        out[i] = plain[i] if i in plain else bytes(alphabet[c] for c in piece)
    for i, text in plain.items():
        out[i] = text
    return out


def _encoded(lists: pa.ListArray, encoder: WordEncoder) -> pa.BinaryArray:
    out = []
    for part in slices(lists):
        ids, starts = encoder.encode(part)
        out += [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, starts[1:], strict=False)]
    return pa.array(out, pa.binary())


def _decoded(rows: pa.BinaryArray, table: pa.BinaryArray) -> pa.StringArray:
    out = []
    for row in rows:
        joined = table.take(pa.array(np.frombuffer(row.as_py() or b"", "<u4")))
        # The pieces taken lie in one buffer, in order: that is the text.
        body = joined.buffers()[2]
        out.append(body.to_pybytes()[: joined.nbytes and pc.sum(pc.binary_length(joined)).as_py() or 0].decode("utf-8", "replace") if body else "")
    return pa.array(out, pa.string())


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``df`` with ``ids``, the text's token ids as little-endian unsigned 32-bit integers, and ``n_tokens``.

    Each distinct word of a batch is encoded once, and the ids are joined back by the
    words' positions. Whole texts are read; null counts as empty and has no ids.
    Columns of the same names are replaced. Nothing is shuffled.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("binary")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(vocabulary)
        for lists in batches:
            yield _encoded(lists, encoder)

    out = without(df, "ids", "n_tokens").withColumn("ids", ids_of(words(F.col(text))))
    return out.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``: the text of each row's ids, special tokens included; null ids give an empty text."""
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = encoder_for(vocabulary).pieces
        for rows in batches:
            yield _decoded(rows, table)

    return without(df, "decoded").withColumn("decoded", text_of(F.col(ids)))


def round_trip(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``df`` with ``ids``, ``n_tokens`` and ``decoded``, as encoding and then decoding give them.

    Both happen in one step, so a task needs one worker process and one vocabulary in memory.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(vocabulary)
        for lists in batches:
            ids = _encoded(lists, encoder)
            yield pa.StructArray.from_arrays([ids, _decoded(ids, encoder.pieces)], ["ids", "decoded"])

    rest = without(df, "ids", "n_tokens", "decoded")
    out = rest.withColumn("ids", both(words(F.col(text))))
    return out.select(*[F.col(f"`{c}`") for c in rest.columns], "ids.ids", (F.octet_length("ids.ids") / 4).cast("long").alias("n_tokens"), "ids.decoded")
