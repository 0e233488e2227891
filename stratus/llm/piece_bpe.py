"""SentencePiece BPE encoding by a table of prefixes.

In a BPE encoding every prefix that ends at a token border is itself encoded by
the tokens up to there, so each prefix of a word has one possible last token.
Scanning a word once, an automaton reports all vocabulary entries that end at a
position; the one that may follow the last token of the prefix before it is
stored.  Reading the table backwards from the end gives the ids.  Two tokens may
stand side by side when no merge across their border had its turn before the
merges that built them.

Words repeat, so each different one of a batch of texts is encoded once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_table
from stratus.llm.text_pieces import PieceMemory, cut_apart, joined_bytes, small_batches, text_values

SPACE = "▁"
#: Bytes of text encoded together, and token pairs remembered per process.
_BATCH_BYTES, _PAIRS = 8 << 20, 200_000
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encodes like the library does with a BPE model with byte fallback, no
    normalisation and a space put in front of the text."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.end_id = lib.eos_id()
        self.pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(len(self.pieces))]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.lengths = [len(p) for p in self.pieces]
        self.joined = joined_bytes(p.replace(SPACE, " ").encode() for p in self.ids)
        self.characters = {p for p in self.ids if len(p) == 1}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.parts: dict[int, tuple[int, int]] = {}
        self.pairs: dict[int, bool] = {}
        self.memory = PieceMemory()
        self.automaton = ahocorasick.Automaton()
        # Ids rise from the first merge to the last; single characters are never merged.
        for piece, token in self.ids.items():
            if len(piece) > 1:
                for cut in range(1, len(piece)):
                    left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                    # A merge joins characters or what earlier merges made.
                    if (left is not None and right is not None and (cut == 1 or left < token)
                            and (cut == len(piece) - 1 or right < token) and self._stand(left, right, token)):
                        self.parts[token] = left, right
                        break
                else:
                    continue  # no merge makes it
            self.automaton.add_word(piece, (token, len(piece)))
        self.automaton.make_automaton()

    def _stand(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge across the border comes before the merges that made
        the two tokens, among the merges earlier than ``before``."""
        while True:
            across = self.ids.get(self.pieces[left] + self.pieces[right])
            if across is not None and across < before:
                return False
            # Take apart the side that was completed last.  Of equal merges the
            # one further left goes first.
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left and (not made_right or left > right):
                before, left = left, made_left[1]
            elif made_right:
                before, right = right + 1, made_right[0]
            else:
                return True

    def _word(self, word: str) -> list[int]:
        """Ids of a word that has at most one space mark, at its start."""
        last = [0] * (len(word) + 1)  # last token of each prefix; 0: none
        last[0] = -1  # any token may follow the start, or a character spelled in bytes
        if not self.characters.issuperset(word):
            for at, char in enumerate(word, 1):
                if char not in self.characters:
                    last[at] = -1
        pairs = self.pairs
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end]:
                continue
            before = last[end - length]
            if before < 0:
                last[end] = token
            elif before:
                pair = before << 32 | token
                if pair not in pairs:
                    pairs[pair] = self._stand(before, token)
                if pairs[pair]:
                    last[end] = token
        ids, at = [], len(word)
        while at:
            token = last[at]
            if token > 0:
                ids.append(token)
                at -= self.lengths[token]
            else:
                at -= 1
                ids += [self.byte_ids[b] for b in reversed(word[at].encode())]
        ids.reverse()
        return ids

    def _piece(self, piece: str) -> list[int]:
        """Ids of a piece of text that stands after white space or a letter."""
        if len(self.pairs) > _PAIRS:
            self.pairs.clear()
        ids = []
        for word in _CHUNK.findall(piece.replace(" ", SPACE)):
            # Merges of space marks all have one rank, so that prefixes of a run are
            # not unique; the library encodes the few words with such runs, with the
            # first mark left to it.
            ids += self.library.encode(word[1:].replace(SPACE, " ")) if word[:2] == 2 * SPACE else self._word(word)
        return ids

    def encode(self, texts: pa.Array, end: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some texts after the other in a row, with an end id after each text if
        wanted, and where each text begins, the end included.  NULL counts as empty."""
        for _, batch in small_batches(texts, _BATCH_BYTES):
            spaced = pa.array([t and " " + t for t in batch.to_pylist()], pa.large_string())
            pieces, codes, starts = cut_apart(spaced, self.joined)
            ids = self.memory.values(
                pieces.to_pylist(), lambda new: [array("i", self._piece(p.decode())).tobytes() for p in new])
            yield text_values(ids, np.int32, codes, starts, self.end_id if end else None)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _model_bytes(path: str) -> bytes:
    """The model is read once, where the job starts; tasks get its bytes (some
    hundred KB, whatever the corpus)."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, model_path: str, end: bool = True) -> Column:
    """Token ids (``array<int>``) of a text column; NULL counts as empty."""
    model = _model_bytes(model_path)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = [pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids))
                 for ids, borders in _encoder(model).encode(texts, end)]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, model_path: str) -> Column:
    """Text of a column of token ids."""
    model = _model_bytes(model_path)

    @F.arrow_udf("string")
    def texts(batch: pa.Array) -> pa.Array:
        library = _library(model)
        return pa.array((library.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in batch),
                        pa.string())

    return texts(ids)


def model_path(folder: str | None = None) -> str:
    """The BPE model in a tokenizer folder, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized(docs: DataFrame, text_col: str = "text", out: str = "ids", *,
              tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text, end id included, in ``out``."""
    return docs.withColumn(out, encode(F.col(text_col), model_path(tokenizer_dir)))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every whole text of ``documents``, decode it again, and return the
    number of ids with digests of the ids and of the decoded text.

    Both ways are gone in one place, so that ids don't travel to a second set of
    processes just to be decoded.
    """
    model = _model_bytes(model_path())

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        encoder, rows = _encoder(model), []
        for found, borders in encoder.encode(texts):
            for start, end in zip(borders, borders[1:]):
                ids = found[start:end].tolist()
                rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             sha256(encoder.library.decode(ids).encode()).hexdigest()))
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", there_and_back("text").alias("found")).select("doc_id", "found.*")
