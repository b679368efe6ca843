"""Encode texts with a SentencePiece model of merge type, and decode them.

The result is the one that merging neighbours by score gives, found without
merging whole texts.  A sequence of pieces is that result exactly when every two
neighbours, merged anew, come out as themselves.  So each position takes its
longest match from an Aho-Corasick automaton that goes with the piece before it,
falls back to shorter matches, and then to the piece before; a bit field remembers
positions from which no way led on.

Characters that the model lacks become byte pieces.  Texts are cut where no piece
can reach across, and a task remembers what it has encoded.  Null and empty texts
have no pieces.  Only models that leave text unchanged before encoding, and put
one space before it, are accepted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.worker import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
#: Entries kept of encoded stretches and of compared neighbours; a full memory starts anew.
REMEMBERED = 400_000
_LETTERS = r"[^\W\d_]"


class PieceModel:
    """Scores and ids of the pieces of one model; small enough to travel with each task."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules, kinds = model.normalizer_spec, model.SentencePiece.Type
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap or not
                rules.add_dummy_prefix or rules.remove_extra_whitespaces or not model.trainer_spec.byte_fallback):
            raise ValueError(f"{path} isn't a merge-type model with byte pieces that leaves text as it is")
        self.scores = {x.piece: (x.score, i) for i, x in enumerate(model.pieces) if x.type == kinds.NORMAL}
        self.bytes = {int(x.piece[3:5], 16): i for i, x in enumerate(model.pieces) if x.type == kinds.BYTE}
        self.texts = [x.piece for x in model.pieces]
        self.plain = [bytes([int(x.piece[3:5], 16)]) if x.type == kinds.BYTE
                      else x.piece.replace(SPACE, " ").encode() if x.type == kinds.NORMAL else b"" for x in model.pieces]
        inner = [x[1:] if x[0] == SPACE else x for x in self.scores]
        mixed = any(re.search(f"{_LETTERS}(?!{_LETTERS}).|(?!{_LETTERS}).{_LETTERS}", x, re.S) for x in inner)
        spaced = any(SPACE in x.lstrip(SPACE) for x in self.scores)
        if spaced:
            raise ValueError(f"{path} has pieces that reach across words")
        self.stretch = f"{SPACE}*[^{SPACE}]*" if mixed else (
            f"{SPACE}*(?:{_LETTERS}+|(?:(?!{_LETTERS})[^{SPACE}])+)|{SPACE}+")


class Encoder:
    def __init__(self, model: PieceModel):
        import ahocorasick

        self.model = model
        self.stretches = re.compile(model.stretch, re.S)
        self.matches = ahocorasick.Automaton()
        for piece, (_, i) in model.scores.items():
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging the best-scored neighbours, leftmost first."""
        parts, scores = list(text), self.model.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = scores.get(parts[i] + parts[i + 1])
                if found and (best is None or found[0] > best):
                    best, at = found[0], i
            if best is None:
                return parts
            parts[at: at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: int, right: int) -> bool:
        pair = left, right
        if (known := self.neighbours.get(pair)) is None:
            a, b = self.model.texts[left], self.model.texts[right]
            known = a + b not in self.model.scores and self.merged(a + b) == [a, b]
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            self.neighbours[pair] = known
        return known

    def pieces(self, text: str) -> list[int]:
        """Piece ids of a stretch."""
        starts: list[list] = [[] for _ in text]
        for end, (size, i) in self.matches.iter(text):
            starts[end + 1 - size].append((end + 1, i))
        at, failed, out, tries = 0, 0, [], []
        choice = None
        while at < len(text):
            options = starts[at]
            if not options:  # the model lacks this character, so nothing merges with it
                out.append((at, None))
                tries.append(0)
                at, choice = at + 1, None
                continue
            left = out[-1][1] if out else None
            choice = len(options) - 1 if choice is None else choice
            while choice >= 0:
                end, i = options[choice]
                if not failed >> end & 1 and (left is None or self.compatible(left, i)):
                    break
                choice -= 1
            if choice >= 0:
                out.append((at, i))
                tries.append(choice)
                at, choice = end, None
            else:
                if not out:
                    raise ValueError(f"no encoding of {text!r}")
                failed |= 1 << at
                at, choice = out.pop()[0], tries.pop() - 1
        ids = []
        for start, i in out:
            ids += [i] if i is not None else [self.model.bytes[b] for b in text[start].encode()]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers."""
        if not text:
            return b""
        known, out = self.known, []
        for stretch in self.stretches.findall((" " + text).replace(" ", SPACE)):
            ids = known.get(stretch)
            if ids is None:
                ids = np.array(self.pieces(stretch), np.int32).tobytes()
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(stretch) < 64:
                    known[stretch] = ids
            out.append(ids)
        return b"".join(out)


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with the piece ids of ``text`` as ``token_ids``; a column of that name is replaced."""
    docs = docs.drop("token_ids")
    names = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), values)],
                                             names=[*names, "token_ids"])

    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with the text that ``token_ids`` stand for as ``decoded``; a column of that name is replaced."""
    docs = docs.drop("decoded")
    names, plain = docs.columns, model.plain

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("token_ids")
            texts = []
            for i in range(len(column)):
                ids = column[i].values
                text = b"" if ids is None else b"".join([plain[x] for x in ids.to_numpy().tolist()])
                texts.append(text.removeprefix(b" ").decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    return docs.mapInArrow(decode, T.StructType([*docs.schema.fields, T.StructField("decoded", T.StringType())]))


def tokenized_documents(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document, how many pieces it has, and digests of their ids and of the text decoded from them.

    ``model_path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = PieceModel(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    return decode_ids(encode_texts(docs, model).drop("text"), model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
