"""Token ids in length-delimited binary records, with an offset index.

One record holds one document:

    length of the payload       8 bytes
    masked checksum of those    4 bytes
    payload                     document id (8 bytes), size of a token id (1
                                byte: 2 or 4), then the token ids
    masked checksum of it       4 bytes
    end mark                    1 byte, a line feed

Numbers are little-endian. A masked checksum is the CRC-32 rotated right by 15
bits plus a constant, so that checksums of data that hold checksums stay
meaningful. Records lie in ascending order of document ids, over files of which
each covers a range of ids. The index, a Parquet table beside them, has the
file, offset and length of every record: a training job shuffles the index and
reads records in any order.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.byte_pairs import ship, tokenizer_file
from skyledger.llm.pieces import JoinedPieces
from skyledger.llm.scratch import Scratch
from skyledger.llm.shingles import blocks
from skyledger.sources.tables import read_table

END_MARK = b"\n"
_MASK = 0xA282EAD8
_HEAD = struct.Struct("<QI")
INDEX_SCHEMA = "file string, doc_id long, offset long, n_bytes long, n_tokens long, ids_crc32 long"


class DamagedRecord(ValueError):
    """A record whose length or checksum doesn't fit its bytes."""


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(doc_id: int, ids: bytes, width: int) -> bytes:
    """One record without its end mark; ``ids`` are ``width`` bytes each."""
    payload = struct.pack("<qB", doc_id, width) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))])


def records(data: memoryview) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(offset, n_bytes, doc_id, ids) of every record of a file."""
    at = 0
    while at < len(data):
        length, check = _HEAD.unpack_from(data, at)
        end = at + _HEAD.size + length
        if check != masked_checksum(data[at : at + 8]) or data[end + 4 : end + 5] != END_MARK:
            raise DamagedRecord(f"no whole record at offset {at}")
        payload = data[at + _HEAD.size : end]
        if struct.unpack_from("<I", data, end)[0] != masked_checksum(payload):
            raise DamagedRecord(f"the checksum of the record at offset {at} doesn't fit")
        doc_id, width = struct.unpack_from("<qB", payload)
        yield at, end + 5 - at, doc_id, np.frombuffer(payload[9:], f"<u{width}")
        at = end + 5


#: A character that the tokenizer always makes a token of its own when it
#: stands between a visible character and a space.
_BETWEEN = "\r"
#: A word behind a space or line feed, of letters that are such in every version of Unicode.
_PLAIN = re.compile(r"[ \n][A-Za-zÀ-ÖØ-öø-ɏ]+[.,]?")


def _byte_characters() -> dict[int, str]:
    """What stands for each byte but space and line feed in byte-level vocabularies."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(256 + i) for i, byte in enumerate(hidden) if byte not in b" \n"}


class PartEncoder:
    """Ids of parts of texts from the tokenizers library, as ``width`` bytes each.

    Most parts are plain words. A byte-level tokenizer gets these as the
    characters of its vocabulary, already cut, which leaves it only the merging;
    there, each word's first token is one that begins with a space or line feed."""

    def __init__(self, path: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.width = width
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        cut = model.get("pre_tokenizer") or {}
        self.byte_level = (
            (cut.get("type"), cut.get("use_regex", True), cut.get("add_prefix_space")) == ("ByteLevel", True, False)
            and not any(model.get(step) for step in ("normalizer", "truncation", "padding"))
            and all(re.search(r"[!-+\-/-@\[-`{-~]", token["content"]) for token in model.get("added_tokens") or ())
        )
        if self.byte_level:
            self.merger = Tokenizer.from_file(path)
            self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self.characters = _byte_characters()
            vocabulary = self.tokenizer.get_vocab()
            self.opening = np.zeros(max(vocabulary.values()) + 1, bool)
            self.opening[[number for token, number in vocabulary.items() if token[0] in "ĠĊ"]] = True

    def __call__(self, parts: Sequence[str]) -> list[bytes]:
        kinds: tuple[list[int], ...] = ([], [], [])
        for i, part in enumerate(parts):
            if self.byte_level and _PLAIN.fullmatch(part):
                kinds[0].append(i)
            elif part[:1] == " " and not part[-1].isspace() and _BETWEEN not in part and len(self.mark) == 1:
                kinds[1].append(i)
            else:
                kinds[2].append(i)
        found = [b""] * len(parts)
        for places, encode in zip(kinds, (self._words, self._marked, self._apart)):
            if places:
                for i, ids in zip(places, encode([parts[i] for i in places]), strict=True):
                    found[i] = ids
        return found

    def _words(self, words: list[str]) -> list[bytes]:
        text = "".join(words)
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.characters)
        text = text.replace(" ", " Ġ").replace("\n", " Ċ ").replace(",", " ,").replace(".", " .")
        ids = self._ids(self.merger, [text])[0]
        starts = np.flatnonzero(self.opening[ids])
        return self._slices(ids, starts, np.append(starts[1:], len(ids))) if len(starts) == len(words) else self._marked(words)

    def _marked(self, parts: list[str]) -> list[bytes]:
        """All parts in one call, which is faster, if the mark tells them apart."""
        ids = self._ids(self.tokenizer, [_BETWEEN.join(parts)])[0]
        cuts = np.flatnonzero(ids == self.mark[0])
        return self._slices(ids, [0, *(cuts + 1)], [*cuts, len(ids)]) if len(cuts) == len(parts) - 1 else self._apart(parts)

    def _apart(self, parts: list[str]) -> list[bytes]:
        return [ids.tobytes() for ids in self._ids(self.tokenizer, parts)]

    def _ids(self, tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, f"<u{self.width}") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _slices(self, ids: np.ndarray, starts: Sequence[int], ends: Sequence[int]) -> list[bytes]:
        data = ids.tobytes()
        cuts = [(self.width * np.asarray(x)).tolist() for x in (starts, ends)]
        return [data[start:end] for start, end in zip(*cuts)]


@lru_cache(maxsize=1)
def _encoded_parts(path: str, width: int) -> JoinedPieces:
    """Kept by a Python worker from task to task."""
    encoder = PartEncoder(path, width)
    return JoinedPieces(encoder, limit=1_000_000, lines=encoder.byte_level)


def write_records(
    documents: DataFrame, tokenizer_path: str, end_id: int, path: str, width: int = 2, documents_per_file: int = 10_000
) -> None:
    """Encode whole texts (doc_id, text), each followed by ``end_id``, and
    write them as record files in the folder ``path``.

    ``width`` is the size of a token id: 2 bytes for vocabularies of up to
    65,536 tokens, or else 4. A null text counts as empty. Rows with a null
    doc_id are left out; rows that repeat a doc_id each have a record. Files
    are committed by Spark's writer, so a repeated task leaves no second copy.
    """
    name = ship(documents.sparkSession, tokenizer_path)
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    files = max(1, -(-rows.count() // documents_per_file))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / files for i in range(1, files)], 100 * files)).first()[0] if files > 1 else []
    bounds = np.unique(np.array(cuts or [], np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = _encoded_parts(SparkFiles.get(name), width), end_id.to_bytes(width, "little")
        for batch in batches:
            for first, last in blocks(batch.column("text"), 4 << 20):
                part = batch.slice(first, last - first)
                doc_id = part.column("doc_id").to_numpy()
                coded = table.encode(part.column("text").to_pylist())
                framed = pa.array([frame(int(i), ids + end, width) for i, ids in zip(doc_id, coded)], pa.binary())
                of_file = pa.array(np.searchsorted(bounds, doc_id, side="left"), pa.int32())
                yield pa.RecordBatch.from_arrays([of_file, part.column("doc_id"), framed], ["part", "doc_id", "record"])

    framed = rows.mapInArrow(run, "part int, doc_id long, record binary")
    (
        framed.repartitionById(len(bounds) + 1, "part")
        .sortWithinPartitions("doc_id", "record")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", END_MARK.decode())
        .text(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read record files back, checking every record; one row for each, with
    the number and the CRC-32 of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = [
                    (name.rpartition("/")[2], doc_id, offset, size, len(ids), zlib.crc32(ids.astype("<u4")))
                    for offset, size, doc_id, ids in records(memoryview(content.as_buffer()))
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*rows)], ["file", "doc_id", "offset", "n_bytes", "n_tokens", "ids_crc32"]
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, INDEX_SCHEMA)


def token_positions(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all records before each one. Each
    file covers a range of ids, so only one total for each file is ordered as
    a whole; records are summed up within their file."""
    totals = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return index.join(files, "file").withColumn("start", F.col("earlier") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).drop("earlier")


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as record files with an index, and return what the
    files hold of every document: where its ids start, how many, checksum, and
    the path and offset of its record. The files are kept."""
    documents = read_table(spark, folder, "documents")
    with Scratch(spark, "token_files") as scratch:
        path = scratch.folder("records", keep=True)
        write_records(documents, tokenizer_file("byte_bpe_50k.json"), 2, path)
        index = scratch.store(read_index(spark, path), "index", keep=True)
    return token_positions(index).select(
        "doc_id", "start", "n_tokens", "ids_crc32", F.concat(F.lit(f"{path}/"), "file").alias("file"), "offset"
    )
