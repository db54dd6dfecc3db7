"""Byte-level BPE encoding and decoding of whole texts, fragment by fragment.

A byte pair that occurs inside no vocabulary token can never be merged across, so a text
may be cut there for certain.  Cuts are taken before white space, where the tokenizer's own
word splitting breaks as well, and before visible characters beyond ASCII, so that texts
written without spaces are cut too.  The fragments between cuts are encoded on their own and
their ids put end to end; since corpora repeat their words, each distinct fragment is encoded
once and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.shingles import give_back_memory, in_slices

WHITE = "\t\n\x0b\x0c\r "
#: Code points that some version of Unicode takes for white space.
BLANK = np.array([0x180E, *(c for c in range(0x3001) if chr(c).isspace())])
#: Distinct fragments, and their characters in all, that one task remembers before it forgets those not met since the last time.
REMEMBERED, REMEMBERED_CHARACTERS = 200_000, 4_000_000
#: Fragments of at most so many characters are encoded whole: looking for further cuts in a word takes longer than encoding it.
SHORT = 24


def byte_letters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for, special tokens included."""
    spec, letters = json.loads(tokenizer_json), byte_letters()
    added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    by_id = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in added}
    by_id |= added
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def cutting_pattern(tokens: list[bytes]) -> re.Pattern:
    """Matches the fragments of a text: it is cut before white space that follows a visible character.

    Where some token holds the character's last byte and white space side by side, the cut
    is not certain, and the fragment goes on.
    """
    white = WHITE.encode()
    joined = {t[i - 1] for t in tokens for i in range(1, len(t)) if t[i] in white and t[i - 1] not in white}
    held = "".join(c for c in map(chr, range(33, 0xD800)) if c.encode()[-1] in joined and not c.isspace())
    return re.compile(rf"\s*\S+(?:(?<=[{re.escape(held)}])\s+\S+)*|\s+" if held else r"\s*\S+|\s+")


def joined_pairs(tokens: list[bytes]) -> np.ndarray:
    """For every two byte values whether some token holds them side by side."""
    joined = np.zeros((256, 256), bool)
    data = np.frombuffer(b"".join(tokens), np.uint8)
    inside = np.ones(len(data), bool)
    starts = np.cumsum([0, *map(len, tokens)])
    inside[starts[starts < len(data)]] = False
    at = np.flatnonzero(inside)
    joined[data[at - 1], data[at]] = True
    return joined


def forced_pieces(fragment: str, joined: np.ndarray) -> list[str]:
    """`fragment` cut between visible characters, the second beyond ASCII, whose neighbouring bytes no token joins.

    Word splitting tells such characters only by kind, so a run of one kind may end at any of them.
    """
    if fragment.isascii():
        return [fragment]
    code = np.frombuffer(fragment.encode("utf-32-le"), np.uint32)
    last = np.where(code < 0x80, code, 0x80 | code & 0x3F)
    first = np.select([code < 0x80, code < 0x800, code < 0x10000], [code, 0xC0 | code >> 6, 0xE0 | code >> 12], 0xF0 | code >> 18)
    visible = ~np.isin(code, BLANK)
    cuts = np.flatnonzero(visible[:-1] & visible[1:] & (code[1:] >= 0x80) & ~joined[last[:-1], first[1:]]) + 1
    ends = [0, *cuts.tolist(), len(fragment)]
    return [fragment[a:b] for a, b in zip(ends, ends[1:])]


def encode_fragments(tokenizer, fragments: list[str], n_bytes: np.ndarray) -> list[bytes]:
    """The ids of each of `fragments`, which follow one another in a text, as the bytes of 32-bit integers.

    They are encoded in one go and told apart by `n_bytes`, the length of every token; one by one where that does not come out even.
    """
    ids = np.array(tokenizer.encode("".join(fragments), add_special_tokens=False).ids, np.int32)
    reached, ends = np.cumsum(n_bytes[ids]), np.cumsum([len(f.encode()) for f in fragments])
    last = np.searchsorted(reached, ends)
    if len(ids) and reached[-1] == ends[-1] and np.array_equal(reached[last], ends):
        data, cuts = ids.tobytes(), [0, *((last + 1) * 4).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]
    return [np.array(code.ids, np.int32).tobytes() for code in tokenizer.encode_batch(fragments, add_special_tokens=False)]


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's token ids: `id_col` and `token_ids`, one row per row of `docs`.

    The ids equal those of the tokenizers library without added special tokens, truncation
    or padding.  Null and empty texts have no ids; other columns are not read.
    """
    spec = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
    shared = docs.sparkSession.sparkContext.broadcast(json.dumps(spec))
    tokens = vocabulary_bytes(tokenizer_json)
    pattern, joined, n_bytes = cutting_pattern(tokens), joined_pairs(tokens), np.array([*map(len, tokens)])
    if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel":
        joined[:] = True  # these may change or count neighbouring characters, so that only white space is a certain cut

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, known, older, size = Tokenizer.from_str(shared.value), {}, {}, 0
        for batch in in_slices(batches):
            ids, ends = [], [0]
            for text in batch.column(1):
                fragments = pattern.findall(text.as_py() or "")
                short, long = [], []
                for f in dict.fromkeys(fragments):
                    if f not in known:
                        if f in older:
                            known[f] = older[f]
                        else:
                            (short if len(f) <= SHORT or f.isascii() else long).append(f)
                        size += len(f)
                if short:
                    known.update(zip(short, encode_fragments(tokenizer, short, n_bytes)))
                if long:
                    parts = [forced_pieces(f, joined) for f in long]
                    pieces = list({p for of_one in parts for p in of_one if p not in known})
                    for piece, code in zip(pieces, tokenizer.encode_batch(pieces, add_special_tokens=False)):
                        known[piece] = np.array(code.ids, np.int32).tobytes()
                    known.update({f: b"".join(map(known.__getitem__, of_one)) for f, of_one in zip(long, parts)})
                    size += sum(map(len, pieces))
                ids.append(b"".join(map(known.__getitem__, fragments)))
                ends.append(ends[-1] + len(ids[-1]) // 4)
                if len(known) > REMEMBERED or size > REMEMBERED_CHARACTERS:
                    known, older, size = {}, known, 0
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """`encoded` with the text that each row's `token_ids` stand for in a further column `decoded`.

    Special tokens are written out.  Ids that form no valid UTF-8 give replacement characters;
    unknown ids give nothing.
    """
    tokens = vocabulary_bytes(tokenizer_json)
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time, to bound memory.
        table = pa.array([*tokens, b""], pa.large_binary())
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            ids = batch.column(names.index("token_ids"))
            flat = np.asarray(ids.flatten().fill_null(-1))
            flat = np.where((flat >= 0) & (flat < len(tokens)), flat, len(tokens))
            counts = np.asarray(pc.list_value_length(ids).fill_null(0))
            starts = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int64())
            whole = pc.binary_join(pa.LargeListArray.from_arrays(starts, table.take(pa.array(flat))), pa.scalar(b"", pa.large_binary()))
            try:
                texts = whole.cast(pa.large_string()).cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([b.as_py().decode("utf-8", "replace") for b in whole], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*names, "decoded"])
        give_back_memory()

    return encoded.mapInArrow(run, encoded.select("*", F.lit("").alias("decoded")).schema)


def token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text decoded from them."""
    coded = decode(encode(docs, tokenizer_json), tokenizer_json)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text, from `folder` or else from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), read_tokenizer())
